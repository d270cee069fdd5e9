"""Batch tokenization, and 64-bit hashing of tokens and shingles (word n-grams).

The hashes are deterministic across machines. They are non-cryptographic: suitable for
fingerprinting texts, but not resistant to deliberate collisions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import RaggedArray, sizes_to_offsets, ranges, find_run_starts

WHITE_SPACE = " \t\n\v\f\r"

# The odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(separators: str = WHITE_SPACE, apart: str = "") -> bytes:
    """Build a byte class lookup table for `TokenizedBatch`.

    ASCII characters in `separators` delimit tokens, and runs of those in `apart` form their own.
    """
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in apart else 1
        for byte in range(256)
    )


WHITE_SPACE_BYTE_CLASSES = build_byte_classes()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class TokenizedBatch:
    """The tokens of a batch of texts, stored as UTF-8 byte offsets. A null text has no tokens."""

    texts: RaggedArray
    """The bytes of each text, followed by a newline."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Text `i` contains the tokens from `bounds[i]` to `bounds[i + 1]`."""

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: bytes = WHITE_SPACE_BYTE_CLASSES
    ) -> TokenizedBatch:
        """Tokenize texts using a lookup table from `build_byte_classes`."""
        filled = texts.cast(pa.string()).fill_null("")
        data = RaggedArray.from_binary(pc.binary_join_element_wise(filled, "", "\n"))
        class_ids = np.frombuffer(
            data.values.tobytes().translate(byte_classes), np.uint8
        )
        run_starts = find_run_starts(class_ids)
        token_runs = np.flatnonzero(class_ids[run_starts])
        starts = run_starts[token_runs]
        return cls(
            data,
            starts,
            run_starts[token_runs + 1],
            np.searchsorted(starts, data.bounds),
        )

    def strings(self) -> pa.Array:
        """Return all tokens as a flat string array, in input order."""
        offsets = np.concatenate(
            [[0], np.stack([self.starts, self.ends], axis=1).ravel()]
        )
        gaps_and_tokens = RaggedArray(self.texts.values, offsets).to_binary()
        return gaps_and_tokens.take(np.arange(1, len(gaps_and_tokens), 2)).view(
            pa.string()
        )

    def hashes(self) -> RaggedArray:
        """Return the token hashes of each text. Tokens are read in 8-byte chunks."""
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.view(np.uint64)

        long_tokens = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_tokens] - 1) // 8
        offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        token_indices = np.repeat(long_tokens, tail_counts)
        tail_chunks = chunks[self.starts[token_indices] + offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[token_indices] - offsets, 8)]
        np.add.at(
            hashes, token_indices, mix64(mix64(tail_chunks) + offsets.view(np.uint64))
        )
        return RaggedArray(mix64(hashes), self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offsets of each line and the line offsets of each text."""
        line_starts = np.append(0, np.flatnonzero(self.texts.values == ord("\n")) + 1)
        return (
            np.searchsorted(self.starts, line_starts),
            np.searchsorted(line_starts, self.texts.bounds),
        )


def tokenize_lowercase(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return TokenizedBatch.of(pc.ascii_lower(texts))


def shingles(
    token_hashes: RaggedArray, width: int, keep_short: bool = True
) -> RaggedArray:
    """Return the signed hash of every shingle of `width` tokens, in text order.

    With `keep_short`, a non-empty text with fewer than `width` tokens yields a single shingle.
    """
    sizes = token_hashes.sizes
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, int(keep_short)))
    starts = ranges(token_hashes.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(sizes, width), counts)
    # Polynomial rolling hash: the difference of two prefix sums, divided by the starting power.
    prefix_sums = np.zeros(len(token_hashes.values) + 1, np.uint64)
    np.cumsum(
        token_hashes.values * _powers(_GOLDEN, len(token_hashes.values)),
        out=prefix_sums[1:],
    )
    inverse_powers = _powers(pow(_GOLDEN, -1, 1 << 64), len(token_hashes.values))
    hashes = mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
    return RaggedArray(hashes.view(np.int64), sizes_to_offsets(counts))


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order, using `tokenize_lowercase`."""
    return shingles(tokenize_lowercase(texts).hashes(), width).as_sets()


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
