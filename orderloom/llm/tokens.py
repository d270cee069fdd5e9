"""Tokenization with a `tokenizers` file into a binary column of little-endian uint32 ids.

Most words in a corpus are repeats. Texts are therefore split into segments at boundaries where the
tokenizer always splits, and only segments missing from the worker's cache are tokenized.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from orderloom.llm.arrays import RaggedArray, sizes_to_offsets
from orderloom.llm.tasks import map_column
from orderloom.llm.words import WHITE_SPACE

ID_TYPE = "<u4"
ID_BYTES = 4
# A worker clears its segment cache once it exceeds this size.
MEMORY_BYTES = 48 << 20
# Tokenizer output takes about 1 KB per segment.
_PARTS_PER_BATCH = 32768

# Tokenizer pipeline steps that never operate across word boundaries.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def token_ids(text: Column | str, tokenizer_path: str, end_id: int) -> Column:
    """Tokenize each text without truncation, appending `end_id` and no other special tokens.

    Nulls are treated as empty strings. `tokenizer_path` must be readable from every executor.
    """
    return map_column(
        text,
        lambda texts: _load_encoder(tokenizer_path).encode(texts, end_id),
        "binary",
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of text segments."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = MEMORY_BYTES):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._cuts_at_words = _cuts_at_words(tokenizer)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation) - set("'").union(*added_tokens)
        unsafe_lead_bytes = {
            *range(33),
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        }
        self._is_space = _make_byte_predicate(WHITE_SPACE.encode())
        self._is_alphanumeric = _make_byte_predicate(
            (string.ascii_letters + string.digits).encode()
        )
        self._is_mark = _make_byte_predicate("".join(punctuation).encode())
        self._starts_word = _make_byte_predicate(
            bytes(set(range(256)) - unsafe_lead_bytes)
        )
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return a binary array holding each text's token ids followed by `end_id`."""
        # Arrow's allocator would otherwise retain the old buffers of the growing cache.
        pa.default_memory_pool().release_unused()
        data = RaggedArray.from_binary(texts.fill_null(""))
        split_offsets = self._edges(data)
        segments = (
            RaggedArray(data.values, split_offsets)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, data.bounds)
        ]
        terminated_ids = np.insert(
            ids.values.to_numpy(), token_offsets[1:], end_id
        ).astype(ID_TYPE, copy=False)
        return RaggedArray(
            terminated_ids, token_offsets + np.arange(len(token_offsets))
        ).to_binary()

    def _edges(self, texts: RaggedArray) -> np.ndarray:
        """Return the byte offsets at which to split texts into segments.

        Splits fall between texts and, if the tokenizer allows it, before the space preceding a
        word and between a word and its trailing punctuation.
        """
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._cuts_at_words and len(texts.values):
            data = texts.values.tobytes()
            is_boundary[:-2] = self._is_space(data)[:-1] & self._starts_word(data)[1:]
            is_boundary[1:-1] |= (
                self._is_alphanumeric(data)[:-1] & self._is_mark(data)[1:]
            )
        # A text's trailing whitespace must not count as preceding the next text's first word.
        is_boundary[texts.bounds - 1] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Look up each segment's token ids, tokenizing cache misses. Segments must be distinct."""
        if self._parts.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        input_indices = pc.index_in(self._parts, value_set=segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._parts) + np.arange(len(cache_misses))
        self._learn(segments.take(cache_misses))
        return self._ids.take(cache_indices)

    def _learn(self, segments: pa.Array) -> None:
        batch_starts = range(0, len(segments), _PARTS_PER_BATCH)
        new_ids = [
            self._tokenize(segments[start : start + _PARTS_PER_BATCH])
            for start in batch_starts
        ]
        self._parts = pa.concat_arrays([self._parts, segments])
        self._ids = pa.concat_arrays([self._ids, *new_ids])

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return RaggedArray(
            ids, sizes_to_offsets(np.fromiter(map(len, encodings), np.int64))
        ).to_arrow()

    def _forget(self) -> None:
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_file(path))


def _make_byte_predicate(matching_bytes: bytes):
    table = bytes(byte in matching_bytes for byte in range(256))
    return lambda data: np.frombuffer(data.translate(table), bool)


def _cuts_at_words(tokenizer: Tokenizer) -> bool:
    """Check that all steps are known to process words independently. If not, texts aren't split."""
    normalizers = _get_component_steps(tokenizer.normalizer, "normalizers")
    first_step, *remaining_steps = _get_component_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    ) or [{}]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and any(first_step | splitter == first_step for splitter in _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & {*WHITE_SPACE}
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _get_component_steps(component: object, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(sequence_key, [config])
