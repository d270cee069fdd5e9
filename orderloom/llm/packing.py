"""Bin packing of documents into training sequences with best-two-fit (Friesen and Langston, 1991).

pieces = tokenize_and_split(docs, tokenizer_path, end_id=0)
sequences = assemble_sequences(pack_pieces(pieces))
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import get_deduplicated_texts
from orderloom.llm.tasks import Columns, map_partitions
from orderloom.llm.tokens import ID_BYTES, token_ids
from orderloom.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
# Target number of pieces per shard. Each shard is packed using only the piece lengths.
SHARD_PIECES = 100_000

_PIECE_KEY = ["doc_id", "piece"]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start`, `length` and binary `ids`.

    `end_id` is appended to every document, so null or empty text yields just that token. Only
    documents longer than `capacity` are split, and every piece after the first is full. Null ids
    are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    ids = token_ids("text", tokenizer_path, end_id)
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("bigint")
    last_piece = F.floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - F.col("piece")).cast("bigint") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    return (
        get_deduplicated_texts(docs)
        .select("doc_id", ids.alias("ids"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES).alias(
                "ids"
            ),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, replacing those columns if present.

    Pieces are hash-partitioned on `doc_id` and `piece` into evenly sized shards, each reflecting
    the corpus's length distribution. Ties are broken on the same columns, so the result does not
    depend on input partitioning. Empty input gives an empty result, and a piece longer than
    `capacity` raises an error.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), compression="zstd")
    num_shards = max(1, ceil(materialized.count() / shard_pieces))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)).cast("int")
    lengths = materialized.select("doc_id", "piece", "length", shard.alias("shard"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if buffered := list(batches):
            rows = pa.concat_batches(buffered).sort_by(
                [(key, "ascending") for key in _PIECE_KEY]
            )
            bins, offsets = _assign_bins_and_offsets(
                rows["length"].to_numpy().tolist(), capacity
            )
            yield rows["doc_id"], rows["piece"], bins * num_shards + rows[
                "shard"
            ], offsets

    assignments = map_partitions(
        lengths.repartitionById(num_shards, "shard"),
        pack_partition,
        "doc_id bigint, piece int, sequence_id bigint, offset bigint",
    )
    return materialized.join(assignments, _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins, yielding each bin as a list of indices into `lengths`.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    by the best-fitting pair of unpacked items, if that leaves less unused capacity.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be from 1 to {capacity}")
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            items.append(unpacked.take(length))
            remaining -= length
        # Skip the swap for a single-item bin, since that item would need its own bin anyway.
        if remaining and len(items) > 1:
            shortest = lengths[items[-1]]
            pair = unpacked.best_pair_within(remaining + shortest)
            if sum(pair) > shortest:
                unpacked.put_back(items.pop(), shortest)
                items += [unpacked.take(length) for length in pair]
        yield items


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.lengths = sorted(self._items)

    def longest_within(self, capacity: int) -> int:
        """Return the largest length that fits in `capacity`, or 0 if none does."""
        idx = bisect_right(self.lengths, capacity)
        return self.lengths[idx - 1] if idx else 0

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the two item lengths with the largest sum within `capacity`, or an empty tuple."""
        best: tuple[int, ...] = ()
        low = 0
        high = bisect_right(self.lengths, capacity) - 1
        while low <= high and sum(best) < capacity:
            short = self.lengths[low]
            long = self.lengths[high]
            if short + long > capacity:
                high = bisect_right(self.lengths, capacity - short) - 1
                continue
            if short + long > sum(best) and (low < high or len(self._items[short]) > 1):
                best = (long, short)
            low += 1
        return best

    def take(self, length: int) -> int:
        """Remove and return the first item of the given length."""
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        """Undo `take`."""
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)


def _assign_bins_and_offsets(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_idx, items in enumerate(best_two_fit(lengths, capacity)):
        offset = 0
        for item in items:
            bins[item], offsets[item] = bin_idx, offset
            offset += lengths[item]
    return bins, offsets
