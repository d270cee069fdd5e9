"""A compact binary format for token ids that training code can read with only NumPy.

Ids are replaced by their frequency rank in the corpus, so the most frequent take one byte in
`stream_vbyte`. All numbers are little-endian. The directory layout is:

    ranks.bin    the token id for each rank, as unsigned 32-bit integers
    *.tokens     shards, whose names sort in ascending order of `doc_id`
    index/       a Parquet table with one row per shard

A shard contains a `HEADER`, one `ENTRY` per document, all control bytes and then all data bytes.
Each task attempt writes uniquely named shards, and Spark commits the index rows of only one
attempt. Readers use the index, so losing an executor causes no missing or duplicate data.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import stream_vbyte
from orderloom.llm.arrays import RaggedArray, sizes_to_offsets, find_run_starts
from orderloom.llm.documents import get_deduplicated_texts
from orderloom.llm.settings import BATCH_BYTES
from orderloom.llm.tasks import (
    Columns,
    map_column,
    map_partitions,
    regroup_batches_by_key,
)
from orderloom.llm.tokens import ID_BYTES, ID_TYPE, token_ids
from orderloom.operators.joins import get_shuffle_partitions
from orderloom.operators.windows import apply_sliced_windows, running_total
from orderloom.sources import files
from orderloom.sources.scratch import materialize, scratch_block

MAGIC = b"RANKSVB1"
# Magic bytes, token count of all preceding shards, document count, and CRC-32 of the payload.
HEADER = struct.Struct("<8sqqq")
ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("data_bytes", "<i8")])
# Target tokens per shard. A shard may exceed this by less than one document.
SHARD_TOKENS = 16 << 20


class CorruptShardError(ValueError):
    """Raised when a file is not a shard or fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents and write them, sorted by `doc_id`, to a new directory on shared storage.

    `end_id` is appended to every document, so a null or empty text yields only that token. Rows
    with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and extra columns are
    ignored. Empty input produces a directory with no shards. Frequency ties are broken by
    ascending token id.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    with scratch_block(spark):
        tokens_df = materialize(
            get_deduplicated_texts(docs)
            .select("doc_id", token_ids("text", tokenizer_path, end_id).alias("ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / ID_BYTES).cast("bigint")),
            compression="zstd",
        )
        rank_to_id = _ids_by_frequency(tokens_df)
        files.create(spark, f"{folder}/ranks.bin", rank_to_id.tobytes())
        encoded_df = apply_sliced_windows(
            _encode_token_ranks(tokens_df, rank_to_id),
            [],
            ["doc_id"],
            end=running_total(F.col("n_tokens")),
        ).select(
            "doc_id",
            "n_tokens",
            "coded.*",
            (F.col("end") - F.col("n_tokens")).alias("start"),
        )
        map_partitions(
            encoded_df,
            lambda batches: (
                _write_shard(shard, folder)
                for shard in _split_into_shards(batches, shard_tokens)
            ),
            "file string, first_doc_id bigint, last_doc_id bigint, start bigint, n_tokens bigint",
        ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and binary `ids`."""
    folder = files.qualify_path(spark, folder)
    index_df = spark.read.parquet(f"{folder}/index").select("file")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                for doc_ids, starts, ids in read_shard(folder, name):
                    yield doc_ids, starts, ids.sizes, ids.to_binary()

    return map_partitions(
        index_df.repartition(get_shuffle_partitions(index_df)),
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_shard(
    folder: str, name: str
) -> Iterator[tuple[np.ndarray, np.ndarray, RaggedArray]]:
    """Yield batches of document ids, start offsets and token ids from a shard, without Spark."""
    rank_to_id = np.frombuffer(_read_bytes(f"{folder}/ranks.bin"), ID_TYPE)
    content = _read_bytes(f"{folder}/{name}")
    magic, start, n_docs, checksum = HEADER.unpack(
        content[: HEADER.size].ljust(HEADER.size)
    )
    if magic != MAGIC or checksum != zlib.crc32(memoryview(content)[HEADER.size :]):
        raise CorruptShardError(f"{folder}/{name}")
    entries = np.frombuffer(content, ENTRY, n_docs, HEADER.size)
    encoded = np.frombuffer(content, np.uint8, offset=HEADER.size + entries.nbytes)
    token_offsets = sizes_to_offsets(entries["n_tokens"])
    control_offsets = sizes_to_offsets(stream_vbyte.control_sizes(entries["n_tokens"]))
    data_offsets = control_offsets[-1] + sizes_to_offsets(entries["data_bytes"])
    for lo, hi in pairwise(
        [*find_run_starts(token_offsets[:-1] * ID_BYTES // BATCH_BYTES), n_docs]
    ):
        ranks = stream_vbyte.decode(
            encoded[control_offsets[lo] : control_offsets[hi]],
            encoded[data_offsets[lo] : data_offsets[hi]],
            entries["n_tokens"][lo:hi],
        )
        ids = RaggedArray(rank_to_id.take(ranks.values), ranks.bounds)
        yield entries["doc_id"][lo:hi], start + token_offsets[lo:hi], ids


def _ids_by_frequency(tokens_df: DataFrame) -> np.ndarray:
    """Collect distinct token ids, most frequent first. The vocabulary size bounds the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_counts = np.zeros(0, np.int64)
        for batch in batches:
            ids = RaggedArray.from_binary(batch["ids"], ID_TYPE).values
            counts = np.bincount(ids, minlength=len(partition_counts))
            counts[: len(partition_counts)] += partition_counts
            partition_counts = counts
        yield np.flatnonzero(partition_counts), partition_counts[partition_counts > 0]

    counts_df = map_partitions(
        tokens_df.select("ids"), count_tokens, "id bigint, uses bigint"
    )
    totals = counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(ID_TYPE)


def _encode_token_ranks(tokens_df: DataFrame, rank_to_id: np.ndarray) -> DataFrame:
    """Replace `ids` with encoded ranks in `coded`, before the shuffle that sorts the documents."""
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, ID_TYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode(column: pa.Array) -> pa.Array:
        ids = RaggedArray.from_binary(column, ID_TYPE)
        streams = stream_vbyte.encode(
            RaggedArray(id_to_rank.take(ids.values), ids.bounds)
        )
        return pa.StructArray.from_arrays(
            map(RaggedArray.to_binary, streams), ["control", "data"]
        )

    encoded = map_column("ids", encode, "control binary, data binary")
    return tokens_df.select("doc_id", "n_tokens", encoded.alias("coded"))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents at gaps in their global offsets and at shard boundaries."""
    tokens_seen = 0

    def get_shard_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
        nonlocal tokens_seen
        global_offsets = batch["start"].to_numpy()
        local_offsets = tokens_seen + sizes_to_offsets(batch["n_tokens"].to_numpy())
        tokens_seen = local_offsets[-1]
        return [global_offsets - local_offsets[:-1], global_offsets // shard_tokens]

    return regroup_batches_by_key(batches, get_shard_keys)


def _write_shard(docs: pa.RecordBatch, folder: str) -> Columns:
    control = RaggedArray.from_binary(docs["control"])
    data = RaggedArray.from_binary(docs["data"])
    doc_ids = docs["doc_id"].to_numpy()
    token_counts = docs["n_tokens"].to_numpy()
    entries = np.rec.fromarrays(
        [doc_ids, token_counts, data.sizes], dtype=ENTRY
    ).tobytes()
    checksum = zlib.crc32(data.values, zlib.crc32(control.values, zlib.crc32(entries)))
    start = docs["start"][0].as_py()
    name = f"{start:016d}-{uuid4().hex}.tokens"
    fs, path = _resolve_filesystem(f"{folder}/{name}")
    with fs.open_output_stream(path) as shard:
        header = HEADER.pack(MAGIC, start, len(doc_ids), checksum)
        for section in (header, entries, control.values, data.values):
            shard.write(section)
    return [name], doc_ids[:1], doc_ids[-1:], [start], [token_counts.sum()]


def _read_bytes(uri: str) -> bytes:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as source:
        return source.read()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
