"""Tests for tokenization, packing and token files, using full-text encoding as the reference."""

import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from orderloom.llm import queries, stream_vbyte, token_files
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from orderloom.llm.tokens import CachingEncoder, resolve_tokenizer_path
from orderloom.operators import windows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows, run_sql

BYTE_LEVEL = queries.PACKING_TOKENIZER
WORD_LEVEL = queries.FILE_TOKENIZER
EDGE_CASE_FRAGMENTS = [
    *"aZ9é'.,!<|Σ字🙂 \n\t\r\x1c\x85\xa0\u2003\u3000\u0301\u0338",
    "  ",
    "'s",
    "'ll",
    "word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*encoding.ids, end_id]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize(
    "name, splitter",
    [(BYTE_LEVEL, None), (WORD_LEVEL, None), (BYTE_LEVEL, pre_tokenizers.ByteLevel())],
)
def test_caching_encoder_matches_full_text_encoding(name, splitter):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.pre_tokenizer = splitter or tokenizer.pre_tokenizer
    encoder = CachingEncoder(tokenizer, memory_bytes=50_000)
    rng = Random(0)
    for _ in range(10):
        texts = [
            None,
            *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 20)) for n in range(1000)),
        ]
        actual = encoder.encode(pa.array(texts), end_id=7).to_pylist()
        for text, ids in zip(texts, actual, strict=True):
            assert unpack_token_ids(ids) == [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                7,
            ]


def test_best_two_fit_replaces_shortest_item_with_better_fitting_pair():
    lengths = [10, 7, 6, 4, 7, 6]
    assert [[lengths[i] for i in indices] for indices in best_two_fit(lengths, 20)] == [
        [10, 6, 4],
        [7, 7, 6],
    ]
    with pytest.raises(ValueError, match="from 1 to 5"):
        list(best_two_fit(lengths, 5))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_bin_packing_assigns_each_item_once_within_capacity(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(chain(*bins)) == list(range(len(lengths)))
    loads = sorted(sum(lengths[i] for i in indices) for indices in bins)
    assert all(load <= 30 for load in loads) and all(load > 15 for load in loads[1:])


def test_sequence_packing_preserves_documents_with_high_utilization(spark):
    texts = EDGE_CASE_TEXTS | {100 + n: generate_text(n, n % 97) for n in range(600)}
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *list(texts.items())[len(EDGE_CASE_TEXTS) :]],
        clashing=True,
    )
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_LEVEL), end_id=0, capacity=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256, shard_pieces=1000)
    sequences = {
        row[0]: unpack_token_ids(row[1])
        for row in collect_sorted_rows(assemble_sequences(packed_df))
    }

    reconstructed = {doc_id: [] for doc_id in texts}
    assignments = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    for doc_id, piece, start, length, sequence_id, offset in assignments:
        assert start == len(reconstructed[doc_id]) and (length == 256 or piece == 0)
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    assert list(reconstructed.values()) == reference_token_ids(
        BYTE_LEVEL, list(texts.values()), 0
    )
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 256 and sum(sizes) == sum(map(len, reconstructed.values()))
    assert len(sizes) < 1.01 * sum(sizes) / 256


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), min_size=1))
def test_stream_vbyte_round_trips_with_minimal_bytes(lists):
    numbers = RaggedArray.from_arrow(pa.array(lists, pa.list_(pa.uint32())))
    control, data = stream_vbyte.encode(numbers)
    decoded = stream_vbyte.decode(control.values, data.values, numbers.sizes)
    assert [row.tolist() for row in decoded] == lists
    expected_sizes = [
        sum(max((n.bit_length() + 7) // 8, 1) for n in row) + -len(row) % 4
        for row in lists
    ]
    assert data.sizes.tolist() == expected_sizes


def test_token_files_round_trip_all_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "MIN_SLICE_ROWS", 1)
    extra_rows = [(100 + n, generate_text(n, n % 40)) for n in range(500)]
    doc_ids, texts = zip(*sorted([*EDGE_CASE_TEXTS.items(), *extra_rows]))
    expected = reference_token_ids(WORD_LEVEL, texts, 2)
    output_dir = tmp_path / "token files"
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows, clashing=True)
    token_files.write_token_files(
        docs, str(output_dir), resolve_tokenizer_path(WORD_LEVEL), 2, 5000
    )

    shards = sorted(output_dir.glob("*.tokens"))
    stored_doc_ids = [
        ids
        for shard in shards
        for ids, _, _ in token_files.read_shard(output_dir, shard.name)
    ]
    assert len(shards) > 10 and np.concatenate(stored_doc_ids).tolist() == list(doc_ids)
    token_counts = Counter(chain(*expected))
    ranked_ids = unpack_token_ids((output_dir / "ranks.bin").read_bytes())
    assert ranked_ids == sorted(
        token_counts, key=lambda token_id: (-token_counts[token_id], token_id)
    )
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * token_counts.total()

    # Simulate an orphaned shard from a task whose executor was lost before reporting its result.
    Path(f"{shards[0]}-abandoned.tokens").write_bytes(shards[0].read_bytes())
    actual = collect_sorted_rows(token_files.read_token_files(spark, str(output_dir)))
    offsets = accumulate(map(len, expected), initial=0)
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == [
        (doc_id, offset, len(ids), ids)
        for doc_id, offset, ids in zip(doc_ids, offsets, expected)
    ]

    shards[1].write_bytes(shards[1].read_bytes()[:-1])
    with pytest.raises(token_files.CorruptShardError):
        list(token_files.read_shard(output_dir, shards[1].name))
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            docs, str(output_dir), resolve_tokenizer_path(WORD_LEVEL), 2
        )


def test_query_checksums_match_reference_token_ids(spark, sample_dir):
    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    texts = dict(
        collect_sorted_rows(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    stored_checksums = collect_sorted_rows(
        queries.token_file_contents(spark, sample_dir), "doc_id", "ids_crc32"
    )
    assert stored_checksums == list(
        zip(texts, map(checksum, reference_token_ids(WORD_LEVEL, [*texts.values()], 2)))
    )

    token_ids_by_doc = dict(
        zip(texts, reference_token_ids(BYTE_LEVEL, [*texts.values()], 0))
    )
    pieces_df = queries.packed_pieces(spark, sample_dir)
    for doc_id, start, length, crc in collect_sorted_rows(
        pieces_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert crc == checksum(token_ids_by_doc[doc_id][start : start + length])
