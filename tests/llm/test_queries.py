"""End-to-end tests for the queries and the corpus pipeline."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.__main__ import main
from orderloom.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
)
from tests.support import arrow_table, collect_sorted_rows

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "n_chars": "bigint",
    }
    | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string"),
    "labels": {"doc_id": "bigint", "toxic": "int", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def write_corpus(data_dir, **tables):
    for name, columns in COLUMNS.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_cli_writes_result_and_token_files(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(7, "two words")])
    main(
        ["token_file_contents", data_dir, f"{data_dir}/result", f"{data_dir}/tokens"],
        spark,
    )
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "result"), "doc_id", "n_tokens"
    ) == [(7, 3)]
    assert len(list(tmp_path.glob("tokens/*.tokens"))) == 1


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_sample_dir, tmp_path, query, label, folds, fold
):
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet")
    held_out = {
        doc_id: value
        for doc_id, value in collect_sorted_rows(labels, "doc_id", label)
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    predictions = collect_sorted_rows(query(spark, larger_sample_dir))
    correct = [
        is_held_out and predicted == held_out[n]
        for n, is_held_out, _, predicted in predictions
        if n in held_out
    ]
    assert sum(correct) >= 0.95 * len(held_out)

    shutil.copy(f"{larger_sample_dir}/documents.parquet", tmp_path)
    label_rows = collect_sorted_rows(labels, "doc_id", label)
    flipped_rows = [
        {"doc_id": doc_id, label: value ^ (doc_id in held_out)}
        for doc_id, value in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), tmp_path / "labels.parquet")
    scores = [row[2] for row in collect_sorted_rows(query(spark, tmp_path))]
    assert scores == pytest.approx([row[2] for row in predictions])


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    # The insults and the password are synthetic test data.
    texts = {
        n: generate_text(n, 200) + " grozzle snarfwit" * 2 * (n >= 160)
        for n in range(100, 180)
    }
    labels = [(n, int(n >= 160)) for n in texts]
    texts |= {
        200: f"{generate_text(200, 200)} grozzle snarfwit grozle",
        201: texts[100],
        202: replace_words(texts[101], 0, 2),
        203: f"{generate_text(203, 90)} {replace_words(generate_text('exam', 30), 0, 1)}",
        204: "log in with password=made1up2here",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), *EDGE_CASE_ROWS],
        labels=labels,
        benchmark=[(1, generate_text("exam", 30))],
    )
    docs, remaining_ids = queries.read_table(spark, data_dir, "documents"), {
        *texts,
        *EDGE_CASE_TEXTS,
        None,
    }
    removed_ids_by_stage = [{*range(160, 180), 200}, {201, 202, None}, {203}, set()]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, removed_ids_by_stage
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - removed_ids,
        )
        assert dict(docs.dtypes) == COLUMNS["documents"]
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        } == remaining_ids
    assert (204, "log in with password=[SECRET]", 29) in collect_sorted_rows(
        docs, "doc_id", "text", "n_chars"
    )

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(remaining_ids)
    ]
