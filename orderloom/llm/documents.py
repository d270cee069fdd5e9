"""Helpers that deduplicate and filter documents by id while avoiding shuffles of the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.settings import apply_corpus_settings
from orderloom.sources.scratch import materialize

# Broadcast up to this many 64-bit ids. Larger id sets use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


def coalesce_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last and dropping null ids.

    Only the ids are shuffled to detect duplicates, so a table with unique ids avoids a full shuffle.
    """
    apply_corpus_settings(docs.sparkSession)
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs_with_id.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return docs_with_id
    duplicate_ids = materialize(duplicate_ids)
    last_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    deduplicated = (
        filter_by_ids(docs_with_id, duplicate_ids)
        .groupBy("doc_id")
        .agg(last_row.alias("row"))
        .select("row.*")
    )
    return exclude_by_ids(docs_with_id, duplicate_ids).union(deduplicated)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), coalesce_text().alias("text"))


def get_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by id."""
    return deduplicate_by_id(select_id_and_text(docs))


def filter_by_ids(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep documents whose id is in `listed`, which is read twice and should be materialized."""
    return _join_on_id(docs, _ids(listed), "left_semi")


def exclude_by_ids(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Drop documents whose id is in `listed`, which should be materialized."""
    return _join_on_id(docs, _ids(listed), "left_anti")


def split_by_id(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose id is in `listed` and the rest.

    Useful for transforming a few documents while passing the others through unchanged.
    """
    ids = _ids(listed)
    return _join_on_id(docs, ids, "left_semi"), _join_on_id(docs, ids, "left_anti")


def _ids(listed: DataFrame) -> DataFrame:
    ids = listed.select("doc_id")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _join_on_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_condition = F.col("docs.doc_id") == F.col("ids.doc_id")
    return docs.alias("docs").join(ids.alias("ids"), join_condition, how)
