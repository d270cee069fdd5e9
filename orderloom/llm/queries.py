"""Queries that run each operator with its production parameters on a directory of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import quality_rules, secret_scan
from orderloom.llm.decontamination import find_benchmark_overlaps
from orderloom.llm.jaccard_join import jaccard_components
from orderloom.llm.main_text import extract_main_text
from orderloom.llm.packing import tokenize_and_split, pack_pieces
from orderloom.llm.passage_dedup import remove_repeated_passages
from orderloom.llm.quality_classifier import fit_quality
from orderloom.llm.similarity import SimilarityConfig
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.tokens import resolve_tokenizer_path
from orderloom.llm.toxicity import ToxicityModel
from orderloom.llm.toxicity_training import fit_toxicity
from orderloom.llm.training import assign_fold
from orderloom.sources.scratch import scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, and how many secrets are live or examples.

    `spans` lists them as kind:start:end. `base_sha256` hashes that list for the base detectors.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in secret_scan.DETECTORS]
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    rank = F.array_position(F.lit(kinds), F.col("kind"))
    span = F.struct(
        "start", rank, F.concat_ws(":", "kind", "start", "end").alias("text")
    )

    def format_spans(included_kinds: list[str]) -> Column:
        spans = F.sort_array(
            F.collect_list(F.when(F.col("kind").isin(included_kinds), span))
        )
        return F.array_join(spans["text"], ",")

    return (
        _ids(docs)
        .join(secret_scan.find_secrets(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(base_kinds), 256).alias("base_sha256"),
            format_spans(kinds).alias("spans"),
            F.count_if(F.col("verdict") == "live").alias("n_live"),
            F.count_if(F.col("verdict") == "example").alias("n_examples"),
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 on word trigrams."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, SimilarityConfig(shingle_words=3, threshold=0.9))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack_pieces(_with_checksum(pieces))


def contamination_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, match counts and maximum item overlap."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return (
        _ids(docs)
        .join(overlaps, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            (F.count("matched_words") > 0).alias("contaminated"),
            F.count("matched_words").alias("n_items"),
            F.coalesce(F.sum("matched_words"), F.lit(0)).alias("matched_words"),
            F.coalesce(F.max("item_share"), F.lit(0.0)).alias("item_share"),
        )
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's location, length and checksum.

    Without `out_dir`, the files are temporary and last only as long as the application.
    """
    docs = read_table(spark, data_dir, "documents")
    token_dir = out_dir or scratch_path(spark)
    write_token_files(
        docs, token_dir, resolve_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, token_dir))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, with a 20% holdout."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Scores of 0.5 or more are predicted toxic."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, data_dir).score()
    return _predict(docs, score, _is_toxicity_holdout(), 0.5)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its results for the base and full rule sets."""
    results = quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    )
    base_metrics = F.lit([rule.measure for rule in quality_rules.BASE_RULES])
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *(F.col("counts")[name].alias(name) for name in count_fields),
        F.arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 words or more that occur in an earlier one."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("has_repeats", F.col("removed_words") > 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, with a 25% holdout and a pass threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold(4) == 2
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~is_holdout))
    return _predict(docs, model.score(), is_holdout, 0.7)


QUERIES = (
    page_texts,
    quality_rule_verdicts,
    quality_scores,
    toxicity_scores,
    near_duplicate_components,
    texts_without_repeats,
    contamination_by_document,
    secrets_by_document,
    packed_pieces,
    token_file_contents,
)


def _ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _is_toxicity_holdout() -> Column:
    return assign_fold(5) == 0


def _predict(
    docs: DataFrame, score: Column, is_holdout: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
