"""Detect credentials and classify them as live or examples by their owner count in the corpus.

A string published by many unrelated owners is assumed to be copied from documentation. One that
looks random and appears under a single owner is probably a real credential. Secrets are shuffled
and returned only as hashes, and all logic uses native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.rules import first_matching_label
from orderloom.llm.documents import deduplicate_by_id, split_by_id
from orderloom.llm.expressions import let
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose leftmost non-overlapping matches are candidate secrets."""

    kind: str
    pattern: str
    group: int = 0
    """The capture group containing the secret. It must end where the match ends."""
    min_length: int = 1
    """Minimum secret length. Matches with a shorter secret are dropped."""
    needs: tuple[str, ...] = ("",)
    """Prefilter substrings. Every match contains one, so texts with none skip the slower regex."""
    tentative: bool = False
    """Whether to report a match only if it is classified as live."""


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        needs=(":", "="),
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", needs=("AKIA",)),
    Detector("hex", "[0-9a-f]{32,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # Documented token prefixes of code hosting, chat, payment and cloud services.
    Detector(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
        needs=("_", "glpat-", "xox", "AIza"),
    ),
    Detector(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", needs=("eyJ",)
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w\s+/=]++-----END [A-Z ]+-----",
        needs=("PRIVATE KEY",),
    ),
    # Any long mixed-case alphanumeric string.
    Detector(
        "random",
        "(?<![A-Za-z0-9])(?=[A-Za-z0-9]{24})(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])[A-Za-z0-9]+",
        tentative=True,
    ),
)

# A string with at least this many distinct owners is classified as a copied example.
EXAMPLE_OWNER_THRESHOLD = 5
# Placeholders that documentation uses instead of real secrets.
_PLACEHOLDER = "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx"
_MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    detectors: Sequence[Detector] = DETECTORS,
    owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Return one row per match, with its `doc_id`, `kind`, offsets and `verdict`.

    The match spans the zero-based code points [`start`, `end`), and the secret within it spans the
    bytes [`first_byte`, `end_byte`). `n_owners` and `n_repositories` count the distinct values of
    `owner_col` and `repository_col` per `fingerprint`, treating null as one value. The verdict is
    'example' for a placeholder or a string with at least `owner_threshold` owners, 'shared' for
    one with multiple owners, 'weak' for one that does not look random, and 'live' otherwise.

    Null text has no matches. Rows with a null id are dropped, ids are deduplicated, other columns
    are ignored, and empty input gives empty output.
    """
    docs_with_owner = docs.select(
        "doc_id",
        "text",
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
    )
    candidates = materialize(
        _find_candidates(deduplicate_by_id(docs_with_owner), detectors)
    )
    # Partial aggregation before each shuffle keeps a very common string from becoming a hot key.
    owner_counts = (
        candidates.groupBy("fingerprint", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("repositories"))
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
    verdict_rules = {
        "example": F.col("placeholder") | (F.col("n_owners") >= owner_threshold),
        "shared": F.col("n_owners") > 1,
        "weak": ~F.col("random"),
    }
    is_tentative = F.col("kind").isin(
        [detector.kind for detector in detectors if detector.tentative]
    )
    return (
        skew_aware_join(candidates, owner_counts, ["fingerprint"], "inner")
        .select(
            *("doc_id", "kind", "start", "end", "first_byte", "end_byte"),
            *("fingerprint", "n_owners", "n_repositories"),
            first_matching_label(verdict_rules, "live").alias("verdict"),
        )
        .filter(~is_tentative | (F.col("verdict") == "live"))
    )


def redact_secrets(
    docs: DataFrame,
    secrets: DataFrame,
    marker: str = "[SECRET]",
    length_col: str = "n_chars",
) -> DataFrame:
    """Return all documents, replacing each non-example secret from `find_secrets` with `marker`.

    Overlapping or adjacent secrets share one marker. `length_col`, if present, is updated for
    redacted rows. Ids are handled as in `find_secrets`. Other values, including nulls, are preserved.
    """
    docs = deduplicate_by_id(docs)
    window = Window.partitionBy("doc_id").orderBy("first_byte", "end_byte")
    prev_max_end = F.max("end_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.zeroifnull("reached").alias("start"), F.col("first_byte").alias("end")
    )
    starts_redaction = F.col("reached").isNull() | (
        F.col("first_byte") > F.col("reached")
    )
    redactions = materialize(
        secrets.filter(F.col("verdict") != "example")
        .withColumn("reached", prev_max_end)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(starts_redaction, gap))).alias("gaps"),
            F.max("end_byte").alias("end_byte"),
        )
    )

    def redact(data: Column) -> Column:
        gaps = F.transform(
            "gaps",
            lambda span: data.substr(span["start"] + 1, span["end"] - span["start"]),
        )
        segments = F.array_append(gaps, F.substr(data, F.col("end_byte") + 1))
        return F.array_join(segments.cast("array<string>"), marker)

    # Slice by byte offset, since character offsets would rescan the text for every secret.
    redacted_text = let(F.col("row.text").cast("binary"), redact)
    affected_docs, unaffected_docs = split_by_id(docs, redactions)
    redacted_docs = (
        affected_docs.select("doc_id", F.struct("*").alias("row"))
        .join(redactions, "doc_id")
        .select(F.col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )
    if length_col in docs.columns:
        redacted_docs = redacted_docs.withColumn(
            length_col, F.length("text").try_cast(dict(docs.dtypes)[length_col])
        )
    return unaffected_docs.union(redacted_docs)


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each match with its offsets, computed as a running sum of gap and match lengths."""
    window = Window.partitionBy("doc_id", "kind").orderBy("number")
    matches = F.flatten(F.array_compact(F.array(*map(_extract_matches, detectors))))
    return (
        docs.select("doc_id", "owner", "repository", F.inline(matches))
        .withColumn("end", F.sum("advance").over(window))
        .withColumn("end_byte", F.sum("advance_bytes").over(window))
        .filter("long_enough")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("first_byte", F.col("end_byte") - F.col("secret_bytes"))
        .drop(
            "number",
            "advance",
            "advance_bytes",
            "length",
            "secret_bytes",
            "long_enough",
        )
    )


def _extract_matches(detector: Detector) -> Column:
    """Return an array with one struct per match in `text`, or null if there are no matches."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)

    def build_match_struct(match: Column, index: Column) -> Column:
        secret = match["secret"]
        consumed_text = F.concat(match["gap"], match["whole"])
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            index.alias("number"),
            F.length(consumed_text).alias("advance"),
            F.octet_length(consumed_text).alias("advance_bytes"),
            F.length(match["whole"]).alias("length"),
            F.octet_length(secret).alias("secret_bytes"),
            (F.length(secret) >= detector.min_length).alias("long_enough"),
            F.sha2(secret, 256).alias("fingerprint"),
            secret.rlike(_PLACEHOLDER).alias("placeholder"),
            _looks_random(secret).alias("random"),
        )

    segments = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("secret"),
    )
    matches = F.filter(segments, lambda segment: segment["whole"].isNotNull())
    passes_prefilter = reduce(or_, map(text.contains, detector.needs))
    return F.when(
        passes_prefilter & text.rlike(detector.pattern),
        F.transform(matches, build_match_struct),
    )


def _looks_random(secret: Column) -> Column:
    n_distinct = F.size(F.array_distinct(F.split(secret, "")))
    return (
        (n_distinct >= _MIN_DISTINCT_CHARACTERS)
        & secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
    )
