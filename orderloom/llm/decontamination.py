"""Detect benchmark contamination in training documents using spaced seeds and native Spark SQL.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions that break every contiguous n-gram (Ma, Tromp and Li, "PatternHunter",
2002). Matching seeds align a document with an item, and the surrounding words are then compared
individually.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
    coalesce_text,
    get_deduplicated_texts,
    exclude_by_ids,
)
from orderloom.llm.expressions import let, map_sliding_windows, split_words
from orderloom.sources.scratch import materialize, materialize_result

# Benchmarks of up to this many words are broadcast to avoid shuffling the corpus seeds.
# Larger benchmarks use a shuffle join.
MAX_BROADCAST_WORDS = 2_000_000

_ALIGNMENT_KEY = ["doc_id", "item", "shift"]


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a document to an item, and seed masks that guarantee detection."""

    window_words: int = 13
    substitutions: int = 2
    """Maximum number of mismatches within `window_words` consecutive words."""
    item_share: float = 0.8
    """Alternative threshold: fraction of an item matched. Catches short and interrupted items."""
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self) -> None:
        seed_positions = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window_words - len(mask) + 1)
        ]
        for mismatch_positions in combinations(
            range(self.window_words), self.substitutions
        ):
            if not any(seed.isdisjoint(mismatch_positions) for seed in seed_positions):
                raise ValueError(
                    f"no mask survives substitutions at the positions {mismatch_positions}"
                )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair that matches within the tolerance.

    `matched_words` and `item_share` measure how much of the item matches. `first_word` and
    `end_word` are zero-based word offsets in the document. Words are case-insensitive runs of
    letters and digits. Null texts and texts shorter than every mask never match. Documents with a
    null id are dropped, while item ids may be null. Both inputs are deduplicated and other columns
    are ignored. The result is empty if either input is empty.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _compute_overlaps(get_deduplicated_texts(docs), benchmark, tolerance),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the documents that `find_benchmark_overlaps` would report, preserving all columns."""
    docs = deduplicate_by_id(docs)
    find_overlaps = partial(
        _compute_overlaps, select_id_and_text(docs), benchmark, tolerance
    )
    return exclude_by_ids(docs, materialize_result(docs.sparkSession, find_overlaps))


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    hashed_items = materialize(
        benchmark.select("item_id", _hash_words().alias("item_words"))
        .distinct()
        .withColumn("item", F.xxhash64("item_words"))
    )
    items = hashed_items.select("item", "item_words").dropDuplicates(["item"])
    word_count = hashed_items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    maybe_broadcast = (
        F.broadcast if word_count <= MAX_BROADCAST_WORDS else lambda df: df
    )

    item_seeds = _generate_seeds(items, "item", F.col("item_words"), tolerance).toDF(
        "item", "at", "seed"
    )
    alignments = materialize(
        _generate_seeds(texts, "doc_id", _hash_words(), tolerance)
        .join(maybe_broadcast(item_seeds), "seed")
        .withColumn("shift", F.col("position") - F.col("at"))
        .groupBy(*_ALIGNMENT_KEY)
        .agg(F.min("at").alias("first_hit"), F.max("at").alias("last_hit"))
    )
    candidates = filter_by_ids(texts, alignments).select(
        "doc_id", _hash_words().alias("words")
    )
    word_matches = _match_aligned_words(
        alignments.join(candidates, "doc_id").join(maybe_broadcast(items), "item"),
        tolerance,
    )
    match_count = F.size(F.array_distinct(F.flatten(F.collect_list("matches"))))
    return (
        word_matches.groupBy("doc_id", "item")
        .agg(
            match_count.alias("matched_words"),
            (match_count / F.max("item_size")).alias("item_share"),
            F.min(F.array_min("matches") + F.col("shift")).alias("first_word"),
            F.max(F.array_max("matches") + F.col("shift") + 1).alias("end_word"),
            F.bool_or("fills_window").alias("fills_window"),
        )
        .filter(F.col("fills_window") | (F.col("item_share") >= tolerance.item_share))
        .join(hashed_items.select("item", "item_id"), "item")
        .select(
            "doc_id", "item_id", "matched_words", "item_share", "first_word", "end_word"
        )
    )


def _hash_words() -> Column:
    words = split_words(F.lower(coalesce_text()), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(words, lambda word: F.xxhash64(word))


def _generate_seeds(
    rows: DataFrame, key: str, words: Column, tolerance: MatchTolerance
) -> DataFrame:
    """Return a (`key`, `position`, `seed`) row for every mask at every word position."""

    def seeds_for_mask(mask: str, hashes: Column) -> Column:
        return map_sliding_windows(
            hashes,
            len(mask),
            lambda start: F.xxhash64(
                F.lit(int(mask, 2)),
                *(hashes[start + offset] for offset in _mask_offsets(mask)),
            ),
        )

    seeds_by_mask = let(
        words,
        lambda hashes: F.array(
            *(seeds_for_mask(mask, hashes) for mask in tolerance.masks)
        ),
    )
    return rows.select(key, F.explode_outer(seeds_by_mask).alias("seeds")).select(
        key, F.posexplode("seeds").alias("position", "seed")
    )


def _match_aligned_words(alignments: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return the matching item positions within a window of the seed hits, as `matches`."""
    window_size = tolerance.window_words
    min_matches = tolerance.window_words - tolerance.substitutions
    shift = F.col("shift")
    start = F.greatest(F.col("first_hit") - window_size, -shift, F.lit(0))
    end = F.least(
        F.col("last_hit") + 2 * window_size,
        F.size("words") - shift,
        F.size("item_words"),
    )
    matches = F.filter(
        F.sequence(start, end - 1),
        lambda pos: F.col("item_words")[pos] == F.col("words")[pos + shift],
    )

    def has_matching_window(positions: Column) -> Column:
        spans = map_sliding_windows(
            positions,
            min_matches,
            lambda i: positions[i + min_matches - 1] - positions[i],
        )
        return F.exists(spans, lambda span: span < window_size)

    return alignments.select(
        *_ALIGNMENT_KEY,
        F.size("item_words").alias("item_size"),
        matches.alias("matches"),
    ).withColumn("fills_window", let(F.col("matches"), has_matching_window))
