"""Heuristic quality rules, compiled from a table of thresholds into one Spark projection.

The metrics and default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import coalesce_text
from orderloom.llm.expressions import let, map_sliding_windows, split_words

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 3

# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    der die und den von zu das mit sich für auf im ist dem nicht ein eine als
    el y los se del las por con una no su para es al lo
    """.split())

# Maps each ratio to its (numerator, denominator) counts. A ratio is 0 if its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
COUNTS = tuple(dict.fromkeys(count for counts in RATIOS.values() for count in counts))


@dataclass(frozen=True)
class Rule:
    """An inclusive range check on one of the metrics in `COUNTS` or `RATIOS`."""

    measure: str
    at_least: float = 0
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(f"{self.measure} is not one of {(*COUNTS, *RATIOS)}")

    def fails(self, counts: Column) -> Column:
        """Return a boolean column that is true where the `counts` struct violates the rule."""
        if self.measure in RATIOS:
            numerator, denominator = RATIOS[self.measure]
            value = F.coalesce(
                F.try_divide(counts[numerator], counts[denominator]), F.lit(0)
            )
        else:
            value = counts[self.measure]
        return ~value.between(self.at_least, self.at_most)


# Rules that apply regardless of language and genre.
BASE_RULES = (
    Rule("n_words", at_least=50),
    Rule("repeat_word_share", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", at_least=3, at_most=10),
    Rule("symbols_per_word", at_most=0.1),
    Rule("stop_word_share", at_least=0.04),
    Rule("capital_share", at_most=0.3),
    Rule("dup_line_share", at_most=0.3),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add a `counts` struct, a `failed` array of out-of-range metrics, and a `kept` flag.

    Each row is evaluated on its own `text` regardless of id, so duplicate rows are preserved. Null
    text is treated as empty and has counts of 0. Existing columns with these names are replaced.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [F.when(rule.fails(counts), rule.measure) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return F.struct(
            counts.alias("counts"),
            failed.alias("failed"),
            (F.size(failed) == 0).alias("kept"),
        )

    # Exploding a one-element array evaluates the rules once, however the fields are used downstream.
    result = F.transform(
        F.array(text_counts(coalesce_text(), stop_words)), evaluate_rules
    )
    return docs.drop("counts", "failed", "kept").select("*", F.inline_outer(result))


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct with the `COUNTS` metrics of a text.

    Words are split on ASCII whitespace, and characters are code points. Blank lines are ignored,
    and a line is a duplicate if it equals an earlier one. `n_repeat_words` counts the words covered
    by any trigram that occurs more than once in the text.
    """

    def filter_lines(lines: Column, pattern: str) -> Column:
        return F.filter(lines, lambda line: line.rlike(pattern))

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        matched_stop_words = F.filter(words, lambda word: word.isin(*stop_words))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars(_SYMBOLS),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": F.size(matched_stop_words),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(filter_lines(lines, r"^\s*[-*•‣◦]\s")),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(*(counts[name].cast("bigint").alias(name) for name in COUNTS))

    words = split_words(text, f"[{_SPACE}]")
    lines = filter_lines(F.split(text, "\n"), f"[^{_SPACE}]")
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting so that duplicates are adjacent."""

    def encode_ngram(start: Column) -> Column:
        # Strings sort faster than structs, so append the start index as an extra word.
        ngram_words = (words[start + offset] for offset in range(_WINDOW_WORDS))
        return F.concat_ws(" ", *ngram_words, start.cast("string"))

    def find_duplicates(ngrams: Column) -> Column:
        def is_duplicate(keys: Column, i: Column) -> Column:
            return (keys[i] == F.get(keys, i - 1)) | (keys[i] == F.get(keys, i + 1))

        ngram_keys = F.transform(
            ngrams, lambda ngram: F.substring_index(ngram, " ", _WINDOW_WORDS)
        )
        return let(
            ngram_keys,
            lambda keys: F.filter(ngrams, lambda _, i: is_duplicate(keys, i)),
        )

    def get_word_positions(ngram: Column) -> Column:
        start = F.substring_index(ngram, " ", -1).cast("int")
        return F.sequence(start, start + (_WINDOW_WORDS - 1))

    duplicates = let(
        F.sort_array(map_sliding_windows(words, _WINDOW_WORDS, encode_ngram)),
        find_duplicates,
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )
