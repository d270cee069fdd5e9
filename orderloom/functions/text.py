"""Column expressions for code normalization and filtering, width checks and string formatting."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers in printed messages are padded to this width for alignment.
NUMBER_WIDTH = 5

_CODE_WIDTH = 3


def normalize_code(code: Column | str) -> Column:
    """Normalize a code by trimming trailing spaces and converting it to uppercase."""
    return F.upper(F.rtrim(code))


def code_pushdown_filter(column: str, codes: Iterable[str]) -> Column:
    """Build a Parquet pushdown prefilter that matches every unnormalized variant of `codes`."""
    prefixes = sorted(
        {
            prefix
            for code in codes
            for prefix in _case_variant_prefixes(code, _CODE_WIDTH)
        }
    )
    return reduce(
        or_, (F.col(column).startswith(prefix) for prefix in prefixes), F.lit(False)
    )


def code_range_pushdown_filter(
    column: str, first: str | None, last: str | None
) -> Column:
    """Build a Parquet pushdown prefilter for an inclusive code range, by first character only."""
    low = (first or "\0")[0]
    high = "\x7f" if last is None else min(last[:1], "\x7f")
    lowercase = [letter for letter in ascii_lowercase if low <= letter.upper() <= high]
    raw_code = F.col(column)
    predicate = (raw_code <= " \U0010ffff") | (raw_code >= "\x80")
    for start, end in [
        (low, high or low),
        *([(lowercase[0], lowercase[-1])] if lowercase else []),
    ]:
        predicate |= (raw_code >= start) & (raw_code < chr(ord(end) + 1))
    return predicate


def _case_variant_prefixes(code: str, max_length: int) -> list[str]:
    """Return the first `max_length` characters of every string that uppercases to `code`."""
    if not code or not max_length:
        return [""]
    return [
        first_char + rest
        for size in range(1, min(len(code), 3) + 1)
        for first_char in _build_lowercase_map().get(code[:size], "")
        + (code[0] if size == 1 else "")
        for rest in _case_variant_prefixes(code[size:], max_length - 1)
    ]


@cache
def _build_lowercase_map() -> dict[str, str]:
    """Map each uppercase form (up to three characters) to the characters that uppercase to it."""
    variants: dict[str, str] = {}
    for character in map(chr, range(0x20000)):
        if character.upper() != character:
            variants[character.upper()] = (
                variants.get(character.upper(), "") + character
            )
    return variants


def pad_number(number: Column | str, width: int) -> Column:
    """Cast a number to a string and right-pad it with spaces to `width`, without truncating."""
    digits = (F.col(number) if isinstance(number, str) else number).cast("string")
    return F.rpad(digits, F.greatest(F.length(digits), F.lit(width)), " ")


def text_width(text: Column | str) -> Column:
    """Return the length used for column width checks: code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other letters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def digits_only(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]", "")


def format_composite_key(*columns: str) -> Column:
    """Format a composite key as a pipe-delimited string, such as `17|HSK` or `17|null`."""
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns]
    return F.concat_ws("|", *parts)


def concat_message(*parts: Column | str) -> Column:
    """Concatenate string literals and column values. Return null if any value is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))
