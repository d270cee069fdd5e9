"""Toxicity scoring based on lexicon matches and their surrounding context."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import RaggedArray
from orderloom.llm.lexicon import TermMatcher, Term
from orderloom.llm.tasks import map_column
from orderloom.llm.training import predict_proba
from orderloom.llm.words import WHITE_SPACE, TokenizedBatch, build_byte_classes

# Multiplier applied to a term's weight per unit of edit distance.
EDIT_FACTOR = 0.6
# Context multipliers: quoted or reported terms are only mentions, while targeted abuse is worse.
QUOTED_FACTOR = 0.1
REPORTED_FACTOR = 0.4
AIMED_FACTOR = 1.6
# Maximum distance in bytes from a term to a quotation mark and to a cue word.
QUOTE_REACH, CUE_REACH = 200, 40
# Abuse tends to cluster, so match scores are also summed over a sliding window of this many words.
BURST_WORDS = 200
# An untrained model flags a text with two plain matches, or one that targets the reader.
DEFAULT_WEIGHTS = (-4.5, 4.0, 1.5, 0.0)

_BYTE_CLASSES = build_byte_classes(WHITE_SPACE + '.,;:!?"()[]{}<>|/=_-')
_EDGE_PUNCTUATION = string.punctuation + "“”„«»‘’…—–¿¡"
_QUOTE_MARK = '["“”„«»]'
_OPEN_QUOTE = re.compile(rf'(?:(?<![^\s(:])["“„»]|« ?)(?!\s)(?:(?!{_QUOTE_MARK}).)*\Z')
_CLOSING_QUOTE = re.compile(rf".*?{_QUOTE_MARK}")
# Cue words for reported speech and second-person address, in the languages of `STOP_WORDS`.
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|called|calling|quoted|word|term|slur"
    r"|dit|écrit|traité|mot|sagte|schrieb|nannte|wort|dijo|escribió|llamó|palabra)\b"
)
_SECOND_PERSON = re.compile(
    r"\b(?:you|your|yourself|vous|toi|dich|dir|bist|eres|usted|tú)\b"
)


@dataclass(frozen=True)
class NormalizedWords:
    """The words in a batch of texts, lowercased and stripped of surrounding punctuation."""

    places: TokenizedBatch
    distinct: pa.Array
    numbers: RaggedArray
    """Each word's index into `distinct`, grouped by text."""

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedWords:
        """Tokenize texts, keeping symbols inside words because they may substitute for letters."""
        tokenized = TokenizedBatch.of(pc.utf8_lower(texts), _BYTE_CLASSES)
        raw = tokenized.strings().dictionary_encode()
        trimmed = pc.utf8_trim(raw.dictionary, _EDGE_PUNCTUATION).dictionary_encode()
        word_ids = trimmed.indices.to_numpy()[raw.indices.to_numpy()]
        return cls(
            tokenized, trimmed.dictionary, RaggedArray(word_ids, tokenized.bounds)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression weights. `fit_toxicity` learns both from labels."""

    terms: tuple[Term, ...]
    harmless: tuple[str, ...] = ()
    """Allowlist of benign words that would otherwise match as a term's variant or misspelling."""
    weights: tuple[float, ...] = DEFAULT_WEIGHTS
    """The intercept, followed by the coefficients for `features`."""

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Null and empty texts have no matches."""
        return map_column(
            text,
            lambda texts: pa.array(predict_proba(self.features(texts), self.weights)),
            "double",
        )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (-1 if none) and its edit distance."""
        return _get_matcher(self.terms).match(words)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return log1p of each text's maximum window score, total match score and scaled length."""
        words = NormalizedWords.of(texts)
        term_indices, edit_distances = self.match(words.distinct)
        weights = (
            np.array([*(term.weight for term in self.terms), 0])[term_indices]
            * EDIT_FACTOR**edit_distances
        )
        is_allowlisted = pc.is_in(words.distinct, pa.array(self.harmless, pa.string()))
        weights[is_allowlisted.to_numpy(zero_copy_only=False)] = 0

        positions = np.flatnonzero((weights > 0)[words.numbers.values])
        matches = RaggedArray(
            positions, np.searchsorted(positions, words.numbers.bounds)
        )
        context_factors = [
            _word_context_factor(words.places, *match)
            for match in zip(matches.owners.tolist(), positions.tolist())
        ]
        match_scores = weights[words.numbers.values[positions]] * context_factors
        prefix_sums = np.append(0, np.cumsum(match_scores))
        window_ends = np.minimum(
            np.searchsorted(positions, positions + BURST_WORDS),
            matches.bounds[matches.owners + 1],
        )
        max_window_scores = np.zeros(len(texts))
        np.maximum.at(
            max_window_scores,
            matches.owners,
            prefix_sums[window_ends] - prefix_sums[:-1],
        )
        total_scores = RaggedArray(match_scores, matches.bounds).sums()
        return np.log1p(
            np.column_stack(
                [max_window_scores, total_scores, words.numbers.sizes / BURST_WORDS]
            )
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, unmodified and scored independently."""
    return docs.filter(model.score("text") < threshold)


def context_factor(before: str, after: str) -> float:
    """Return a term's weight multiplier, given the lowercase text around it on the same line."""
    before = before.rpartition("\n")[2]
    after = after.partition("\n")[0]
    if _CLOSING_QUOTE.match(after) and _OPEN_QUOTE.search(before):
        return QUOTED_FACTOR
    search_start = max(len(before) - CUE_REACH, 0)
    if _REPORTED_SPEECH.search(before, search_start):
        return REPORTED_FACTOR
    return AIMED_FACTOR if _SECOND_PERSON.search(before, search_start) else 1.0


def _word_context_factor(
    words: TokenizedBatch, text_index: int, word_index: int
) -> float:
    data, (text_start, text_end) = (
        words.texts.values,
        words.texts.bounds[text_index : text_index + 2],
    )
    start = words.starts[word_index]
    end = words.ends[word_index]
    contexts = (
        data[max(start - QUOTE_REACH, text_start) : start],
        data[end : min(end + QUOTE_REACH, text_end)],
    )
    return context_factor(
        *(context.tobytes().decode(errors="ignore") for context in contexts)
    )


@lru_cache(maxsize=1)
def _get_matcher(terms: tuple[Term, ...]) -> TermMatcher:
    """Return a matcher cached per worker, so its states are reused across tasks."""
    return TermMatcher(terms)
