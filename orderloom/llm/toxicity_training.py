"""Training of the toxicity lexicon (words and stems) and model weights from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray, find_run_starts
from orderloom.llm.lexicon import Term
from orderloom.llm.tasks import Columns, map_batches, map_column, map_partitions
from orderloom.llm.toxicity import DEFAULT_WEIGHTS, NormalizedWords, ToxicityModel
from orderloom.llm.training import MAX_TRAINING_ROWS, fit_logistic, sample_training_data
from orderloom.sources.scratch import materialize, scratch_block

# Maximum sizes of a model's lexicon and allowlist.
MAX_TERMS, MAX_HARMLESS = 5_000, 100_000
STEM_LENGTHS = range(3, 8)
# Each occurrence of a word or stem counts as one vote, capped at this many per document.
MAX_VOTES = 3
# A term's minimum toxic document frequency, and its minimum lift in toxic over clean documents.
MIN_DOCUMENTS, MIN_LIFT = 3, 10


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    known_terms: Sequence[Term] = (),
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on at most `max_rows` labelled documents, selected by `sample_training_data`.

    Features come only from the text. `known_terms` are always in the lexicon, regardless of the
    labels. Unless the sample contains both classes, they are the only terms.
    """
    with scratch_block(docs.sparkSession):
        sample_df = sample_training_data(docs, labels, label_col, max_rows)
        votes_df = materialize(_aggregate_votes(sample_df))
        model = ToxicityModel((*known_terms, *_learn_terms(votes_df)))
        model = replace(model, harmless=_build_allowlist(votes_df, model))
        features_df = map_batches(
            sample_df,
            lambda batch: [
                batch["doc_id"],
                batch["label"],
                *model.features(batch["text"]).T,
            ],
            "doc_id bigint, label boolean, burst double, total double, length double",
        )
        _, is_toxic, *features = features_df.toArrow().sort_by("doc_id").columns
    weights = fit_logistic(
        np.column_stack(features), is_toxic.to_numpy(), DEFAULT_WEIGHTS
    )
    return replace(model, weights=weights)


def _aggregate_votes(sample_df: DataFrame) -> DataFrame:
    """Sum the `toxic` votes, `clean` votes and `toxic_docs` count for each word and stem."""
    count_cols = ("toxic", "clean", "toxic_docs")
    batch_counts_df = map_partitions(
        sample_df,
        lambda batches: (
            columns for batch in batches for columns in _count_votes(batch)
        ),
        "entry string, is_stem boolean, toxic bigint, clean bigint, toxic_docs bigint",
    )
    return batch_counts_df.groupBy("entry", "is_stem").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _count_votes(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = NormalizedWords.of(batch["text"])
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)
    doc_indices = words.numbers.owners
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    for stem_length in (None, *STEM_LENGTHS):
        candidates = (
            pc.utf8_slice_codeunits(words.distinct, 0, stem_length)
            if stem_length
            else words.distinct
        )
        entries = candidates.dictionary_encode()
        is_long_enough = (word_lengths >= (stem_length or 1))[words.numbers.values]
        entry_ids = entries.indices.to_numpy()[words.numbers.values[is_long_enough]]
        pair_keys = np.sort(doc_indices[is_long_enough] << 32 | entry_ids)
        occurrences = RaggedArray(
            pair_keys, np.append(find_run_starts(pair_keys), len(pair_keys))
        )
        pair_docs, pair_entries = np.divmod(pair_keys[occurrences.bounds[:-1]], 1 << 32)
        votes = np.minimum(occurrences.sizes, MAX_VOTES)
        totals = [
            np.bincount(pair_entries, weights, len(entries.dictionary)).astype(np.int64)
            for weights in (
                votes * is_toxic[pair_docs],
                votes * ~is_toxic[pair_docs],
                is_toxic[pair_docs],
            )
        ]
        observed_ids = np.flatnonzero(totals[0] + totals[1])
        is_stem = np.full(len(observed_ids), stem_length is not None)
        yield entries.dictionary.take(observed_ids), is_stem, *(
            counts[observed_ids] for counts in totals
        )


def _learn_terms(votes_df: DataFrame) -> list[Term]:
    """Select the words and stems that are significantly overrepresented in toxic texts."""
    n_entries, total_toxic, total_clean = votes_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    prior_odds = total_toxic / total_clean
    toxic_votes = F.col("toxic")
    clean_votes = F.col("clean")
    toxic_rate = toxic_votes / (toxic_votes + clean_votes)
    # Compare each entry's proportion of toxic votes with the overall proportion.
    log_likelihood_ratio = toxic_votes * F.log(
        toxic_rate * (1 + prior_odds) / prior_odds
    ) + F.coalesce(clean_votes * F.log((1 - toxic_rate) * (1 + prior_odds)), F.lit(0))
    candidates = (
        votes_df.filter(
            (F.col("toxic_docs") >= MIN_DOCUMENTS)
            & (toxic_votes >= MIN_LIFT * prior_odds * clean_votes)
        )
        .filter(log_likelihood_ratio >= log(n_entries))
        .orderBy(log_likelihood_ratio.desc(), "entry", "is_stem")
        .take(MAX_TERMS)
    )
    return _prune_redundant_stems(candidates, prior_odds)


def _prune_redundant_stems(candidates: list[Row], prior_odds: float) -> list[Term]:
    """Keep a stem only if it meets the thresholds after excluding votes covered by longer terms."""
    terms = []
    covered_toxic = Counter()
    covered_clean = Counter()
    for row in sorted(
        candidates, key=lambda row: (-len(row.entry), row.is_stem, row.entry)
    ):
        toxic_votes = row.toxic - row.is_stem * covered_toxic[row.entry]
        clean_votes = max(row.clean - row.is_stem * covered_clean[row.entry], 0)
        if toxic_votes >= max(MIN_DOCUMENTS, MIN_LIFT * prior_odds * clean_votes):
            terms.append(
                Term(
                    row.entry,
                    toxic_votes / (toxic_votes + clean_votes + 1),
                    row.is_stem,
                )
            )
            for prefix_length in range(1, len(row.entry) + 1):
                covered_toxic[row.entry[:prefix_length]] += toxic_votes
                covered_clean[row.entry[:prefix_length]] += clean_votes
    return terms


def _build_allowlist(votes_df: DataFrame, model: ToxicityModel) -> tuple[str, ...]:
    """Return words that occur mostly in clean texts and match a term, excluding exact matches."""
    matches_term = map_column(
        "entry", lambda words: pa.array(model.match(words)[0] >= 0), "boolean"
    )
    clean_words_df = votes_df.filter(
        ~F.col("is_stem") & (F.col("clean") > F.col("toxic"))
    )
    false_positives = (
        clean_words_df.filter(matches_term)
        .orderBy(F.desc("clean"), "entry")
        .take(MAX_HARMLESS)
    )
    return tuple(
        sorted(
            {row.entry for row in false_positives} - {term.text for term in model.terms}
        )
    )
