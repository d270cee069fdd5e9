"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further work.
2. Assign the remaining documents to a few candidate groups by signature, such that any two
   similar documents share a group. Most documents are not in any group.
3. For each tile of a group, build an inverted index over the full sets and use DivideSkip to find
   the documents that reach the required overlap with each query.
4. Compute connected components from the link counts and spanning forests that the tiles return.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray
from orderloom.llm.divide_skip import InvertedIndex
from orderloom.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
    get_deduplicated_texts,
    exclude_by_ids,
)
from orderloom.llm.signatures import signatures
from orderloom.llm.similarity import SimilarityConfig
from orderloom.llm.tasks import Columns, map_batches
from orderloom.llm.tiles import (
    BlockSize,
    Tile,
    connect_members,
    count_links,
    count_pairwise_overlaps,
)
from orderloom.llm.words import shingle_sets
from orderloom.operators.components import connected_components
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import materialize, materialize_result

BLOCK_SIZE = BlockSize(texts=256, shingles=500_000)
# Signatures are ranked by document frequency, bucketed by powers of this value.
BOILERPLATE_DOC_FREQUENCY = 4096.0


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BLOCK_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and match count, `n_links`.

    `component_id` is the lowest id in the document's connected component. Two documents are linked
    if their similarity is at or above the threshold. Text is split on ASCII whitespace with A-Z
    lowercased, and a text shorter than a shingle becomes a single shingle. Null or blank text has
    no shingles and no links. Shingles are compared by their 64-bit hashes. Null ids are dropped,
    rows are deduplicated by id, and other columns are ignored. Empty input gives an empty result.
    """

    def compute_components() -> DataFrame:
        documents, members, texts = _generate_candidates(
            get_deduplicated_texts(docs), similarity
        )
        find_pairs = partial(_find_similar_pairs, similarity=similarity)
        links = materialize(count_links(members, texts, block_size, find_pairs))
        roots = connected_components(links.drop("links")).toDF("item", "root")
        item_stats = (
            links.unionByName(roots, allowMissingColumns=True)
            .groupBy("item")
            .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
        )
        return skew_aware_join(documents, item_stats, ["item"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "item").alias("component_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )

    return materialize_result(docs.sparkSession, compute_components)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BLOCK_SIZE,
) -> DataFrame:
    """Keep the lowest-id document in each of the `jaccard_components`, with all its columns.

    Link counts are not needed, so near-duplicates that are already connected are not compared.
    """
    docs = deduplicate_by_id(docs)

    def find_duplicate_ids() -> DataFrame:
        documents, members, texts = _generate_candidates(
            select_id_and_text(docs), similarity
        )
        roots = connect_members(
            members,
            texts,
            block_size,
            partial(_find_similar_pairs, similarity=similarity),
        )
        with_roots = documents.join(roots, "item", "left")
        return with_roots.filter(F.col("doc_id") != F.coalesce("root", "item")).select(
            "doc_id"
        )

    return exclude_by_ids(
        docs, materialize_result(docs.sparkSession, find_duplicate_ids)
    )


def _generate_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with their `item`, candidate group members, and the members' texts."""
    profiles = materialize(
        map_batches(
            texts,
            lambda batch: _compute_signatures(batch, similarity),
            "doc_id bigint, n_shingles bigint, digest binary, common bigint, "
            "signatures array<bigint>",
        )
    )
    documents = materialize(_with_exact_duplicate_counts(profiles.drop("signatures")))
    distinct_profiles = exclude_by_ids(
        profiles, documents.filter(F.col("doc_id") != F.col("item"))
    )
    members = materialize(_assign_candidate_groups(distinct_profiles, documents))
    candidate_texts = filter_by_ids(
        texts, members.select(F.col("item").alias("doc_id"))
    )
    return documents, members, candidate_texts.toDF("item", "text")


def _compute_signatures(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Compute each shingle set's size, digest and signatures.

    `common` is the minimum number of signatures that any similar document must share.
    """
    sets = shingle_sets(batch["text"], similarity.shingle_words)
    digests = [blake2b(shingles, digest_size=16).digest() for shingles in sets]
    doc_signatures, min_shared = signatures(sets, similarity)
    return batch["doc_id"], sets.sizes, digests, min_shared, doc_signatures.to_arrow()


def _with_exact_duplicate_counts(profiles: DataFrame) -> DataFrame:
    """Add the document count (`copies`) and lowest id (`item`) of each distinct shingle set."""
    duplicates = (
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("item"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    coalesced_cols = {
        "item": F.coalesce("item", "doc_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        skew_aware_join(profiles, duplicates, ["digest"])
        .withColumns(coalesced_cols)
        .drop("digest")
    )


def _assign_candidate_groups(profiles: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign documents to candidate groups by prefix filtering their shared signatures.

    A signature's group id is the lowest `doc_id` that has it. One shared signature is enough to
    form a candidate pair, so each document can skip its last `common - 1` in any global ordering.
    Very frequent signatures (boilerplate) sort last, preceded by those whose group has few others
    of similar frequency, which near-duplicates share by chance.
    """
    postings = profiles.select("doc_id", F.explode("signatures").alias("signature"))
    bucket_size = F.count("*").over(
        Window.partitionBy("group", F.floor(F.log(4.0, "holders")))
    )
    sort_key = F.struct(
        F.floor(F.log(BOILERPLATE_DOC_FREQUENCY, "holders")), -bucket_size, "group"
    )
    shared_signatures = (
        postings.groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("group"))
        .filter(F.col("holders") > 1)
        .select("signature", sort_key.alias("order"))
    )
    prefix_size = F.greatest(F.size("shared") - F.col("common") + 1, F.lit(0))
    groups = F.sort_array(F.array_distinct(F.slice("shared.group", 1, prefix_size)))
    return (
        postings.join(shared_signatures, "signature")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("order")).alias("shared"))
        .join(documents, "doc_id")
        .filter(prefix_size > 0)
        .select("item", "n_shingles", "copies", groups.alias("groups"))
        .select("*", F.posexplode("groups").alias("place", "group"))
        .withColumn("earlier_groups", F.slice("groups", 1, F.col("place")))
        .drop("groups", "place")
    )


def _find_similar_pairs(tile: Tile, similarity: SimilarityConfig) -> np.ndarray:
    """Return a tile's adjacency matrix by indexing its right side and probing with its left."""
    sets = shingle_sets(tile.rows["text"], similarity.shingle_words)
    index = InvertedIndex(sets.take(tile.right))
    # Compare each pair only once: in its first shared group, and in one direction.
    skip_mask = (
        count_pairwise_overlaps(RaggedArray.from_arrow(tile.rows["earlier_groups"])) > 0
    )
    if np.array_equal(tile.left, tile.right):
        skip_mask |= ~np.tri(len(sets), k=-1, dtype=bool)
    min_overlaps = np.where(
        skip_mask, len(sets.values) + 1, similarity.required_overlaps(sets.sizes)
    )

    adjacency = np.zeros_like(skip_mask)
    for query in tile.left:
        adjacency[
            query,
            tile.right[index.search(sets[query], min_overlaps[query, tile.right])],
        ] = True
    return adjacency | adjacency.T
