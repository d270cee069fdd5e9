"""Tiled pairwise search within groups of texts that may be too large for one task.

Each group is hash-partitioned into blocks of bounded size. A tile compares one block with itself
or two blocks with each other. Every pair of group members is covered by exactly one tile, and
nearly all groups fit in a single tile. A tile emits at most one row per member, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray, find_run_starts
from orderloom.llm.tasks import Columns, map_partitions, regroup_batches_by_key
from orderloom.operators.components import connected_components
from orderloom.operators.joins import skew_aware_join, get_shuffle_partitions
from orderloom.sources.scratch import materialize

_TILE_KEY = ["group", "low_block", "high_block"]
_TILES_PER_BATCH = 256
_ELEMENTS_PER_CHUNK = 4096


@dataclass(frozen=True)
class BlockSize:
    """Upper bounds on the average number of texts and shingles per block."""

    texts: int
    shingles: int

    def blocks_for(self, texts: Column, shingles: Column) -> Column:
        """Return the number of blocks needed for the given text and shingle counts."""
        return F.least(
            F.ceil(F.greatest(texts / self.texts, shingles / self.shingles)), texts
        )


@dataclass(frozen=True)
class Tile:
    """Member rows sorted by `item`, with the row indices of the left and right blocks."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Tile:
        """Build a tile from its rows. In a single-block tile, both sides cover every row."""
        block = rows["block"].to_numpy()
        sides = (
            np.flatnonzero(block == rows[side].to_numpy()) for side in _TILE_KEY[1:]
        )
        return cls(rows, *sides)


TileSearchFn = Callable[[Tile], np.ndarray]
"""Returns a tile's symmetric adjacency matrix, with at least the links between its two sides."""


def count_links(
    members: DataFrame, texts: DataFrame, size: BlockSize, search: TileSearchFn
) -> DataFrame:
    """Return partial `links` counts to sum per `item`, each with a connected item in `linked_to`.

    `members` has one row per `group` and `item`, with `n_shingles`, `copies` (the weight of a link
    to that item) and any other columns `search` needs. `texts` maps each item to its `text`.
    """
    sized_df = _with_block_counts(members, size)
    unsettled_df = sized_df.withColumns(
        {"settled": F.lit(False), "open_blocks": F.col("blocks")}
    )
    return _search_tiles(_replicate_to_tiles(unsettled_df, texts), search)


def connect_members(
    members: DataFrame, texts: DataFrame, size: BlockSize, search: TileSearchFn
) -> DataFrame:
    """Map each non-root `item` to its `root`, the smallest item in its connected component.

    Unlike `count_links`, this does not need every link. A large group is first partitioned into
    blocks with two different hash salts, which takes linear work and connects nearly all members
    of a near-duplicate group. Only members left outside the group's largest component are then
    compared with all the others.
    """
    sized_df = _with_block_counts(members.withColumn("copies", F.lit(1)), size)
    sized_df = materialize(sized_df.join(texts, "item"))
    is_large = F.col("blocks") > 1
    block = F.col("deal") * F.col("blocks") + F.pmod(
        F.xxhash64("item", "deal"), "blocks"
    )
    salted_df = sized_df.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), is_large.cast("int")))
    )
    tiled_df = salted_df.withColumns(
        dict.fromkeys(["block", "low_block", "high_block"], block)
    )
    roots_df = connected_components(_search_tiles(tiled_df, search).drop("links")).toDF(
        "item", "root"
    )
    if sized_df.filter(is_large).isEmpty():
        return roots_df

    large_groups_df = sized_df.filter(is_large).drop("blocks")
    flagged_df = _flag_largest_component(
        large_groups_df.drop("text").join(roots_df, "item", "left"), size
    )
    large_group_texts_df = large_groups_df.select("item", "text").dropDuplicates(
        ["item"]
    )
    links_df = _search_tiles(
        _replicate_to_tiles(flagged_df, large_group_texts_df), search
    )
    return connected_components(roots_df.union(links_df.drop("links"))).toDF(
        "item", "root"
    )


def _with_block_counts(members: DataFrame, size: BlockSize) -> DataFrame:
    """Drop single-member groups and add each group's block count as `blocks`."""
    groups_df = _aggregate_totals(members, "group").filter(F.col("texts") > 1)
    n_blocks = size.blocks_for(F.col("texts"), F.col("shingles"))
    return skew_aware_join(
        members, groups_df.select("group", n_blocks.alias("blocks")), ["group"], "inner"
    )


def _flag_largest_component(members: DataFrame, size: BlockSize) -> DataFrame:
    """Flag each group's largest component as `settled`, dropping groups with only one component.

    The first `open_blocks` of a group's `blocks` are reserved for its unsettled members.
    """
    members = members.withColumn("root", F.coalesce("root", "item"))
    largest = F.max(F.struct("texts", "shingles", "root"))
    unsettled_totals = (F.sum(name) - largest[name] for name in ("texts", "shingles"))
    n_open_blocks = size.blocks_for(*unsettled_totals)
    groups_df = (
        _aggregate_totals(members, "group", "root")
        .groupBy("group")
        .agg(
            largest["root"].alias("settled_root"),
            n_open_blocks.alias("open_blocks"),
            (
                n_open_blocks + size.blocks_for(largest["texts"], largest["shingles"])
            ).alias("blocks"),
        )
    )
    joined_df = skew_aware_join(
        members, groups_df.filter(F.col("open_blocks") > 0), ["group"], "inner"
    )
    return joined_df.withColumn("settled", F.col("root") == F.col("settled_root"))


def _aggregate_totals(members: DataFrame, *keys: str) -> DataFrame:
    totals = F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles")
    return members.groupBy(*keys).agg(*totals)


def _replicate_to_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each member once per block to compare with, skipping pairs of settled blocks."""
    is_settled = F.col("settled")
    n_blocks = F.col("blocks")
    n_open_blocks = F.col("open_blocks")
    item_hash = F.xxhash64("item")
    block = F.when(
        is_settled, n_open_blocks + F.pmod(item_hash, n_blocks - n_open_blocks)
    )
    n_replicas = F.when(is_settled, n_open_blocks).otherwise(n_blocks)
    return (
        members.join(texts, "item")
        .withColumn("block", block.otherwise(F.pmod(item_hash, n_open_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
    )


def _search_tiles(seats: DataFrame, search: TileSearchFn) -> DataFrame:
    def search_tile(tile: Tile) -> Columns:
        adjacency = search(tile)
        np.fill_diagonal(adjacency, False)
        items = tile.rows["item"].to_numpy()
        link_counts = adjacency @ tile.rows["copies"].to_numpy()
        return [
            column[link_counts > 0]
            for column in (
                items,
                items[_label_connected_components(adjacency)],
                link_counts,
            )
        ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tile_batches = regroup_batches_by_key(
            batches, lambda batch: [batch[key].to_numpy() for key in _TILE_KEY]
        )
        results = (
            search_tile(tile)
            for tile in map(Tile.of, tile_batches)
            if len(tile.left) and len(tile.right)
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield [np.concatenate(column) for column in zip(*chunk)]

    # Assign each group's tiles to partitions round-robin to avoid skew.
    n_partitions = get_shuffle_partitions(seats)
    high = F.col("high_block")
    tile_index = (
        F.pmod(F.xxhash64("group"), F.lit(n_partitions))
        + high * (high + 1) / 2
        + F.col("low_block")
    )
    partitioned_df = seats.repartitionById(
        n_partitions, (tile_index % n_partitions).cast("int")
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*_TILE_KEY, "item"),
        search_partition,
        "item bigint, linked_to bigint, links bigint",
    )


def count_pairwise_overlaps(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal values are not meaningful."""
    order = np.argsort(sets.values)
    inverted_index = RaggedArray(
        sets.owners[order], np.append(find_run_starts(sets.values[order]), len(order))
    )
    shared_elements = np.flatnonzero(inverted_index.sizes > 1)
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared_elements), _ELEMENTS_PER_CHUNK):
        chunk = inverted_index.take(
            shared_elements[start : start + _ELEMENTS_PER_CHUNK]
        )
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[chunk.owners, chunk.values] = 1
        counts += (incidence.T @ incidence).astype(np.int64)
    return counts


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
