"""First-come, first-served conflict resolution for all-or-nothing claims on keys.

A claimant loses if an earlier winner holds one of its keys, and a loser acquires no keys. Each
outcome can therefore depend on earlier ones, forming dependency chains.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import materialize

# Target number of claims that one task scans sequentially.
CLAIMS_PER_BLOCK = 200_000


def find_losing_claimants(
    claims: DataFrame,
    claimant: str,
    keys: Sequence[str],
    block_claims: int = CLAIMS_PER_BLOCK,
) -> DataFrame:
    """Return the claimants that lose when all are processed in ascending order.

    `claims` has one row per claimant and key, without nulls. Only keys with multiple claimants
    matter. Two steps repeat until every claimant is resolved:

    - Joins resolve the claimants that are earliest on all their keys, and those they block. This
      scales to claimants and keys of any size, but advances one link of a chain per iteration.
    - The remaining claimants are range-partitioned into blocks that run in parallel, each scanned
      in order. This resolves a chain of any length that stays within its block.
    """
    losers = []
    while True:
        contested = _find_contested_claims(claims, claimant, keys)
        statuses = materialize(_compute_claimant_status(contested, claimant))
        unresolved = statuses.filter(F.col("_lost").isNull())
        num_claims, start = unresolved.agg(
            F.zeroifnull(F.sum("_claims")), F.min(claimant)
        ).first()
        blocks = contested.join(unresolved, claimant).repartitionByRange(
            1 + num_claims // block_claims, claimant, *keys
        )
        block_statuses = materialize(_walk(blocks, claimant, keys, start))
        losers.append(
            statuses.drop("_claims")
            .union(block_statuses)
            .filter("_lost")
            .select(claimant)
        )
        if block_statuses.filter(F.col("_lost").isNull()).isEmpty():
            return reduce(DataFrame.union, losers)
        claims = contested.join(losers[-1], claimant, "left_anti")


def _find_contested_claims(
    claims: DataFrame, claimant: str, keys: Sequence[str]
) -> DataFrame:
    """Return claims on keys with multiple claimants, each with its key's `_earliest` claimant."""
    key_stats = claims.groupBy(*keys).agg(
        F.min(claimant).alias("_earliest"), F.count("*").alias("_claims")
    )
    contested_keys = key_stats.filter(F.col("_claims") > 1).drop("_claims")
    return materialize(
        skew_aware_join(claims.select(claimant, *keys), contested_keys, keys, "inner")
    )


def _compute_claimant_status(contested: DataFrame, claimant: str) -> DataFrame:
    """Return each claimant's `_claims` count and `_lost` flag, which is null if unresolved.

    A claimant that is earliest on all its keys wins, so every other claimant of those keys loses.
    """
    pair_counts = contested.groupBy(claimant, "_earliest").count()
    is_winner = F.bool_and(F.col(claimant) == F.col("_earliest"))
    winner_flags = (
        pair_counts.groupBy(claimant).agg(is_winner).toDF("_earliest", "_leads")
    )
    has_lost = F.when(is_winner, False).when(F.bool_or("_leads"), True)
    return (
        skew_aware_join(pair_counts, winner_flags, ["_earliest"], "inner")
        .groupBy(claimant)
        .agg(F.sum("count").alias("_claims"), has_lost.alias("_lost"))
    )


def _walk(
    blocks: DataFrame, claimant: str, keys: Sequence[str], start: int
) -> DataFrame:
    """Scan each block in order and flag the claimants that `_lost` to a confirmed winner in it.

    A claimant stays unresolved (null) if the block has only some of its claims, or one of its keys
    may be claimed in an earlier block or by another unresolved claimant. `start` is the lowest
    unresolved claimant.
    """

    def resolve_block(batches):
        rows = [row for batch in batches for row in zip(*batch.to_pydict().values())]
        acquired_keys = set()
        pending_keys = set()
        has_lost = {}
        for (claimant_id, num_claims), claimant_rows in groupby(
            sorted(rows), lambda row: row[:2]
        ):
            earliest_by_key = {row[3:]: row[2] for row in claimant_rows}
            is_complete = len(earliest_by_key) == num_claims
            if not has_lost:
                # All claimants from this bound on are either in this block or already resolved.
                lower_bound = claimant_id + (not is_complete)
            is_block_local = (
                is_complete and max(min(earliest_by_key.values()), start) >= lower_bound
            )
            if not acquired_keys.isdisjoint(earliest_by_key):
                has_lost[claimant_id] = True
            elif is_block_local and pending_keys.isdisjoint(earliest_by_key):
                has_lost[claimant_id] = False
                acquired_keys.update(earliest_by_key)
            else:
                has_lost[claimant_id] = None
                pending_keys.update(earliest_by_key)
        arrays = [
            pa.array(list(has_lost), pa.int64()),
            pa.array(list(has_lost.values()), pa.bool_()),
        ]
        yield pa.record_batch(arrays, [claimant, "_lost"])

    claims = blocks.select(claimant, "_claims", "_earliest", *keys)
    return claims.mapInArrow(resolve_block, f"{claimant} bigint, _lost boolean")
