"""Test iterative operators against pure Python reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import pytest

from orderloom.operators import claims, components
from orderloom.operators.itemsets import frequent_itemsets
from tests.support import make_df, collect_sorted_rows


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = list(pairwise(range(-100, 28))) + list(
        pairwise(rng.sample(range(100, 200), 100))
    )
    edges += [(499, leaf) for leaf in range(300, 400)] + [
        (600, 600),
        (601, 602),
        (602, 601),
    ]
    edges += [(rng.randint(1000, 1150), rng.randint(1000, 1150)) for _ in range(90)]
    with patch.object(
        components, "_large_star", wraps=components._large_star
    ) as large_star_spy:
        components_df = components.connected_components(
            make_df(spark, edges, a="bigint", b="bigint")
        )
    assert collect_sorted_rows(components_df) == reference_component_roots(edges)
    assert large_star_spy.call_count <= 7


def reference_losing_claimants(keys_by_claimant):
    claimed_keys, losers = set(), []
    for claimant in sorted(keys_by_claimant):
        if claimed_keys & keys_by_claimant[claimant]:
            losers.append((claimant,))
        else:
            claimed_keys |= keys_by_claimant[claimant]
    return losers


def collect_losing_claimants(spark, keys_by_claimant, block_claims):
    rows = [
        (claimant, key)
        for claimant in keys_by_claimant
        for key in keys_by_claimant[claimant]
    ]
    claims_df = make_df(spark, rows, who="bigint", key="bigint")
    return collect_sorted_rows(
        claims.find_losing_claimants(claims_df, "who", ["key"], block_claims)
    )


@pytest.mark.parametrize("block_claims", [1, 40, 10_000])
def test_claim_resolution_is_independent_of_block_size(spark, block_claims):
    rng = Random(2)
    keys_by_claimant = {
        2**60 + i: set(rng.sample(range(150), rng.randint(1, 4))) for i in range(90)
    }
    for claimant in rng.sample(sorted(keys_by_claimant), 30):
        keys_by_claimant[claimant].add(-1)
    assert collect_losing_claimants(
        spark, keys_by_claimant, block_claims
    ) == reference_losing_claimants(keys_by_claimant)


def test_long_claim_chain_resolves_in_few_iterations(spark):
    keys_by_claimant = {i: {i, i + 1} for i in range(300)}
    with patch.object(claims, "_walk", wraps=claims._walk) as walk_spy:
        assert collect_losing_claimants(
            spark, keys_by_claimant, block_claims=200
        ) == reference_losing_claimants(keys_by_claimant)
    assert walk_spy.call_count <= 4


def test_independent_claim_chains_resolve_in_parallel(spark):
    keys_by_claimant = {i: {i + i // 20, i + i // 20 + 1} for i in range(2000)}
    with patch.object(claims, "_walk", wraps=claims._walk) as walk_spy:
        assert collect_losing_claimants(
            spark, keys_by_claimant, block_claims=400
        ) == reference_losing_claimants(keys_by_claimant)
    assert walk_spy.call_count <= 2


def test_claimant_exceeding_block_size_is_resolved_in_order(spark):
    keys_by_claimant = {i: {i, i + 1} for i in range(60)}
    keys_by_claimant |= {10: set(range(12, 40)), 41: set(range(39, 70))}
    assert collect_losing_claimants(
        spark, keys_by_claimant, block_claims=20
    ) == reference_losing_claimants(keys_by_claimant)


@pytest.mark.parametrize("min_baskets", [1, 9, 1000])
def test_frequent_itemsets_match_brute_force_counts(spark, min_baskets):
    rng = Random(3)
    items = [-3, *range(9), 10, 2**40]
    baskets = [sorted(rng.sample(items, rng.randint(1, 7))) for _ in range(80)] + [
        items
    ] * 3
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows += rows[::3]
    itemsets_df = frequent_itemsets(
        make_df(spark, rows, basket="int", item="bigint"), min_baskets, 4
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(s), n) for s, n in counts.items() if n >= min_baskets
    )
