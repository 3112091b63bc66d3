"""Check pair counts, set similarity and graph algorithms against brute-force implementations."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from starwharf.operators import graph
from starwharf.operators.baskets import frequent_pairs, frequent_itemsets
from starwharf.operators.graph import (
    connected_components,
    hierarchy_bridge,
    page_rank,
    roll_up,
)
from starwharf.operators.similarity import similar_sets
from tests.support import assert_rows_equal


def generate_random_sets(
    seed: int, num_sets: int, num_items: int, sizes: list[int]
) -> dict[int, list[int]]:
    rng = Random(seed)
    return {
        set_id: sorted(rng.sample(range(num_items), rng.choice(sizes)))
        for set_id in range(num_sets)
    }


def build_membership_rows(sets: dict[int, list[int]]) -> list[tuple[int, int]]:
    """Flatten sets into (set_id, item) rows, including some duplicates."""
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return rows + rows[::7]


def count_subsets(sets: dict[int, list[int]], size: int) -> Counter:
    return Counter(
        subset for items in sets.values() for subset in combinations(items, size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "narrow"), [(1, 4), (2, 1), (5, 4), (9, 6), (5, 256)]
)
def test_frequent_pairs(frame, min_baskets, narrow):
    baskets = generate_random_sets(1, 60, 20, [1, 2, 3, 5, 8, 14])
    expected = [
        (*pair, n) for pair, n in count_subsets(baskets, 2).items() if n >= min_baskets
    ]
    assert_rows_equal(
        frequent_pairs(
            frame("basket int, item int", *build_membership_rows(baskets)),
            min_baskets,
            narrow,
        ),
        expected,
    )


def test_wide_baskets_are_counted_without_enumerating_their_pairs(spark, frame):
    wide_df = spark.range(400_000).selectExpr(
        "-1 - id % 2 AS basket", "id DIV 2 AS item"
    )
    narrow_df = frame(
        "basket bigint, item bigint", (1, 5), (1, 6), (2, 6), (2, 500_000)
    )
    assert_rows_equal(
        frequent_pairs(wide_df.union(narrow_df), min_baskets=3), [(5, 6, 3)]
    )


@pytest.mark.parametrize("narrow", [3, 256])
def test_frequent_itemsets(frame, narrow):
    baskets = generate_random_sets(2, 40, 12, [1, 3, 5, 9])
    counts = (
        count_subsets(baskets, 3)
        + count_subsets(baskets, 4)
        + count_subsets(baskets, 5)
    )
    itemsets_df = frequent_itemsets(
        frame("basket int, item int", *build_membership_rows(baskets)), 4, 3, 5, narrow
    )
    assert any(len(items) == 5 and n >= 4 for items, n in counts.items())
    assert_rows_equal(
        itemsets_df, [(list(items), n) for items, n in counts.items() if n >= 4]
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(1, 2), 5), (Fraction(1, 3), 1), (Fraction(1), 1)],
)
def test_similar_sets(frame, threshold, min_size):
    sets = generate_random_sets(3, 120, 16, [1, 2, 4, 5, 6, 10, 16])
    expected = []
    for (a, tokens_a), (b, tokens_b) in combinations(sets.items(), 2):
        intersection_size = len({*tokens_a} & {*tokens_b})
        union_size = len({*tokens_a} | {*tokens_b})
        if (
            min(len(tokens_a), len(tokens_b)) >= min_size
            and Fraction(intersection_size, union_size) >= threshold
        ):
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert_rows_equal(
        similar_sets(
            frame("set_id int, token int", *build_membership_rows(sets)),
            threshold,
            min_size,
        ),
        expected,
    )


def test_token_shared_by_all_sets_does_not_generate_pairs(spark):
    tokens_df = spark.range(500_000).selectExpr(
        "id DIV 5 AS set_id", "IF(id % 5 = 0, -1, id % 499995) AS token"
    )
    assert_rows_equal(similar_sets(tokens_df, Fraction(1, 2)), [(0, 99_999, 5, 1.0)])


def test_connected_components_of_long_random_chain_star_and_cycle(frame):
    chain = Random(4).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, n) for n in range(300, 340)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    edges += [(700, 700), (701, None), (500, 501)]
    expected = [
        *((n, 0) for n in range(1, 200)),
        *((n, 300) for n in [*range(301, 340), 999]),
        (501, 500),
        (502, 500),
    ]
    assert_rows_equal(connected_components(frame("a int, b int", *edges)), expected)


def test_hierarchy_bridge_has_shortest_distances_with_cycles_and_multiple_paths(frame):
    edges = [*pairwise(range(20)), (3, 11), (19, 15), (30, 30), (31, None), (3, 11)]
    expected = []
    for start in range(20):
        visited, frontier, distance = {start}, {start}, 0
        while (
            frontier := {parent for child, parent in edges if child in frontier}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [(start, node, distance) for node in frontier]
    assert_rows_equal(
        hierarchy_bridge(frame("child int, parent int", *edges)), expected
    )


def test_roll_up_counts_each_node_once_with_cycles_and_multiple_parents(frame):
    rng = Random(2)
    edges = [(n, rng.randrange(max(n - 4, 0), n)) for n in range(1, 40)]
    edges += [(20, 3), (20, 3), (9, 9), (0, 999), (0, None)]
    edges += [
        *pairwise([40, 41, 42, 40]),
        (43, 42),
        (44, 43),
        *pairwise([45, 46, 47, 45]),
        (46, 48),
        (49, 46),
    ]
    distances = {}
    for start in range(51):
        frontier, distance = {start}, 0
        while frontier:
            distances |= {(start, node): distance for node in frontier}
            frontier = {
                parent
                for child, parent in edges
                if child in frontier and (start, parent) not in distances
            }
            distance += 1
    descendant_depths = {
        n: {
            node: depth
            for (node, ancestor), depth in distances.items()
            if ancestor == n
        }
        for n in range(51)
    }
    nodes_df = frame("node int, value bigint", *((n, 2**n) for n in range(51)))
    expected = [
        (n, sum(2**node for node in depths), max(depths.values()))
        for n, depths in descendant_depths.items()
    ]
    assert_rows_equal(
        roll_up(nodes_df, frame("child int, parent int", *edges)), expected
    )


def test_roll_up_of_long_chain_materializes_one_row_per_node(spark, monkeypatch):
    row_counts = []
    original_materialize = graph.materialize_and_measure

    def materialize_and_record_count(df, *aggregates):
        *result, count = original_materialize(df, *aggregates, F.count("*"))
        row_counts.append(count)
        return result

    monkeypatch.setattr(graph, "materialize_and_measure", materialize_and_record_count)
    chain_df = spark.range(100)
    rollup_df = roll_up(
        chain_df.selectExpr("id AS node", "1 AS size"),
        chain_df.selectExpr("id AS child", "id + 1 AS parent"),
    )
    assert_rows_equal(rollup_df, [(n, n + 1, n) for n in range(100)])
    assert max(row_counts) == 100


def test_page_rank(frame):
    nodes = range(6)
    edges = [(0, 1, 2), (1, 2, 5), (1, 3, 1), (2, 3, 3)]
    weights = {
        n: {a + b - n: weight for a, b, weight in edges if n in (a, b)} for n in nodes
    }
    out_weights = {n: weights[n] or dict.fromkeys(nodes, 1) for n in nodes}
    scores = dict.fromkeys(nodes, 1 / 6)
    for _ in range(7):
        contributions = {
            n: sum(
                scores[m] * out_weights[m].get(n, 0) / sum(out_weights[m].values())
                for m in nodes
            )
            for n in nodes
        }
        scores = {n: 0.15 / 6 + 0.85 * contributions[n] for n in nodes}
    ranks_df = page_rank(
        frame("node int", *zip(nodes)),
        frame("a int, b int, weight int", *edges),
        iterations=7,
    )
    assert_rows_equal(ranks_df, [(n, len(weights[n]), scores[n]) for n in nodes])
