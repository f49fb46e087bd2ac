"""Tests that compare the skew-handling utilities with brute-force Python implementations."""

import collections
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysieve.scaling import communities, graphs, ordering
from paysieve.scaling.communities import modularity_communities
from paysieve.scaling.joins import (
    lookup,
    lookup_null_safe,
    bloom_prefilter,
    repeated_lookups,
)
from paysieve.scaling.overlap import find_overlapping_pairs
from tests.building import frame, values
from tests.comparing import assert_same_rows
from tests.event_log import EventLogRecorder

EDGE_SCHEMA = "src INT, dst INT"


def collect_components(assignments_df) -> set[frozenset]:
    vertices_by_component = collections.defaultdict(set)
    for vertex, component in assignments_df.collect():
        vertices_by_component[component].add(vertex)
    return {frozenset(vertices) for vertices in vertices_by_component.values()}


def compute_strongly_connected_components(edges) -> set[frozenset]:
    reachable = {vertex: {vertex} for edge in edges for vertex in edge}
    for src, dst in edges:
        reachable[src].add(dst)
    for via, start in itertools.product(reachable, repeat=2):
        if via in reachable[start]:
            reachable[start] |= reachable[via]
    return {
        frozenset(other for other in reachable[vertex] if vertex in reachable[other])
        for vertex in reachable
    }


def generate_random_edges(
    seed: int, num_vertices: int, num_edges: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [tuple(rng.sample(range(num_vertices), 2)) for _ in range(num_edges)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(0, 900, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = frame(
        spark,
        [(4, "a"), (4, "b"), (7, "c"), (None, "d"), (-1, "e")],
        "key INT, value STRING",
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_large, setting
):
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 30_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS value")

    def get_partition_sizes(joined_df) -> list[int]:
        return values(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count(),
            "count",
        )

    with repeated_lookups(df, ["key"]) as join_cached:
        for sizes in (
            get_partition_sizes(lookup(df, lookup_df, ["key"])),
            get_partition_sizes(join_cached(lookup_df)),
        ):
            assert sum(sizes) == 30_000
            assert max(sizes) < 3_000


def test_hot_key_detection_does_not_shuffle_every_key(spark):
    df = spark.range(0, 100_000, numPartitions=2)
    recorder = EventLogRecorder(spark)
    lookup(df, df, ["id"])
    assert 0 < recorder.shuffled_records() < 5_000


def test_repeated_lookups_recompute_after_cache_is_cleared(spark, as_if_large):
    with repeated_lookups(
        spark.range(100).selectExpr("id % 2 AS id"), ["id"]
    ) as join_cached:
        assert join_cached(spark.range(1)).count() == 50
        spark.catalog.clearCache()
        assert join_cached(spark.range(1)).count() == 50


def test_null_safe_lookup_matches_null_keys(spark, as_if_large):
    df = frame(spark, [(None, 1), (1, None), (None, None)] * 3, "a INT, b INT")
    lookup_df = frame(
        spark, [(None, 1, "x"), (None, None, "y")], "a INT, b INT, value STRING"
    )
    assert_same_rows(
        lookup_null_safe(df, lookup_df, ["a", "b"]).collect(),
        [(None, 1, "x"), (1, None, None), (None, None, "y")] * 3,
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    df = spark.range(-10_000, 10_000).selectExpr(
        "nullif(id, 0) AS key", "explode(array(1, 1)) AS copy"
    )
    lookup_df = spark.range(-10_000, 10_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    key_counts = collections.Counter(
        values(bloom_prefilter(df, lookup_df.union(lookup_df), ["key"]), "key")
    )
    assert {key_counts[key] for key in values(lookup_df, "key")} == {2} and len(
        key_counts
    ) < 2_020


def test_running_totals_carry_across_blocks_with_many_duplicates(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "cold", None]), rng.randrange(50)) for _ in range(200)
    ] + [("hot", 7)] * 400
    blocks_df = ordering.assign_sorted_blocks_with_duplicates(
        frame(spark, rows, "key STRING, value BIGINT"), ["key", "value"]
    )
    assert max(values(blocks_df.groupBy("block").count(), "count")) < len(rows) / 4
    expected = []
    for key in ("hot", "cold", None):
        group = sorted(value for row_key, value in rows if row_key == key)
        expected += [
            (key, value, total, sum(group))
            for value, total in zip(group, itertools.accumulate(group), strict=True)
        ]
    assert_same_rows(
        ordering.with_running_aggregates(
            blocks_df, ["key"], ["value"], value="sum"
        ).collect(),
        expected,
    )


def test_ranks_are_exact_for_amounts_of_any_magnitude(spark):
    rng = random.Random(3)
    amounts = sorted(
        Decimal(f"{rng.randrange(-20, 20)}e{rng.choice([-9, -2, 0, 3, 25])}")
        for _ in range(500)
    )
    df = frame(
        spark, [(amount,) for amount in [*amounts, None]], "amount DECIMAL(38,9)"
    )
    actual = values(
        ordering.compute_amount_distribution(df, "amount"),
        "amount",
        "first_rank",
        "last_rank",
        "group_size",
    )
    expected = {
        (a, amounts.index(a) + 1, amounts.index(a) + amounts.count(a), 500)
        for a in amounts
    }
    assert sorted(actual) == sorted(expected)


def test_connected_components_on_long_path_star_and_random_edges(spark):
    edges = (
        generate_random_edges(4, 90, 60)
        + [(v, v + 1) for v in range(100, 300)]
        + [(v, 400) for v in range(401, 450)]
    )
    expected = compute_strongly_connected_components(
        edges + [edge[::-1] for edge in edges]
    )
    assert (
        collect_components(
            graphs.connected_components(frame(spark, edges, EDGE_SCHEMA))
        )
        == expected
    )


def test_strongly_connected_components_on_long_cycle_linked_cycles_and_random_edges(
    spark,
):
    long_cycle = [(100 + v, 100 + (v + 1) % 120) for v in range(120)]
    linked_cycles = [
        edge
        for v in range(300, 309, 3)
        for edge in ((v, v + 1), (v + 1, v), (v + 1, v + 2), (v + 2, v + 3))
    ]
    edges = generate_random_edges(5, 40, 55) + long_cycle + linked_cycles
    actual = collect_components(
        graphs.strong_components(frame(spark, edges, EDGE_SCHEMA))
    )
    assert {component for component in actual if len(component) > 1} == {
        component
        for component in compute_strongly_connected_components(edges)
        if len(component) > 1
    }


def test_find_tree_roots_on_deep_branching_tree(spark):
    parents = [(v + 1, v) for v in range(70)] + [(100, 35), (201, 200)]
    roots_df = graphs.find_tree_roots(frame(spark, parents, "vertex INT, parent INT"))
    assert_same_rows(
        roots_df.collect(),
        [(v, 0, v) for v in range(1, 71)] + [(100, 0, 36), (201, 200, 1)],
    )


def test_planted_communities_are_recovered_despite_hub_vertex(spark):
    planted = [range(start, start + 8) for start in range(0, 80, 8)]
    edges = [
        (a, b, 3)
        for community in planted
        for a, b in itertools.combinations(community, 2)
    ]
    edges += [(vertex, 99, 4) for vertex in range(80)] + [
        (*edge, 1) for edge in generate_random_edges(6, 80, 30)
    ]
    actual = collect_components(
        modularity_communities(frame(spark, edges, f"{EDGE_SCHEMA}, weight BIGINT"))
    )
    assert {community - {99} for community in actual} - {frozenset()} == set(
        map(frozenset, planted)
    )


def test_community_detection_joins_each_undirected_edge_once(spark, monkeypatch):
    edge_counts = []

    def spy_with_both_ends(df, *args):
        edge_counts.append(df.count())
        return graphs.with_both_ends(df, *args)

    monkeypatch.setattr(communities, "with_both_ends", spy_with_both_ends)
    edges_df = frame(
        spark,
        [(1, 2, 5), (2, 1, 5), (4, 3, 9), (2, 3, 1)],
        f"{EDGE_SCHEMA}, weight BIGINT",
    )
    assert collect_components(modularity_communities(edges_df)) == {
        frozenset({1, 2}),
        frozenset({3, 4}),
    }
    assert max(edge_counts) == 3


@pytest.mark.parametrize(("min_shared", "min_overlap"), [(3, 0.0), (3, 0.5), (1, 0.3)])
def test_overlapping_pairs_are_exact_with_skewed_member_frequencies(
    spark, min_shared, min_overlap
):
    rng = random.Random(7)
    weights = [1 / (member + 1) for member in range(40)]
    sets = {
        owner: set(rng.choices(range(40), weights, k=rng.randrange(1, 16)))
        for owner in range(120)
    }
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    )
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in pair_sizes
        if intersection_size >= min_shared
        and intersection_size / union_size >= min_overlap
    ]
    assert expected
    actual_df = find_overlapping_pairs(
        frame(spark, rows * 2, "owner INT, member INT"), min_shared, min_overlap
    )
    assert_same_rows(actual_df.collect(), expected)


def test_overlapping_pairs_prune_hub_only_candidates_below_min_shared(spark):
    """Twenty billion pairs share the two hub members, so this test only finishes if they are never generated."""
    memberships_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, id DIV 2)) AS member"
    )
    assert find_overlapping_pairs(memberships_df, 3).count() == 100_000


def test_overlapping_pairs_prune_hub_only_candidates_below_min_overlap(spark):
    member_expr = "explode(array(-1, -2, -3, 2 * id, 2 * id + 1)) AS member"
    assert find_overlapping_pairs(
        spark.range(200_000).selectExpr("id AS owner", member_expr), 3, 0.5
    ).isEmpty()


def test_graph_algorithms_accept_empty_graph(spark):
    empty_df = frame(spark, [], f"{EDGE_SCHEMA}, weight BIGINT")
    for algorithm in (
        graphs.connected_components,
        graphs.strong_components,
        modularity_communities,
    ):
        assert algorithm(empty_df).isEmpty()
