"""Iterative graph algorithms built from joins and aggregations.

An edge table has ``src`` and ``dst`` columns of the same orderable type. Each algorithm runs to convergence and
checkpoints its state after every iteration, so there is no limit on path length or component size.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aliased_columns, explode_rows
from paysieve.scaling.joins import lookup, lookup_many, union_all
from paysieve.sources.scratch import Checkpoint, checkpoint

# Keep trimming sources and sinks while each iteration removes at least this fraction of the edges.
MIN_TRIM_GAIN = 0.2


def symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every edge in both directions, with ``forward`` marking the original direction."""
    directions = [
        {"src": "src", "dst": "dst", "forward": "true"},
        {"src": "dst", "dst": "src", "forward": "false"},
    ]
    return edges.selectExpr(explode_rows(directions), *extra_columns)


def with_both_ends(edges: DataFrame, vertices: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``vertices`` to both endpoints, adding ``src_<column>`` and ``dst_<column>`` for each given column."""
    endpoint_lookups = [
        (
            vertices.selectExpr(
                f"vertex AS {end}",
                *(f"{column} AS {end}_{column}" for column in columns),
            ),
            [end],
        )
        for end in ("src", "dst")
    ]
    return lookup_many(edges, endpoint_lookups, "inner")


def resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose successive ``(vertex, merged_into)`` mappings to get the final target of each original ``vertex``."""
    resolved = merges[-1]
    for mapping in reversed(merges[:-1]):
        joined = lookup(
            mapping,
            resolved.selectExpr("vertex AS merged_into", "merged_into AS further"),
            ["merged_into"],
        )
        resolved = joined.selectExpr(
            "vertex", "coalesce(further, merged_into) AS merged_into"
        )
    return resolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with its connected ``component``, ignoring edge direction.

    Each iteration contracts every vertex into the minimum of itself and its neighbours. The first iteration orders
    by vertex ID, which fully resolves any star centred on its smallest vertex. Each later one uses a new pseudo-random
    order. This removes a constant fraction of the vertices regardless of topology, so the number of iterations is
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining = Checkpoint(edges.select("src", "dst"))
    merges = []
    for iteration in itertools.count():
        sort_key_template = f"xxhash64({iteration}, {{}})" if iteration else "0"
        src, dst = (
            f"struct({sort_key_template.format(end)} AS place, {end} AS v)"
            for end in ("src", "dst")
        )
        min_vertex_expr = f"least(min({dst}), {src}).v"
        representatives = (
            symmetrize_edges(remaining.frame)
            .groupBy("src")
            .agg(*aliased_columns(merged_into=min_vertex_expr))
        )
        merges.append(checkpoint(representatives.withColumnRenamed("src", "vertex")))
        contracted_edges = with_both_ends(
            remaining.frame, merges[-1], "merged_into"
        ).selectExpr(
            "least(src_merged_into, dst_merged_into) AS src",
            "greatest(src_merged_into, dst_merged_into) AS dst",
        )
        remaining = remaining.advance(contracted_edges.filter("src != dst").distinct())
        if not remaining.rows:
            break
    return resolve_merges(merges).withColumnRenamed("merged_into", "component")


def drop_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Keep edges whose endpoints each have incoming and outgoing edges, adding the ``degree`` of both endpoints."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(*aliased_columns(degree="count(*)", ways_out="count_if(forward)"))
    )
    internal_vertices = degrees.filter("ways_out BETWEEN 1 AND degree - 1").selectExpr(
        "src AS vertex", "degree"
    )
    return with_both_ends(edges, checkpoint(internal_vertices), "degree")


def strong_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` on a cycle with its strongly connected ``component``.

    Vertices get IDs in pseudo-random order, and each is labelled with its minimum upstream and downstream ID. If the
    two labels match, that ID is its component. Otherwise the search repeats on the edges whose endpoints share both
    labels. Vertices that are not on a cycle are either omitted or returned as singleton components.
    """
    trimmed_edges = _trim_graph(edges).frame
    permuted_vertices = (
        trimmed_edges.selectExpr("src AS vertex")
        .distinct()
        .sortWithinPartitions(F.xxhash64("vertex"))
    )
    vertex_ids = checkpoint(
        permuted_vertices.selectExpr(
            "vertex", "monotonically_increasing_id() AS number"
        )
    )
    indexed_edges = with_both_ends(trimmed_edges, vertex_ids, "number")
    remaining = Checkpoint(
        indexed_edges.selectExpr("src_number AS src", "dst_number AS dst")
    )
    components = []
    while remaining.rows or not components:
        labels = _find_min_reachable(remaining.frame)
        components.append(
            labels.filter("upstream = downstream").selectExpr(
                "vertex AS number", "upstream AS component"
            )
        )
        unresolved_edges = with_both_ends(
            remaining.frame,
            labels.filter("upstream != downstream"),
            "upstream",
            "downstream",
        )
        same_label_edges = unresolved_edges.filter(
            "src_upstream = dst_upstream AND src_downstream = dst_downstream"
        )
        remaining = remaining.advance(same_label_edges.select("src", "dst"))
    return (
        union_all(components).join(vertex_ids, "number").select("vertex", "component")
    )


def _trim_graph(edges: DataFrame) -> Checkpoint:
    state = Checkpoint(drop_sources_and_sinks(edges).select("src", "dst"))
    while previous_count := state.rows:
        state = state.advance(drop_sources_and_sinks(state.frame).select("src", "dst"))
        if state.rows > (1 - MIN_TRIM_GAIN) * previous_count:
            break
    return state


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """Find the minimum ID ``upstream`` and ``downstream`` of each ``vertex``, including its own ID."""
    symmetric_edges = symmetrize_edges(edges)
    vertices = symmetric_edges.selectExpr("src AS vertex", "src AS first").distinct()
    state = Checkpoint(
        vertices.selectExpr("*", "explode(array(true, false)) AS forward"),
        changes="count(*)",
    )
    label_aggs = aliased_columns(
        first="min(first)", known="min(IF(src = dst, first, NULL))"
    )
    while state.figures["changes"]:
        # Pointer jumping: each vertex also reads the label of its current minimum, doubling the distance covered.
        shortcuts = state.frame.selectExpr(
            "explode(array(vertex, first)) AS src", "vertex AS dst", "forward"
        )
        labels = state.frame.selectExpr("forward", "vertex AS src", "first")
        messages = lookup(
            symmetric_edges.unionByName(shortcuts), labels, ["forward", "src"], "inner"
        )
        updated_labels = (
            messages.groupBy("forward", "dst")
            .agg(*label_aggs)
            .withColumnRenamed("dst", "vertex")
        )
        state = state.advance(updated_labels, changes="count_if(first < known)")
    direction_aggs = aliased_columns(
        upstream="min(IF(forward, first, NULL))",
        downstream="min(IF(forward, NULL, first))",
    )
    return state.advance(state.frame.groupBy("vertex").agg(*direction_aggs)).frame


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``vertex`` in a forest given as ``(vertex, parent)`` rows.

    Uses pointer jumping, so the number of iterations is logarithmic in the maximum depth.
    """
    state = Checkpoint(parents.selectExpr("vertex", "parent AS root", "1L AS depth"))
    while True:
        ancestors = state.frame.selectExpr(
            "vertex AS root", "root AS higher", "depth AS further"
        )
        updated_roots = lookup(state.frame, ancestors, ["root"]).selectExpr(
            "vertex",
            "coalesce(higher, root) AS root",
            "depth + coalesce(further, 0) AS depth",
            "further > 0 AS moved",
        )
        state = state.advance(updated_roots, moves="count_if(moved)")
        if not state.figures["moves"]:
            return state.frame.drop("moved")
