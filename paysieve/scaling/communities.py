"""Community detection on weighted graphs by merging neighbours until modularity stops improving."""

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.scaling.graphs import (
    symmetrize_edges,
    resolve_merges,
    find_tree_roots,
    with_both_ends,
)
from paysieve.scaling.joins import lookup
from paysieve.sources.scratch import Checkpoint, checkpoint


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``vertex``. Edges must have a ``weight`` and are treated as undirected.

    At each level, every vertex merges with the neighbour that gives the highest modularity gain, and the resulting
    trees are contracted into the vertices of the next level (affinity clustering: Bateni et al., 2017). The gain
    subtracts the edge weight expected from the endpoint degrees, which prevents a hub from absorbing the whole graph.
    """
    level_edges = Checkpoint(_sum_undirected_edges(edges))
    vertices = _compute_degrees(level_edges.frame)
    merges = [vertices.frame.selectExpr("vertex", "vertex AS merged_into")]
    while True:
        level_merges = _find_merges(level_edges.frame, vertices)
        mapped_edges = with_both_ends(level_edges.frame, level_merges, "merged_into")
        level_edges = level_edges.advance(
            _sum_undirected_edges(
                mapped_edges.selectExpr(
                    "src_merged_into AS src", "dst_merged_into AS dst", "weight"
                )
            )
        )
        next_vertices = _compute_degrees(level_edges.frame)
        if (
            next_vertices.rows == vertices.rows
            or next_vertices.figures["modularity"] <= vertices.figures["modularity"]
        ):
            level_edges.release()
            return checkpoint(
                resolve_merges(merges).withColumnRenamed("merged_into", "community")
            )
        merges.append(level_merges)
        vertices = next_vertices


def _sum_undirected_edges(edges: DataFrame) -> DataFrame:
    """Sum weights per undirected edge, with ``src <= dst``. Storing only one direction halves the shuffle size."""
    canonical_edges = edges.selectExpr(
        "IF(src > dst, dst, src) AS src", "IF(src > dst, src, dst) AS dst", "weight"
    )
    return canonical_edges.groupBy("src", "dst").agg(
        *aliased_columns(weight="sum(weight)")
    )


def _compute_degrees(edges: DataFrame) -> Checkpoint:
    """Compute weighted vertex degrees, and the modularity when each vertex is its own community."""
    degree_aggs = aliased_columns(
        degree="double(sum(weight))", internal="sum(IF(src = dst, weight, 0))"
    )
    return Checkpoint(
        symmetrize_edges(edges, "weight")
        .groupBy(*aliased_columns(vertex="src"))
        .agg(*degree_aggs),
        total="coalesce(sum(degree), 1)",
        modularity="coalesce(sum(internal) / sum(degree) - sum(degree * degree) / pow(sum(degree), 2), 0)",
    )


def _find_merges(edges: DataFrame, vertices: Checkpoint) -> DataFrame:
    gain = f"weight - src_degree * dst_degree / {vertices.figures['total']!r}D"
    positive_gain_edges = with_both_ends(
        edges.filter("src != dst"), vertices.frame, "degree"
    ).filter(f"{gain} > 0")
    candidates = symmetrize_edges(
        positive_gain_edges.selectExpr("src", "dst", f"{gain} AS gain"), "gain"
    )
    # Both endpoints rank an edge identically, so the only possible cycles are pairs of mutual best neighbours.
    best_neighbour_expr = (
        "max(struct(gain, xxhash64(least(src, dst), greatest(src, dst)), dst)).dst"
    )
    best_neighbours = candidates.groupBy("src").agg(
        *aliased_columns(dst=best_neighbour_expr)
    )
    pairs = best_neighbours.groupBy(
        *aliased_columns(low="least(src, dst)", high="greatest(src, dst)")
    )
    roots = find_tree_roots(
        pairs.agg(*aliased_columns(vertex="max(src)", parent="min(dst)"))
    )
    return lookup(vertices.frame, roots, ["vertex"]).selectExpr(
        "vertex", "coalesce(root, vertex) AS merged_into"
    )
