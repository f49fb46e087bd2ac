"""Exact set similarity join that uses prefix filtering to avoid a pair explosion on high-frequency members."""

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.scaling.joins import lookup, lookup_many
from paysieve.sources.scratch import checkpoint

# Prevents floating-point error from discarding a candidate that is exactly on a threshold.
TOLERANCE_FACTOR = 1 - 1e-9


def find_overlapping_pairs(
    memberships: DataFrame, min_shared: int, min_overlap: float = 0.0
) -> DataFrame:
    """Find all set pairs with at least ``min_shared`` common members and Jaccard similarity >= ``min_overlap``.

    The input has ``owner`` and ``member`` columns. The result has ``owner_a < owner_b``, ``shared`` and ``overlap``.

    Members are sorted by ascending frequency. A set that needs k common members excludes a suffix of up to k - 1 of
    them, and any qualifying pair still shares a prefix member (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
    The smaller set of a pair must share a larger fraction of its members, so its prefix is shorter (Xiao et al.,
    2008). Candidate pairs are generated from the prefixes only, then verified by looking up their suffix members.
    """
    members = _split_members_by_frequency(
        checkpoint(memberships.select("owner", "member").distinct()),
        min_shared,
        min_overlap,
    )
    smaller_prefixes, larger_prefixes = (
        members.filter(f"place <= {cutoff_col}").selectExpr(
            "member",
            f"{cutoff_col} AS cut_{side}",
            *(f"{name} AS {name}_{side}" for name in ("owner", "size", "shareable")),
        )
        for side, cutoff_col in (("a", "early_cut"), ("b", "cut"))
    )
    prefix_matches = lookup(
        larger_prefixes, smaller_prefixes, ["member"], "inner"
    ).filter(
        "(size_a < size_b OR (size_a = size_b AND owner_a < owner_b)) "
        f"AND least(shareable_a, shareable_b) >= {min_overlap / (1 + min_overlap) * TOLERANCE_FACTOR}D * (size_a + size_b)"
    )
    pair_cols = ["owner_a", "owner_b", "size_a", "size_b"]

    # Any remaining common member sorts after the lower of the two cutoffs, so only that set's suffix needs probing.
    probe_cols = aliased_columns(
        prober="IF(cut_a <= cut_b, owner_a, owner_b)",
        owner="IF(cut_a <= cut_b, owner_b, owner_a)",
        met_up_to="least(cut_a, cut_b)",
    )
    candidates = checkpoint(
        prefix_matches.groupBy(*pair_cols, *probe_cols).agg(
            *aliased_columns(shared="count(*)")
        )
    )
    suffix_members = members.filter("place > coalesce(early_cut, cut)").selectExpr(
        "owner AS prober", "member", "place"
    )
    probes = lookup(suffix_members, candidates, ["prober"], "inner").filter(
        "place > met_up_to"
    )
    suffix_matches = lookup(probes, members, ["owner", "member"], "semi").selectExpr(
        *pair_cols, "1L AS shared"
    )
    shared_counts = (
        suffix_matches.unionByName(candidates.select(*pair_cols, "shared"))
        .groupBy(*pair_cols)
        .agg(*aliased_columns(shared="sum(shared)"))
    )
    scored_pairs = shared_counts.selectExpr(
        "least(owner_a, owner_b)",
        "greatest(owner_a, owner_b)",
        "shared",
        "shared / (size_a + size_b - shared)",
    ).toDF("owner_a", "owner_b", "shared", "overlap")
    return scored_pairs.filter(f"shared >= {min_shared} AND overlap >= {min_overlap}D")


def _split_members_by_frequency(
    memberships: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    """Prune memberships that cannot contribute to a match, and add the columns used for prefix filtering.

    ``place`` is the member's sort key, ``size`` is the set size, and ``shareable`` counts the set's members that also
    occur in other sets. The prefix ends at ``cut``, or at ``early_cut`` when the set is the smaller of a pair.
    ``early_cut`` is null if the set cannot qualify as the smaller one.
    """
    member_frequencies = (
        memberships.groupBy("member")
        .agg(*aliased_columns(owners="count(*)"))
        .filter("owners > 1")
    )
    set_sizes = (
        memberships.groupBy("owner")
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size >= {min_shared}")
    )
    eligible_members = lookup_many(
        memberships, [(set_sizes, ["owner"]), (member_frequencies, ["member"])], "inner"
    )
    members_with_sort_key = checkpoint(
        eligible_members.selectExpr("*", "struct(owners, member) AS place")
    )

    # A set with fewer than min_shared shareable members gets no cutoff, so the inner join drops it.
    ranked_members = members_with_sort_key.selectExpr(
        "*", "row_number() OVER (PARTITION BY owner ORDER BY place DESC) AS from_top"
    )
    min_shared_cutoffs = ranked_members.filter(f"from_top = {min_shared}").selectExpr(
        "owner", "place AS fixed_cut"
    )
    cutoffs = min_shared_cutoffs.join(
        _compute_prefix_cutoffs(members_with_sort_key, min_overlap), "owner"
    ).selectExpr(
        "owner",
        "shareable",
        "least(fixed_cut, as_larger) AS cut",
        "IF(as_smaller IS NULL, NULL, least(fixed_cut, as_smaller)) AS early_cut",
    )
    return checkpoint(
        lookup(members_with_sort_key, cutoffs, ["owner"], "inner").drop("owners")
    )


def _compute_prefix_cutoffs(members: DataFrame, min_overlap: float) -> DataFrame:
    """Compute cutoffs from each set's frequency histogram so its suffix is smaller than the required intersection."""
    histogram = members.groupBy("owner", "size", "owners").agg(
        *aliased_columns(members="count(*)", last_place="max(place)")
    )
    cumulative_counts = histogram.selectExpr(
        "*", "sum(members) OVER (PARTITION BY owner ORDER BY owners DESC) AS from_top"
    )
    min_shared_fractions = {
        "as_larger": min_overlap,
        "as_smaller": 2 * min_overlap / (1 + min_overlap),
    }
    cutoff_exprs = {
        role: f"max(IF(from_top >= {fraction * TOLERANCE_FACTOR}D * size, last_place, NULL))"
        for role, fraction in min_shared_fractions.items()
    }
    return (
        cumulative_counts.groupBy("owner")
        .agg(*aliased_columns(shareable="max(from_top)", **cutoff_exprs))
        .filter("as_larger IS NOT NULL")
    )
