"""Plan which packs each set probes for candidate matches in the Jaccard join.

Every set has the ``rank`` of its connected component: the largest come first, then those with the most frequent
tokens. A set only probes for candidates that rank before it, so fewer probes remain as components merge.

A plan takes the ``set_id``, assigned ``pack`` and ``rank`` of all sets, and returns the ``set_id`` and target ``pack``
of each probe.
"""

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.llm.prefixes import MAX_MATCHES
from paysieve.scaling.joins import lookup
from paysieve.sources.scratch import checkpoint

# Minimum number of prefixes a token must appear in to count as common.
COMMON_TOKEN = 50

# The loosest size bounds of the sets in a posting list, and the filter that checks a given set against them.
TARGET_SIZE_AGGREGATES = {
    "their_size": "min(size)",
    "their_largest_partner": "max(largest_partner)",
}
SIZE_FILTER = "their_size <= largest_partner AND size <= their_largest_partner"


def local_pack_probes(ranks: DataFrame) -> DataFrame:
    """Plan a probe of each set's own pack, unless no set in that pack ranks before it."""
    with_first_rank = ranks.selectExpr(
        "*", "min(rank) OVER (PARTITION BY pack) AS first_rank"
    )
    return with_first_rank.filter("first_rank < rank").select("set_id", "pack")


class PostingLists:
    """Inverted index from each prefix token that occurs in multiple packs to the sets it could link."""

    def __init__(self, sets: DataFrame):
        set_columns = ["set_id", "pack", "matches", "size", "largest_partner"]
        prefixes = sets.selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, slack + {MAX_MATCHES})) AS (place, token)",
        )
        postings = prefixes.selectExpr(
            *set_columns, "token", "place - slack + 1 AS level"
        )
        crosses_packs = "min(pack) < max(pack) AND any(level <= matches)"
        token_stats = postings.groupBy("token").agg(
            *aliased_columns(
                row_count="count(*)", crosses=crosses_packs, **TARGET_SIZE_AGGREGATES
            )
        )
        self._tokens = checkpoint(token_stats.filter("crosses"))
        size_filtered = self._with_list(postings, self._tokens).filter(SIZE_FILTER)
        self._entries = checkpoint(size_filtered.select(*postings.columns, "row_count"))

    def _with_list(self, postings: DataFrame, token_stats: DataFrame) -> DataFrame:
        return lookup(
            postings, token_stats, ["token"], "inner", key_counts=self._tokens
        )

    def _probes(self, ranked_postings: DataFrame) -> DataFrame:
        """Return the postings that need a probe, with the rank and pack of the ``first`` set in their posting list."""
        top_ranked = ranked_postings.groupBy("token").agg(
            *aliased_columns(first="min(struct(rank, pack))")
        )
        return self._with_list(
            ranked_postings.filter("level <= matches"), top_ranked
        ).filter("first.rank < rank")

    def _common_probes(self, ranks: DataFrame) -> DataFrame:
        return self._probes(
            self._entries.filter(f"row_count >= {COMMON_TOKEN}").join(
                ranks.drop("pack"), "set_id"
            )
        )

    def to_hubs(self, ranks: DataFrame) -> DataFrame:
        """Plan a probe from each set to the pack of the top-ranked set that shares a common token with it.

        In a group of near-duplicates, that set is the original.
        """
        return (
            self._common_probes(ranks)
            .groupBy("set_id")
            .agg(*aliased_columns(pack="min(first).pack"))
        )

    def nearby(self, ranks: DataFrame) -> DataFrame:
        """Plan the :func:`local_pack_probes` plus one representative probe per common token and pack.

        Each representative probes the pack of the token's top-ranked set.
        """
        remote_probes = (
            self._common_probes(ranks)
            .selectExpr("*", "first.pack AS hub")
            .filter("hub != pack")
        )
        representatives = remote_probes.groupBy("token", "pack", "hub").agg(
            *aliased_columns(set_id="min(set_id)")
        )
        return local_pack_probes(ranks).union(
            representatives.select("set_id", "hub").distinct()
        )

    def elsewhere(self, ranks: DataFrame) -> DataFrame:
        """Plan probes of all other packs where a set's prefix has the required number of matches. No link is missed."""
        ranked_postings = checkpoint(self._entries.join(ranks.drop("pack"), "set_id"))
        target_aggregates = aliased_columns(
            their_rank="min(rank)", their_level="min(level)", **TARGET_SIZE_AGGREGATES
        )
        probes = self._probes(ranked_postings).withColumnRenamed("pack", "home")
        hits = self._with_list(
            probes, ranked_postings.groupBy("token", "pack").agg(*target_aggregates)
        )
        candidates = hits.filter(
            f"pack != home AND their_rank < rank AND their_level <= matches AND {SIZE_FILTER}"
        )
        return (
            candidates.groupBy("set_id", "pack", "matches")
            .count()
            .filter("count >= matches")
            .select("set_id", "pack")
        )
