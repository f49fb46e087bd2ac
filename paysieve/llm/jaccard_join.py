"""Near-duplicate detection using an exact Jaccard similarity join on word shingles with adaptive prefix filtering.

1. Count shingle frequencies across all documents. Prune documents with too many unique shingles to match any other,
   and deduplicate identical shingle sets.
2. Sort the sets so that similar ones tend to be adjacent, and split them into *packs* of bounded size. Each task
   indexes one pack, and *probe* sets search that index for matches, as described in :mod:`paysieve.llm.prefixes`.
3. Connect large clusters of near duplicates first, using one or two probes per member.
4. Probe each set against every pack in which its prefix has enough matches *outside its own component*. This finds all
   remaining connections without comparing the members of a cluster pairwise.

:mod:`paysieve.llm.visits` plans the probes. Components are not computed when the similar pairs themselves are requested.
"""

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData

from paysieve.functions.columns import aliased_columns
from paysieve.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from paysieve.llm.identity import IDENTITY_COLUMNS, filter_by_identity
from paysieve.llm.prefixes import (
    choose_prefix_scheme,
    connect_probe_components,
    min_overlap,
    find_probe_pairs,
)
from paysieve.llm.tasks import Batches
from paysieve.llm.visits import PostingLists, local_pack_probes
from paysieve.llm.word_grams import (
    FrequencyLookup,
    Words,
    ngram_hashes,
    ngram_starts,
    map_with_frequencies,
)
from paysieve.scaling.graphs import connected_components, with_both_ends
from paysieve.scaling.joins import lookup
from paysieve.scaling.ordering import with_running_aggregates, assign_sorted_blocks
from paysieve.sources.scratch import Checkpoint, checkpoint, scratch_scope

# Token budgets for a pack and for the probes sent to one task. Each set adds a fixed overhead to its token count.
PACK_TOKENS = 2**18
VISITOR_TOKENS = 2**20
TOKENS_PER_SET = 64

# Metadata for a candidate set, i.e. one that may match another set.
CANDIDATE_SET_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "slack": pa.int32(),
        "matches": pa.int32(),
        "rarity": pa.int64(),
    }
)

IS_REPRESENTATIVE = " AND ".join(f"{name} = leader.{name}" for name in IDENTITY_COLUMNS)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(length - word_counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles = ngram_hashes(word_hashes, length)[
        ngram_starts(lengths_to_offsets(word_counts + padding), length)
    ]
    offsets = lengths_to_offsets(np.maximum(word_counts + padding - length + 1, 0))
    for start, end in itertools.pairwise(offsets):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_set_metadata(
    docs: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's shingle set ``size``, plus the shared ``tokens`` and ``digest`` of candidate sets.

    A set's m-prefix is its first ``slack + m`` shared tokens, and ``matches`` is the chosen ``m``. ``rarity`` is the
    sum of the inverse frequencies of all its tokens, so an original scores lower than its edited copies.
    """

    def compute_batch_metadata(
        rows: pa.RecordBatch, frequencies: FrequencyLookup
    ) -> dict:
        shingles, offsets = shingle_sets(rows["text"], length)
        counts = frequencies(shingles)
        sizes = np.diff(offsets)
        shared_counts = np.diff(lengths_to_offsets(counts > 1)[offsets])
        slack = shared_counts - min_overlap(sizes, threshold)
        candidates = [None] * len(rows)
        for row in np.flatnonzero((sizes > 0) & (slack >= 0)):
            order = offsets[row] + np.argsort(
                counts[offsets[row] : offsets[row + 1]], kind="stable"
            )
            tokens = shingles[order].view(np.int64)
            matches = choose_prefix_scheme(counts[order], threshold)
            rarity = (2**32 // counts[order]).sum()
            candidates[row] = (
                xxhash.xxh3_128_digest(tokens),
                tokens[-shared_counts[row] :],
                slack[row],
                matches,
                rarity,
            )
        base_columns = {name: rows[name] for name in ("doc_id", *IDENTITY_COLUMNS)} | {
            "size": sizes
        }
        return base_columns | dict(
            zip(
                CANDIDATE_SET_TYPE.names,
                pa.array(candidates, CANDIDATE_SET_TYPE).flatten(),
                strict=True,
            )
        )

    schema = (
        "doc_id long, id_order long, variant long, size long, "
        "digest binary, tokens array<long>, slack int, matches int, rarity long"
    )
    return map_with_frequencies(
        docs,
        lambda texts: shingle_sets(texts, length)[0],
        compute_batch_metadata,
        schema,
    )


def _assign_sets_to_packs(rows: DataFrame) -> DataFrame:
    """Deduplicate candidate sets and assign each a representative document (``leader``), a ``set_id`` and a ``pack``.

    Sets are sorted by their minimum token, which similar sets usually share. The running token total serves as the id.
    """
    candidates = rows.filter("digest IS NOT NULL")
    summaries = candidates.groupBy("least_token", "digest", "weight").agg(
        *aliased_columns(leader=f"min(struct({', '.join(IDENTITY_COLUMNS)}, doc_id))")
    )
    sort_keys = ["least_token", "digest"]
    assignments = with_running_aggregates(
        assign_sorted_blocks(summaries, sort_keys), [], sort_keys, weight="sum"
    ).selectExpr(
        "digest",
        "leader",
        "running_weight AS set_id",
        f"running_weight DIV {PACK_TOKENS} AS pack",
    )
    distinct_sets = candidates.drop(
        "doc_id", *IDENTITY_COLUMNS, "least_token"
    ).dropDuplicates(["digest"])
    return distinct_sets.join(assignments, "digest")


def _group_packs_with_probes(sets: DataFrame, visits: DataFrame) -> GroupedData:
    """Group each pack of ranked sets with its probes. A heavily probed pack is salted into ``shifts`` groups."""
    columns = ["rank", "size", "slack", "matches", "tokens"]
    pack_load = visits.join(sets.select("set_id", "weight"), "set_id").groupBy("pack")
    pack_load = checkpoint(
        pack_load.agg(
            *aliased_columns(
                shifts=f"ceil(sum(weight) / {VISITOR_TOKENS})", row_count="count(*)"
            )
        )
    )
    scheduled_probes = lookup(
        visits, pack_load.drop("row_count"), ["pack"], "inner", pack_load
    )
    probe_sets = scheduled_probes.join(sets.drop("pack"), "set_id").selectExpr(
        "pack", "pmod(xxhash64(set_id), shifts) AS shift", "true AS visitor", *columns
    )
    indexed_sets = sets.join(pack_load, "pack").selectExpr(
        "pack",
        "explode(sequence(0, shifts - 1)) AS shift",
        "false AS visitor",
        *columns,
    )
    return indexed_sets.union(probe_sets).groupBy("pack", "shift")


def _links(sets: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between the components that the probes connect."""
    packs = _group_packs_with_probes(sets, visits)
    return packs.applyInArrow(
        lambda pack: connect_probe_components(pack, threshold), "src long, dst long"
    )


def _init_singleton_components(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "*", "struct(-1L AS precedence, rarity, set_id AS component) AS rank"
    )


def _merge_components(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated rank of each set."""
    merges = connected_components(edges).selectExpr(
        "vertex AS component", "component AS merged_into"
    )
    remapped = lookup(ranks.select("set_id", "pack", "rank.*"), merges, ["component"])
    members = checkpoint(
        remapped.selectExpr(
            "set_id", "pack", "rarity", "coalesce(merged_into, component) AS component"
        )
    )
    component_stats = members.groupBy("component").agg(
        *aliased_columns(precedence="-count(*)", rarity="min(rarity)")
    )
    ranked = lookup(members.drop("rarity"), component_stats, ["component"], "inner")
    return checkpoint(
        ranked.selectExpr(
            "set_id", "pack", "struct(precedence, rarity, component) AS rank"
        )
    )


def _find_connected_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected ``component`` of each set."""
    postings = PostingLists(sets)
    ranks = _init_singleton_components(sets).select("set_id", "pack", "rank")
    for plan_probes in (postings.to_hubs, postings.nearby, postings.elsewhere):
        probes = Checkpoint(plan_probes(ranks))
        if probes.rows:
            ranks = _merge_components(
                ranks,
                _links(
                    sets.join(ranks.drop("pack"), "set_id"), probes.frame, threshold
                ),
            )
    return ranks.select("set_id", "rank.component")


def _find_similarity_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return an edge for every pair of similar sets, with its Jaccard ``similarity``."""

    def find_pairs(batches: Batches) -> Batches:
        yield from find_probe_pairs(pa.Table.from_batches(batches), threshold)

    singletons = _init_singleton_components(sets)
    ranks = singletons.select("set_id", "pack", "rank")
    packs = _group_packs_with_probes(
        singletons,
        checkpoint(local_pack_probes(ranks).union(PostingLists(sets).elsewhere(ranks))),
    )
    return checkpoint(
        packs.applyInArrow(find_pairs, "src long, dst long, similarity double")
    )


def _prepare_rows_and_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    numerator, denominator = threshold.as_integer_ratio()
    derived_columns = aliased_columns(
        least_token="array_min(tokens)",
        weight=f"array_size(tokens) + {TOKENS_PER_SET}L",
        # A larger set cannot reach the threshold, even if it contains all of this set's shared tokens.
        largest_partner=f"array_size(tokens) * {numerator + denominator}L DIV {numerator} - size",
    )
    rows = checkpoint(
        _compute_set_metadata(docs, shingle_words, threshold).select(
            "*", *derived_columns
        )
    )
    return rows, checkpoint(_assign_sets_to_packs(rows))


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _with_representatives(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row with a ``leader`` struct holding the identity and id of its component's first document."""
    exact_threshold = _to_fraction(threshold)
    with scratch_scope(keep_last=True):
        rows, sets = _prepare_rows_and_sets(docs, shingle_words, exact_threshold)
        members = checkpoint(
            sets.select("set_id", "digest", "leader").join(
                _find_connected_components(sets, exact_threshold), "set_id"
            )
        )
        representatives = members.groupBy("component").agg(
            *aliased_columns(leader="min(leader)")
        )
        by_digest = lookup(
            members.drop("leader"), representatives, ["component"], "inner"
        ).select("digest", "leader")
        joined_rows = lookup(rows, by_digest, ["digest"])
        representative_expr = (
            f"coalesce(leader, struct({', '.join(IDENTITY_COLUMNS)}, doc_id)) AS leader"
        )
        return checkpoint(
            joined_rows.selectExpr(
                "doc_id", *IDENTITY_COLUMNS, "size", representative_expr
            )
        )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each input row.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``. Words are
    split on ASCII whitespace and only A to Z are lowercased; shingles are compared by 64-bit hash. A text with fewer
    than ``shingle_words`` words forms a single shingle. A null or blank text has no shingles and matches nothing.
    Duplicate rows are connected like any other copies, and ``component_id`` is null only if all ids in the component are.
    """
    return _with_representatives(docs, shingle_words, threshold).selectExpr(
        "doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each component from :func:`near_duplicate_components`, with all its columns unchanged."""
    return filter_by_identity(
        docs,
        _with_representatives(docs, shingle_words, threshold).filter(IS_REPRESENTATIVE),
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the edges underlying :func:`near_duplicate_components` as ``doc_id``, ``earlier_id`` and ``similarity``.

    Among documents with identical shingle sets, the first is the representative and the others are paired only with
    it. Every similar pair of distinct sets is returned, so the output is quadratic in the size of a near-duplicate
    cluster. A row is not paired with a duplicate of the same row.
    """
    exact_threshold = _to_fraction(threshold)
    with scratch_scope(keep_last=True):
        rows, sets = _prepare_rows_and_sets(docs, shingle_words, exact_threshold)
        duplicates = lookup(
            rows, sets.select("digest", "leader"), ["digest"], "inner"
        ).filter(f"NOT ({IS_REPRESENTATIVE})")
        edges = with_both_ends(
            _find_similarity_edges(sets, exact_threshold),
            sets.selectExpr("set_id AS vertex", "leader"),
            "leader",
        )
        pairs = edges.selectExpr(
            "greatest(src_leader, dst_leader).doc_id AS doc_id",
            "least(src_leader, dst_leader).doc_id AS earlier_id",
            "similarity",
        )
        return checkpoint(
            pairs.union(duplicates.selectExpr("doc_id", "leader.doc_id", "1D"))
        )
