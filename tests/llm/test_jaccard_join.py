"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from paysieve.llm import jaccard_join, queries
from paysieve.llm.jaccard_join import near_duplicate_components, similar_pairs
from paysieve.llm.prefixes import MAX_MATCHES, choose_prefix_scheme
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    split_words,
)


def make_shingles(text: str | None, length: int) -> frozenset[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + length]) for start in starts)


def brute_force_jaccard_join(
    rows: list[tuple], shingle_length: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [make_shingles(text, shingle_length) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    component_members = [
        [row[0] for row, other in zip(rows, labels, strict=True) if other == label]
        for label in labels
    ]
    return [
        (
            row[0],
            len(shingles),
            min((doc_id for doc_id in member_ids if doc_id is not None), default=None),
        )
        for row, shingles, member_ids in zip(
            rows, shingle_sets, component_members, strict=True
        )
    ]


def generate_near_duplicate_chains(
    seed: int, count: int, vocab_size: int
) -> list[tuple]:
    """Generate chains of near-duplicates by lightly editing earlier texts, giving similarities near the threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(text_seed, rng.choice([2, 8, 30, 80]), vocab_size).split()
        for text_seed in range(12)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = random_text(
                rng.random(), rng.randrange(2), vocab_size
            ).split()
        texts.append(words)
    return list(
        zip(rng.sample(range(10 * count), count), map(" ".join, texts), strict=True)
    )


def test_prefix_extends_while_cost_is_low_and_stops_before_frequent_token():
    threshold = Fraction(4, 5)
    assert choose_prefix_scheme(np.array([1] * 21 + [50] * 79), threshold) == 1
    assert choose_prefix_scheme(np.array([20] * 23 + [10**6] * 77), threshold) == 3
    assert choose_prefix_scheme(np.array([20] * 100), threshold) == MAX_MATCHES


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark, no_docs):
    words = [f"n{i}" for i in range(23)]
    rows = [
        *EDGE_CASE_ROWS,
        (21, " ".join(words)),
        (20, " ".join(words[:20])),
        (22, " ".join(words[4:])),
    ]
    expected = brute_force_jaccard_join(rows, 4, 85)
    assert expected[-3:] == [(21, 20, 20), (20, 17, 20), (22, 16, 22)]
    assert to_multiset(
        near_duplicate_components(make_documents_df(spark, rows), 4, 0.85)
    ) == to_multiset(expected)
    assert near_duplicate_components(no_docs).collect() == []


@pytest.mark.parametrize(
    ("length", "percent", "vocabulary"), [(1, 70, 60), (3, 85, 5000)]
)
def test_components_match_brute_force_across_many_small_blocks(
    spark, monkeypatch, length, percent, vocabulary
):
    monkeypatch.setattr(jaccard_join, "PACK_TOKENS", 400)
    monkeypatch.setattr(jaccard_join, "VISITOR_TOKENS", 1000)
    monkeypatch.setattr("paysieve.llm.visits.COMMON_TOKEN", 25)
    rows = generate_near_duplicate_chains(length, 300, vocabulary)
    result_df = near_duplicate_components(
        make_documents_df(spark, rows), length, percent / 100
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_jaccard_join(rows, length, percent)
    )


def test_finds_all_similar_pairs_and_links_exact_duplicates_only_to_canonical_document(
    spark, no_docs, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PACK_TOKENS", 400)
    rows = generate_near_duplicate_chains(0, 200, 5000)
    canonical_ids = {}
    expected = []
    for doc_id, text in sorted(rows):
        if (
            text
            and (
                canonical_id := canonical_ids.setdefault(make_shingles(text, 2), doc_id)
            )
            != doc_id
        ):
            expected.append((doc_id, canonical_id, 1.0))
    for left, right in itertools.combinations(canonical_ids, 2):
        if (similarity := len(left & right) / len(left | right)) >= 0.75:
            expected.append((canonical_ids[right], canonical_ids[left], similarity))
    assert to_multiset(
        similar_pairs(
            make_documents_df(spark, [*rows, (-1, None), (None, "")]), 2, 0.75
        )
    ) == to_multiset(expected)
    assert similar_pairs(no_docs).collect() == []


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Reduce the block size (``PACK_TOKENS``) and record the number of probes in each join step."""
    monkeypatch.setattr(jaccard_join, "PACK_TOKENS", 30_000)
    probe_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: probe_counts.append(args[1].count()) or original_links(*args),
    )
    return probe_counts


def make_edited_copy(doc_id: int, edit_positions) -> tuple:
    words = enumerate(random_text(0, 200).split())
    return doc_id, " ".join(
        f"edit{doc_id}" if position in edit_positions else word
        for position, word in words
    )


def test_large_near_duplicate_cluster_needs_about_one_probe_per_document(spark, visits):
    rows = [make_edited_copy(doc_id, [doc_id % 200]) for doc_id in range(3000)]
    assert {
        row.component_id
        for row in near_duplicate_components(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(visits) < 1.2 * len(rows)


def test_star_shaped_cluster_needs_about_one_probe_per_document(spark, visits):
    rows = [
        make_edited_copy(doc_id, random.Random(doc_id).sample(range(200), 3))
        for doc_id in range(3000)
    ]
    rows[1234] = make_edited_copy(1234, [])
    assert {
        row.component_id
        for row in near_duplicate_components(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(visits) < 1.2 * len(rows)


def test_templated_texts_below_threshold_stay_unmatched_with_few_probes(spark, visits):
    rows = [
        (doc_id, f"{random_text(0, 200)} {random_text(doc_id, 30, 10**9)}")
        for doc_id in range(1, 3000)
    ]
    assert (
        near_duplicate_components(make_documents_df(spark, rows))
        .filter("component_id != doc_id")
        .isEmpty()
    )
    assert sum(visits) < len(rows)


def test_near_duplicates_query_matches_brute_force(spark, tiny_data, tiny_documents):
    rows = [(document["doc_id"], document["text"]) for document in tiny_documents]
    assert to_multiset(queries.near_duplicates(spark, tiny_data)) == to_multiset(
        brute_force_jaccard_join(rows, 4, 85)
    )
