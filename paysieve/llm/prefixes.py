"""Adaptive prefix filtering of sets within a task (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

All sets sort their tokens in one global order, rarest first. A set of ``n`` tokens needs an overlap of
``a = ceil(t * n)`` with any similar set. Its *m-prefix* is its first ``n - a + m`` tokens, and the m-prefixes of two
similar sets share at least ``m``. A longer prefix costs more lookups but yields fewer candidates, so ``m`` is chosen
per set.

Tokens unique to one set cannot match, so each set stores only its ``size`` and its shared ``tokens``.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from paysieve.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

MAX_MATCHES = 6

# Approximate cost of reading one index posting, measured in candidate token comparisons.
LOOKUP_COST = 8


def min_overlap(size, threshold: Fraction):
    """Return the minimum number of tokens that a set of this size must share with a similar set."""
    return -(-size * threshold.numerator // threshold.denominator)


def choose_prefix_scheme(frequencies: np.ndarray, threshold: Fraction) -> int:
    """Return the ``m`` with the lowest estimated lookup and verification cost, given ascending token frequencies.

    A candidate appears in ``m`` of the prefix's posting lists, so it is still in ``m - j`` without the ``j`` longest.
    """
    overlap = min_overlap(len(frequencies), threshold)
    posting_counts = np.cumsum(frequencies - 1)[len(frequencies) - overlap :][
        :MAX_MATCHES
    ]
    candidate_counts = np.minimum.accumulate(
        posting_counts // np.arange(1, len(posting_counts) + 1)
    )
    return (
        int(
            np.argmin(
                LOOKUP_COST * posting_counts + len(frequencies) * candidate_counts
            )
        )
        + 1
    )


class _PackIndex:
    """The sets of one task, with an inverted index over their prefixes. Probe sets (``visitor``) are not indexed.

    ``components`` holds the component ids in rank order, and ``rank`` is each set's index into that array.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction):
        tokens = sets["tokens"].combine_chunks()
        self._threshold = threshold
        self._size, self._slack, self._matches = (
            sets[name].to_numpy() for name in ("size", "slack", "matches")
        )
        self._shared = tokens.value_lengths().to_numpy().astype(np.int64)
        self._first = lengths_to_offsets(self._shared)
        self._codes, unique_tokens = pd.factorize(tokens.flatten().to_numpy())
        self._marked = np.zeros(len(unique_tokens), np.int32)

        rank_keys = np.stack(
            [field.to_numpy() for field in sets["rank"].combine_chunks().flatten()],
            axis=1,
        )
        sorted_keys, self.rank = np.unique(rank_keys, axis=0, return_inverse=True)
        self.components = sorted_keys[:, -1]

        lengths = np.where(
            sets["visitor"].to_numpy(),
            0,
            np.minimum(self._slack + MAX_MATCHES, self._shared),
        )
        positions = concat_ranges(self._first[:-1], lengths)
        row_indices = offsets_to_row_indices(lengths_to_offsets(lengths))
        order = np.argsort(self._codes[positions], kind="stable")
        self._lists = lengths_to_offsets(
            np.bincount(self._codes[positions], minlength=len(unique_tokens))
        )
        self._owners = row_indices[order]
        # For each posting, the smallest ``m`` whose m-prefix contains it.
        self._levels = (
            positions - self._first[row_indices] - self._slack[row_indices] + 1
        )[order]

    def _tokens(self, row: int) -> np.ndarray:
        return self._codes[self._first[row] : self._first[row + 1]]

    def _enough(
        self, overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._size[row] + self._size[candidates] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return the sets ranked before this one that pass its prefix and size filters, sorted by rank."""
        min_matches = self._matches[row]
        prefix = self._tokens(row)[: self._slack[row] + min_matches]
        postings = concat_ranges(
            self._lists[prefix], self._lists[prefix + 1] - self._lists[prefix]
        )
        candidates = np.flatnonzero(
            np.bincount(self._owners[postings[self._levels[postings] <= min_matches]])
            >= min_matches
        )
        candidates = candidates[self.rank[candidates] < self.rank[row]]
        candidates = candidates[
            self._enough(
                np.minimum(self._shared[row], self._shared[candidates]), row, candidates
            )
        ]
        return candidates[np.argsort(self.rank[candidates])]

    def verified(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold, with their Jaccard similarity to this set."""
        self._marked[self._tokens(row)] = 1
        in_both = self._marked[
            self._codes[
                concat_ranges(self._first[candidates], self._shared[candidates])
            ]
        ]
        self._marked[self._tokens(row)] = 0
        overlaps = np.add.reduceat(
            in_both, lengths_to_offsets(self._shared[candidates])[:-1]
        )
        is_match = self._enough(overlaps, row, candidates)
        return (
            candidates[is_match],
            (overlaps / (self._size[row] + self._size[candidates] - overlaps))[
                is_match
            ],
        )


def find_probe_pairs(sets: pa.Table, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Yield edges from each probe set to all similar sets ranked before it. Assumes each set is its own component."""
    index = _PackIndex(sets, threshold)
    ids = index.components[index.rank]
    for row in np.flatnonzero(sets["visitor"].to_numpy()):
        matches, similarity = index.verified(row, index.candidates(row))
        if len(matches):
            edges = {"src": np.full(len(matches), ids[row]), "dst": ids[matches]}
            yield pa.record_batch(edges | {"similarity": similarity})


def connect_probe_components(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge each probe set's component with the components of lower ``rank`` that contain a similar indexed set.

    Candidates already connected to the probe set are skipped, so a cluster of near duplicates costs about one
    verification per member. Each merged component gets one edge, to the smallest component id in its merged group.
    """
    index = _PackIndex(sets, threshold)
    rank = index.rank
    merged_into = index.components.copy()
    for row in np.flatnonzero(sets["visitor"].to_numpy()):
        pending, batch_size = index.candidates(row), 1
        while len(
            pending := pending[merged_into[rank[pending]] != merged_into[rank[row]]]
        ):
            matches, _ = index.verified(row, pending[:batch_size])
            if len(matches):
                roots = merged_into[rank[np.append(matches, row)]]
                merged_into[np.isin(merged_into, roots)] = roots.min()
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
    changed = merged_into != index.components
    return pa.table({"src": index.components[changed], "dst": merged_into[changed]})
