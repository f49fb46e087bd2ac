"""Substring deduplication with sharded Aho-Corasick automata.

1. Count all word windows in the corpus. Windows that provably occur once cannot match and need not be shuffled.
2. Group the rest into *segments* of consecutive windows with the same *anchor*, the minimum hash of the short n-grams
   in the window. Equal windows have equal anchors, so using the anchor as the shard key colocates them.
3. Each shard confirms which passages repeat, compiles them into an automaton, and scans its segments to locate every
   occurrence. Text is removed only if the automaton matched it or it equals an earlier segment.
4. Join the positions back to their documents and remove every occurrence but the first.
"""

import functools
import math

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from paysieve.llm.identity import IDENTITY_COLUMNS, with_identity_columns
from paysieve.llm.tasks import map_slices
from paysieve.llm.word_grams import (
    FrequencyLookup,
    Words,
    ngram_hashes,
    ngram_starts,
    map_with_frequencies,
)
from paysieve.sources.scratch import Checkpoint, checkpoint, scratch_scope

ANCHOR_WORDS = 4

# Target text size per shard. An automaton needs about 80 bytes per character.
SHARD_BYTES = 2**20

# An anchor with more distinct segments than this would skew its shard, so its windows are sharded individually.
CROWDED_ANCHOR = 2000

PLACE = "id_order long, variant long, start long, windows long"


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _split_long_runs(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Split runs longer than ``max_length`` and return the new run offsets."""
    run_ids = offsets_to_row_indices(offsets)
    return run_offsets(
        run_ids, (np.arange(offsets[-1]) - offsets[run_ids]) // max_length
    )


def _extract_segments(docs: DataFrame, window: int) -> DataFrame:
    """Extract each document's segments. Only periodic text has long same-anchor runs; these split into equal parts."""
    anchor_words = min(ANCHOR_WORDS, window)

    def hash_windows(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        return ngram_hashes(words.hashes(), window)[ngram_starts(words.offsets, window)]

    def split_into_segments(
        batch: pa.RecordBatch, frequencies: FrequencyLookup
    ) -> dict:
        words = Words.of(batch["text"])
        hashes, starts = words.hashes(), ngram_starts(words.offsets, window)
        starts = starts[frequencies(ngram_hashes(hashes, window)[starts]) > 1]
        anchor_hashes = ngram_hashes(hashes, anchor_words)
        anchor_candidates = (
            anchor_hashes[starts + offset]
            for offset in range(window - anchor_words + 1)
        )
        anchors = functools.reduce(np.minimum, anchor_candidates)
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        runs = _split_long_runs(
            run_offsets(starts - np.arange(len(starts)), anchors, row_indices), window
        )
        run_starts = runs[:-1]
        return {
            name: batch[name].take(row_indices[run_starts]) for name in IDENTITY_COLUMNS
        } | {
            "start": starts[run_starts] - words.offsets[row_indices[run_starts]],
            "windows": np.diff(runs),
            "anchor": anchors[run_starts].view(np.int64),
            "text": words.joined(starts[run_starts], np.diff(runs) + window - 1),
        }

    return map_with_frequencies(
        docs, hash_windows, split_into_segments, f"{PLACE}, anchor long, text string"
    )


def _split_skewed_segments(segments: DataFrame, window: int) -> DataFrame:
    """Split segments with skewed anchors into single windows, each using its own hash as the anchor."""
    distinct_counts = segments.groupBy("anchor").agg(
        *aliased_columns(texts="count(DISTINCT xxhash64(text))")
    )
    skewed_anchors = checkpoint(
        distinct_counts.where(f"texts > {CROWDED_ANCHOR}").select("anchor")
    )
    exploded = segments.join(skewed_anchors, "anchor", "semi").selectExpr(
        "*",
        "split(text, ' ') AS words",
        "explode(sequence(0, int(windows) - 1)) AS step",
    )
    text_expr = f"array_join(slice(words, step + 1, {window}), ' ')"
    window_columns = aliased_columns(
        start="start + step",
        windows="1L",
        anchor=f"xxhash64({text_expr})",
        text=text_expr,
    )
    single_windows = exploded.select(*IDENTITY_COLUMNS, *window_columns)
    return segments.join(skewed_anchors, "anchor", "anti").unionByName(single_windows)


def _find_repeated_passages(words: Words, copies: np.ndarray, window: int) -> list[str]:
    """Return passages that together contain each repeated window of the segments once.

    Adjacent windows are merged only if they always occur together, so a window never occurs without its whole passage.
    """
    starts = ngram_starts(words.offsets, window)
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    codes, _ = pd.factorize(ngram_hashes(words.hashes(), window)[starts])
    counts = np.bincount(codes)[codes]
    same_segment = row_indices[:-1] == row_indices[1:]
    pair_codes, _ = pd.factorize(codes[:-1] << 32 | codes[1:])
    pair_counts = np.bincount(pair_codes, same_segment)[pair_codes]
    extends_passage = np.append(
        False, same_segment & (pair_counts == counts[:-1]) & (pair_counts == counts[1:])
    )

    run_starts = np.flatnonzero(~extends_passage)
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    is_repeated = np.bincount(codes, copies[row_indices])[codes[run_starts]] > 1
    return pc.unique(
        words.joined(starts[run_starts[is_repeated]], lengths[is_repeated])
    ).to_pylist()


def _find_occurrences(
    passages: list[str], words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, start word index and word count of every passage occurrence in the texts."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(f" {passage} ", passage_id)
    automaton.make_automaton()
    # Each word has a leading space and each text an extra trailing one, so no match can span two texts.
    search_text = "".join(f" {text} " for text in words.texts().to_pylist())
    match_ends, passage_ids = (
        np.array(list(automaton.iter(search_text)) if passages else [], np.int64)
        .reshape(-1, 2)
        .T
    )
    word_ends = np.cumsum(
        pc.utf8_length(words.spellings).to_numpy() + 1
    ) + offsets_to_row_indices(words.offsets)
    lengths = np.array([passage.count(" ") + 1 for passage in passages], np.int64)[
        passage_ids
    ]
    return passage_ids, np.searchsorted(word_ends, match_ends) + 1 - lengths, lengths


def _find_first_occurrences(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows with no earlier occurrence, given the earliest copy of each distinct segment."""
    id_order, variant, start, copies = (
        shard[name].to_numpy() for name in (*IDENTITY_COLUMNS, "start", "copies")
    )
    words = Words.of(shard["text"].combine_chunks())
    row_indices = offsets_to_row_indices(words.offsets)
    positions = (
        start[row_indices] + np.arange(len(row_indices)) - words.offsets[row_indices]
    )

    passage_ids, match_starts, lengths = _find_occurrences(
        _find_repeated_passages(words, copies, window), words
    )
    order = np.lexsort(
        (
            positions[match_starts],
            variant[row_indices[match_starts]],
            id_order[row_indices[match_starts]],
            passage_ids,
        )
    )
    duplicates = np.delete(order, run_offsets(passage_ids[order])[:-1])
    is_duplicate = _coverage_mask(
        match_starts[duplicates], lengths[duplicates] - window + 1, len(row_indices)
    )

    starts = ngram_starts(words.offsets, window)
    starts = starts[~is_duplicate[starts]]
    runs = run_offsets(starts - np.arange(len(starts)), row_indices[starts])
    run_starts = starts[runs[:-1]]
    locations = {
        "id_order": id_order[row_indices[run_starts]],
        "variant": variant[row_indices[run_starts]],
        "start": positions[run_starts],
    }
    return pa.table(locations | {"windows": np.diff(runs)})


def _collect_window_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Collect candidate (``examined``) and first-occurrence (``first``) window ranges for each document with any."""
    segments = Checkpoint(
        _extract_segments(docs, window), size="coalesce(sum(octet_length(text)), 1)"
    )
    n_shards = math.ceil(segments.figures["size"] / SHARD_BYTES)
    grouped = _split_skewed_segments(segments.frame, window).groupBy("anchor", "text")
    earliest = grouped.agg(
        *aliased_columns(
            place=f"min(struct({', '.join(IDENTITY_COLUMNS)}, start))",
            copies="count(*)",
        )
    )
    sharded = earliest.selectExpr(
        f"pmod(xxhash64(anchor), {n_shards}) AS shard", "text", "place.*", "copies"
    )
    first_occurrences = sharded.groupBy("shard").applyInArrow(
        lambda shard: _find_first_occurrences(shard, window), PLACE
    )

    span_expr = "shiftleft(start, 32) | windows"
    spans = segments.frame.selectExpr(
        *IDENTITY_COLUMNS, f"{span_expr} AS examined"
    ).unionByName(
        first_occurrences.selectExpr(*IDENTITY_COLUMNS, f"{span_expr} AS first"),
        allowMissingColumns=True,
    )
    return spans.groupBy(*IDENTITY_COLUMNS).agg(
        *aliased_columns(examined="collect_set(examined)", first="collect_set(first)")
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Words are split on ASCII whitespace and
    compared exactly. Each input row produces ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` of the remaining
    words, joined by single spaces. Null text has no words, and null ids sort last. Duplicate rows do not count as
    earlier occurrences of each other, so they get the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    with scratch_scope(keep_last=True):
        window_ranges = checkpoint(_collect_window_ranges(docs, window))

    def deduplicate_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])

        def ranges_to_mask(ranges: pa.ListArray) -> np.ndarray:
            spans = ranges.flatten().to_numpy()
            row_indices = ranges.value_parent_indices().to_numpy()
            return _coverage_mask(
                words.offsets[row_indices] + (spans >> 32),
                spans & 0xFFFFFFFF,
                len(words.spellings),
            )

        duplicate_starts = np.flatnonzero(
            ranges_to_mask(batch["examined"]) & ~ranges_to_mask(batch["first"])
        )
        keep_mask = ~_coverage_mask(duplicate_starts, window, len(words.spellings))
        kept_words = Words(
            words.spellings.filter(keep_mask),
            lengths_to_offsets(keep_mask)[words.offsets],
        )
        n_words = np.diff(words.offsets)
        n_removed = n_words - np.diff(kept_words.offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_removed": n_removed,
            "text": kept_words.texts(),
        }

    docs_with_ranges = with_identity_columns(docs).join(
        window_ranges, [*IDENTITY_COLUMNS], "left"
    )
    return map_slices(
        docs_with_ranges,
        deduplicate_batch,
        "doc_id long, n_words long, n_removed long, text string",
    )
