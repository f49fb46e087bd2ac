"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram vector *binds* its letters: each letter vector is
rotated by its position, and the results are multiplied elementwise. A text vector *bundles* its n-gram vectors by
summing them, and a language prototype bundles the n-grams of all texts in that language. The predicted language is
the one whose prototype has the highest cosine similarity
(Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).

Each n-gram is weighted by the square root of its count, so that a few repeated words cannot dominate the vector.
"""

import dataclasses
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aliased_columns
from paysieve.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from paysieve.llm.tasks import (
    VALID_TEXT,
    Batches,
    map_batches,
    slice_batches,
    ship_library,
)

UNDETERMINED = "und"

# Three 21-bit code points are packed into one integer.
NGRAM_LENGTH = 3
LETTER_BITS = 21
SEPARATOR_CODE = ord(" ")

# Limits on the size of the matrices a task multiplies, and on the counts it buffers before flushing them.
TEXT_BATCH_SIZE = 256
NGRAM_BATCH_SIZE = 1024
TEXT_BATCH_BYTES = 2**19
MAX_BUFFERED_COUNTS = 500_000

# Scores increase with the number of distinct n-grams, so texts are compared within length bands based on that number.
BANDS_PER_DOUBLING = 2
LENGTH_BANDS = 32 * BANDS_PER_DOUBLING

# The minimum score is MIN_SCORE_FACTOR times the 1 / LOW_QUANTILE_DENOMINATOR quantile of the labelled texts' scores,
# estimated from a histogram of SCORE_BINS bins. The quantile is robust to a few wrong labels, and the factor leaves a
# margin for atypical texts in the language.
MIN_SCORE_FACTOR = 0.5
LOW_QUANTILE_DENOMINATOR = 20
SCORE_BINS = 100


@dataclasses.dataclass(frozen=True)
class LanguageProfiles:
    """The ``languages`` in alphabetical order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """A cosine similarity that an unrelated text rarely reaches: three standard deviations for random vectors."""
        return 3 / self.prototypes.shape[1] ** 0.5


def _extract_letter_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams and their text indices. Letters are lowercased; a run of non-letters becomes one separator."""
    padded = [f" {text} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    translation_table = np.full(code_points.max() + 1, SEPARATOR_CODE)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    symbols = translation_table[code_points]

    offsets = lengths_to_offsets([len(text) for text in padded])
    keep_mask = symbols != SEPARATOR_CODE
    keep_mask[1:] |= symbols[:-1] != SEPARATOR_CODE
    keep_mask[offsets[:-1]] = True
    symbols, text_indices = (
        symbols[keep_mask],
        offsets_to_row_indices(offsets)[keep_mask],
    )
    num_ngrams = max(len(symbols) - NGRAM_LENGTH + 1, 0)
    ngrams = sum(
        symbols[pos : pos + num_ngrams] << (pos * LETTER_BITS)
        for pos in range(NGRAM_LENGTH)
    )
    within_one_text = text_indices[:num_ngrams] == text_indices[NGRAM_LENGTH - 1 :]
    return ngrams[within_one_text], text_indices[:num_ngrams][within_one_text]


def _count_ngrams(ngrams: np.ndarray, group_ids: np.ndarray) -> pd.DataFrame:
    """Return the ``count`` of each ``gram`` per group, with the group id in ``owner``."""
    codes, unique_ngrams = pd.factorize(ngrams)
    packed_keys, counts = np.unique(codes << 32 | group_ids, return_counts=True)
    return pd.DataFrame(
        {
            "owner": packed_keys & 0xFFFFFFFF,
            "gram": unique_ngrams[packed_keys >> 32],
            "count": counts,
        }
    )


def _encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode n-grams as vectors. Signs are stored as bits, so multiplication is XOR; each rotation is by one byte."""
    bits = np.zeros((len(ngrams), dimensions // 8), np.uint8)
    for pos in range(NGRAM_LENGTH):
        letter_indices, letters = pd.factorize(
            ngrams >> (pos * LETTER_BITS) & (2**LETTER_BITS - 1)
        )
        random_bytes = b"".join(
            hashlib.shake_128(chr(letter).encode()).digest(dimensions // 8)
            for letter in letters
        )
        bits ^= np.roll(
            np.frombuffer(random_bytes, np.uint8).reshape(len(letters), -1), pos, axis=1
        )[letter_indices]
    return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


def _sum_ngram_vectors(
    counts: pd.DataFrame, num_groups: int, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of n-gram vectors for each ``owner`` group.

    Weights are rounded to integers so that the sums do not depend on how rows are batched.
    """
    codes, ngrams = pd.factorize(counts["gram"].to_numpy())
    weights = np.rint(4 * np.sqrt(counts["count"].to_numpy()))
    group_ids = counts["owner"].to_numpy()
    sums = np.zeros((num_groups, dimensions))
    for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
        vectors = _encode_ngrams(ngrams[start : start + NGRAM_BATCH_SIZE], dimensions)
        in_batch = (codes >= start) & (codes < start + len(vectors))
        weight_matrix = np.zeros((num_groups, len(vectors)), np.float32)
        weight_matrix[group_ids[in_batch], codes[in_batch] - start] = weights[in_batch]
        sums += weight_matrix @ vectors
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _count_by_language(batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pd.DataFrame]) -> pa.RecordBatch:
        totals = (
            pd.concat(partial_counts)
            .groupby(["lang", "gram"], as_index=False)["count"]
            .sum()
        )
        return pa.record_batch(
            [pa.array(totals["lang"], pa.string()), totals["gram"], totals["count"]],
            list(totals),
        )

    buffered_counts: list[pd.DataFrame] = []
    for batch in slice_batches(batches, size=TEXT_BATCH_BYTES):
        ngrams, text_indices = _extract_letter_ngrams(batch["text"].to_pylist())
        language_indices, languages = pd.factorize(
            batch["lang"].to_numpy(zero_copy_only=False)
        )
        counts = _count_ngrams(ngrams, language_indices[text_indices])
        buffered_counts.append(counts.assign(lang=languages[counts["owner"]]))
        if sum(map(len, buffered_counts)) > MAX_BUFFERED_COUNTS:
            yield merge_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield merge_counts(buffered_counts)


def learn_profiles(labelled: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Learn a prototype for each ``lang`` value from the full ``text`` of every row with that label.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Only the
    prototypes are collected to the driver. ``dimensions`` must be a multiple of 8.
    """

    def sum_vectors_by_language(batches: Batches) -> Batches:
        for batch in batches:
            counts = batch.to_pandas()
            language_indices, languages = pd.factorize(counts["lang"])
            sums = _sum_ngram_vectors(
                counts.assign(owner=language_indices), len(languages), dimensions
            )
            yield pa.record_batch({"lang": list(languages), "vector": list(sums)})

    texts = labelled.selectExpr(
        "CAST(lang AS STRING) AS lang", f"{VALID_TEXT} AS text"
    ).dropna()
    counts = map_batches(
        texts, _count_by_language, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(*aliased_columns(count="sum(count)"))
    partial_sums = map_batches(
        totals, sum_vectors_by_language, "lang string, vector array<double>"
    )
    sums = (
        partial_sums.selectExpr("lang", "posexplode(vector) AS (place, part)")
        .groupBy("lang", "place")
        .sum("part")
    )
    entries = sorted(sums.collect())
    prototypes = np.array([value for _, _, value in entries]).reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(entry.lang for entry in entries[::dimensions]), _l2_normalize(prototypes)
    )


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles
) -> Iterator[tuple[str, float]]:
    for batch in slice_batches(
        [pa.record_batch({"text": texts})], size=TEXT_BATCH_BYTES
    ):
        for chunk in itertools.batched(batch["text"].to_pylist(), TEXT_BATCH_SIZE):
            vectors = _sum_ngram_vectors(
                _count_ngrams(*_extract_letter_ngrams(chunk)),
                len(chunk),
                profiles.prototypes.shape[1],
            )
            for vector, cosines in zip(
                vectors, _l2_normalize(vectors) @ profiles.prototypes.T, strict=True
            ):
                if profiles.languages and vector.any():
                    yield profiles.languages[cosines.round(9).argmax()], round(
                        max(float(cosines.max()), 0.0), 9
                    )
                else:
                    yield UNDETERMINED, 0.0


def _language_prediction_column(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    ship_library(docs.sparkSession)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            _predict_languages(texts, profiles),
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return predict(F.expr(f"coalesce({VALID_TEXT}, '')"))


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its cosine ``score`` (0 to 1) for each input row.

    Prediction uses the full text and no other column. If the text is null or has no letters, or if no languages were
    learned, the result is ``und`` with a score of 0. Ties are broken alphabetically.
    """
    predictions = docs.select(
        F.col("doc_id").cast("long"),
        _language_prediction_column(docs, profiles).alias("guess"),
    )
    return predictions.select("doc_id", "guess.*")


def _bands_and_cosines(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's length band (0 if it has no letters) and its cosine similarity to every prototype."""
    lengths = [np.zeros(0)]
    cosines = [np.zeros((0, len(profiles.languages)))]
    for batch in slice_batches(
        [pa.record_batch({"text": texts})], size=TEXT_BATCH_BYTES
    ):
        for chunk in itertools.batched(batch["text"].to_pylist(), TEXT_BATCH_SIZE):
            counts = _count_ngrams(*_extract_letter_ngrams(chunk))
            vectors = _sum_ngram_vectors(
                counts, len(chunk), profiles.prototypes.shape[1]
            )
            lengths.append(np.bincount(counts["owner"], minlength=len(chunk)))
            cosines.append(_l2_normalize(vectors) @ profiles.prototypes.T)
    return (BANDS_PER_DOUBLING * np.log2(1 + np.concatenate(lengths))).astype(
        int
    ), np.concatenate(cosines).round(9)


def learn_min_scores(labelled: DataFrame, profiles: LanguageProfiles) -> np.ndarray:
    """Learn the score a text must exceed to match a language, per length band (rows) and language (columns).

    Every ``text`` containing a letter is scored in full against the prototype of its ``lang`` label; only a histogram
    is collected to the driver. A band with too few texts to estimate the low quantile is pooled with the next shorter
    bands, which errs towards keeping texts. If there are still too few, the threshold falls back to
    ``profiles.chance_score``, which is also the floor for all thresholds.
    """

    def score_against_labels(batches: Batches) -> Batches:
        for batch in batches:
            label_indices = pd.Index(profiles.languages).get_indexer(
                batch["lang"].to_pylist()
            )
            bands, cosines = _bands_and_cosines(batch["text"], profiles)
            score_bins = (
                SCORE_BINS
                * cosines[np.arange(len(label_indices)), label_indices].clip(0, 1)
            ).astype(int)
            yield pa.record_batch(
                {"band": bands, "language": label_indices, "step": score_bins}
            )

    texts = labelled.selectExpr(
        "CAST(lang AS STRING) AS lang", f"{VALID_TEXT} AS text"
    ).dropna()
    known_language_texts = texts.where(F.col("lang").isin(*profiles.languages))
    scores = map_batches(
        known_language_texts,
        score_against_labels,
        "band long, language long, step long",
    ).where("band > 0")
    histogram = np.zeros(
        (LENGTH_BANDS, len(profiles.languages), SCORE_BINS + 1), np.int64
    )
    for band, language, score_bin, count in (
        scores.groupBy("band", "language", "step").count().collect()
    ):
        histogram[band, language, score_bin] = count

    low_quantiles = np.zeros(histogram.shape[:2])
    for band, language in np.ndindex(low_quantiles.shape):
        for pooled in histogram[band::-1, language].cumsum(axis=0):
            if pooled.sum() >= LOW_QUANTILE_DENOMINATOR:
                low_quantiles[band, language] = (
                    LOW_QUANTILE_DENOMINATOR * pooled.cumsum() > pooled.sum()
                ).argmax() / SCORE_BINS
                break
    return np.maximum(MIN_SCORE_FACTOR * low_quantiles, profiles.chance_score)


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | np.ndarray | None = None,
) -> DataFrame:
    """Keep the rows whose text scores above ``min_score`` for at least one language, preserving all columns.

    ``min_score`` is a scalar or the result of :func:`learn_min_scores`. By default it is learned from the input's
    ``lang`` column; without that column it is ``profiles.chance_score``, which only distinguishes scripts. Texts with
    no letters are always dropped. If no languages were learned, the other texts cannot be scored and are all kept.
    """
    if not profiles.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    if min_score is None:
        min_score = (
            learn_min_scores(docs, profiles)
            if "lang" in docs.columns
            else profiles.chance_score
        )
    thresholds = np.broadcast_to(min_score, (LENGTH_BANDS, len(profiles.languages)))
    ship_library(docs.sparkSession)

    @F.arrow_udf("boolean")
    def is_known_language(texts: pa.Array) -> pa.Array:
        bands, cosines = _bands_and_cosines(texts, profiles)
        return pa.array((bands > 0) & (cosines > thresholds[bands]).any(axis=1))

    return docs.where(is_known_language(F.expr(f"coalesce({VALID_TEXT}, '')")))
