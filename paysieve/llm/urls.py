"""Filter URLs by rules, falling back to a pair of character-level language models when no rule matches.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's ``log_ratio`` is the
per-character difference between its log-likelihoods under the two models. A logistic regression, fitted on held-out
URLs, calibrates that ratio into the probability that the URL should be blocked.

The models grow with the training data, so their counts are stored in a table and URLs are scored with joins.
"""

import dataclasses
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aliased_columns
from paysieve.llm.arrays import offsets_to_row_indices, unpack
from paysieve.llm.tasks import map_slices, ship_library
from paysieve.sources.scratch import Checkpoint, checkpoint, scratch_scope

ALLOW, BLOCK = "allow", "block"
KINDS = ("accepted", "rejected")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Characters are UTF-8 bytes. Two values that never occur in UTF-8 mark the start and end of a URL.
BEFORE, AFTER = 0xFE, 0xFF
ALPHABET_SIZE = 256

# An n-gram is packed into one integer: one byte for its order, one per context character and one for its last character.
MAX_ORDER = 6
URL_BATCH_BYTES = 2**19

# One in this many labelled URLs is held out for calibration, with its log ratio rounded to this many decimal places.
CALIBRATION_SAMPLE_MODULUS = 5
CALIBRATION_DIGITS = 3


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclasses.dataclass(frozen=True)
class UrlModel:
    """The two language models and the logistic calibration that maps their log ratio to a probability.

    ``counts`` holds each ``gram`` with its counts in ``accepted`` and ``rejected`` URLs. It is stored in scratch
    space, so a model is only valid within the scratch scope in which it was trained.
    """

    counts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the probability of the last character of each distinct full-order ``gram`` under both models.

        Contexts of all orders are interpolated with Witten-Bell smoothing. An unseen context backs off to the next
        shorter one, so the effective order depends on the training data. The join keys are not skewed: at most one
        n-gram per symbol shares a given context, or a given suffix of the next lower order.
        """
        context = F.shiftright("gram", 8).alias("context")
        context_stats = self.counts.groupBy(context).agg(
            *(F.sum(kind).alias(f"{kind}_total") for kind in KINDS),
            *(F.count_if(F.col(kind) > 0).alias(f"{kind}_followers") for kind in KINDS),
        )
        suffixes = ngrams.select(
            F.explode(F.array(*map(_ngram_suffix, range(self.order + 1)))).alias("gram")
        ).distinct()
        suffix_counts = suffixes.join(
            _force_shuffle_join(self.counts), "gram", "left"
        ).select("*", context)
        ngram_stats = checkpoint(
            suffix_counts.join(_force_shuffle_join(context_stats), "context", "left")
            .drop("context")
            .fillna(0)
        )

        def smoothed_probability(kind: str) -> Column:
            escape_count = f"greatest({kind}_followers, 1)"
            return F.expr(
                f"({kind} + {escape_count} * {kind}_shorter) / ({kind}_total + {escape_count})"
            ).alias(kind)

        def filter_by_order(order: int) -> DataFrame:
            return ngram_stats.filter(F.shiftright("gram", 56) == order)

        uniform_prior = {f"{kind}_shorter": F.lit(1 / ALPHABET_SIZE) for kind in KINDS}
        smoothed = (
            filter_by_order(0)
            .withColumns(uniform_prior)
            .select("gram", *map(smoothed_probability, KINDS))
        )
        for order in range(self.order):
            higher_order = filter_by_order(order + 1).withColumn(
                "ending", _ngram_suffix(order)
            )
            lower_order = _force_shuffle_join(smoothed.toDF("ending", *uniform_prior))
            smoothed = higher_order.join(lower_order, "ending").select(
                "gram", *map(smoothed_probability, KINDS)
            )
        return smoothed

    @scratch_scope(keep_last=True)
    def with_log_ratio(self, pages: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the rejected-to-accepted log-likelihood ratio of each ``url`` in nats per character.

        URLs are hash-partitioned into blocks of bounded size, and each block looks up each of its n-grams once. This
        avoids skewed join keys and collects no n-grams to the driver.
        """
        order = self.order

        def extract_ngrams(url_block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            url_indices, (*_, full_order_ngrams) = _extract_char_ngrams(
                url_block["url"].combine_chunks(), order
            )
            return url_indices, full_order_ngrams

        def get_distinct_ngrams(url_block: pa.Table) -> pa.Table:
            ngrams = np.unique(extract_ngrams(url_block)[1])
            return pa.table(
                {"block": pa.repeat(url_block["block"][0], len(ngrams)), "gram": ngrams}
            )

        def sum_log_ratios(url_block: pa.Table, ngram_weights: pa.Table) -> pa.Table:
            url_indices, ngrams = extract_ngrams(url_block)
            units = (
                ngram_weights["units"]
                .take(pc.index_in(ngrams, ngram_weights["gram"].combine_chunks()))
                .to_numpy()
            )
            lengths = np.bincount(url_indices)
            # Sum the high and low digits separately to avoid overflow on very long URLs.
            high, low = (
                np.add.reduceat(half, np.cumsum(lengths) - lengths)
                for half in np.divmod(units, 10**7)
            )
            return pa.table(
                {
                    "url_number": url_block["url_number"],
                    "length": lengths,
                    "high": high,
                    "low": low,
                }
            )

        ship_library(pages.sparkSession)
        size_expr = "coalesce(sum(coalesce(octet_length(url), 0) + 1), 0)"
        numbered = Checkpoint(
            pages.withColumn("url_number", F.monotonically_increasing_id()),
            size=size_expr,
        )
        block_expr = f"pmod(xxhash64(url_number), {numbered.figures['size'] // URL_BATCH_BYTES + 1}) AS block"
        blocks = numbered.frame.selectExpr(
            block_expr, "url_number", "coalesce(url, '') AS url"
        ).groupBy("block")
        block_ngrams = checkpoint(
            blocks.applyInArrow(get_distinct_ngrams, "block long, gram long")
        )

        # Fixed-point sums (units of 1e-14 nats) are order-independent, so equal URLs score the same in any partitioning.
        units_expr = "bigint(CAST(ln(rejected / accepted) AS DECIMAL(18, 14)) * 100000000000000BD) AS units"
        weights = checkpoint(
            self.probabilities(block_ngrams.select("gram").distinct()).selectExpr(
                "gram", units_expr
            )
        )
        block_weights = block_ngrams.join(_force_shuffle_join(weights), "gram").select(
            "block", "gram", "units"
        )
        cogrouped = blocks.cogroup(block_weights.groupBy("block"))
        sums = cogrouped.applyInArrow(
            sum_log_ratios, "url_number long, length long, high long, low long"
        )
        nats_expr = "double(high * 0.0000001BD + low * 0.00000000000001BD)"
        ratios = sums.selectExpr("url_number", f"{nats_expr} / length AS log_ratio")
        return checkpoint(
            numbered.frame.join(_force_shuffle_join(ratios), "url_number").drop(
                "url_number"
            )
        )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since millions of n-grams compress into files that look small enough to broadcast."""
    return df.hint("merge")


def _ngram_suffix(order: int) -> Column:
    """Return the suffix of ``gram`` as an n-gram of the given order."""
    return F.expr(f"(gram & {ALPHABET_SIZE ** (order + 1) - 1}L) | {order << 56}L")


def _extract_char_ngrams(
    urls: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the URL index of each character and end marker, and the n-grams ending there from order 0 upwards."""
    data, offsets = unpack(pc.ascii_lower(urls))
    symbols = np.insert(data, offsets[1:], AFTER).astype(np.int64)
    offsets = offsets + np.arange(len(offsets))
    url_indices = offsets_to_row_indices(offsets)
    positions = np.arange(len(symbols)) - offsets[url_indices]

    def iter_ngrams_by_order() -> Iterator[np.ndarray]:
        packed = np.zeros_like(symbols)
        for lag in range(order + 1):
            packed |= np.where(positions >= lag, np.roll(symbols, lag), BEFORE) << (
                8 * lag
            )
            yield packed | lag << 56

    return url_indices, iter_ngrams_by_order()


def _fit_logistic_regression(
    ratios: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit a slope and intercept to the accepted and rejected URL counts at each ratio, using Newton's method.

    One pseudo-observation per class, at ratios -1 and 1, and targets smoothed away from 0 and 1 keep the fit finite
    and increasing when data is scarce or the classes are perfectly separable (following Platt, 1999).
    """
    features = np.stack([np.append(ratios, [-1, 1]), np.ones(len(ratios) + 2)], axis=1)
    accepted = np.append(accepted, [1, 0])
    rejected = np.append(rejected, [0, 1])
    url_counts = accepted + rejected
    targets = accepted / (accepted.sum() + 2) + rejected * (
        1 - 1 / (rejected.sum() + 2)
    )

    def loss(weights: np.ndarray) -> float:
        return (
            url_counts * np.logaddexp(0, features @ weights)
            - targets * (features @ weights)
        ).sum()

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            url_counts * probabilities * (1 - probabilities)
        ) @ features + 1e-12 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - url_counts * probabilities)
        )
        while loss(weights + step) >= loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
    return float(weights[0]), float(weights[1])


def learn_url_model(
    labelled: DataFrame, order: int = 5, min_count: int = 2
) -> UrlModel:
    """Train a model on all rows with a ``url`` and a ``verdict`` of ``allow`` or ``block``; other rows are ignored.

    Contexts have up to ``order`` characters. N-grams are counted over all training URLs. The model keeps every
    n-gram seen at least ``min_count`` times, with no limit on model size.
    Duplicate URLs count once per occurrence and land on the same side of the training/calibration split. If either
    verdict has no examples, there is nothing to compare and every URL gets a probability of 0.5.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        url_indices, ngrams_by_order = _extract_char_ngrams(batch["url"], order)
        is_blocked = np.tile(
            batch["blocked"].to_numpy(zero_copy_only=False)[url_indices], order + 1
        )
        ngrams, inverse, counts = np.unique(
            np.concatenate(list(ngrams_by_order)),
            return_inverse=True,
            return_counts=True,
        )
        return {
            "gram": ngrams,
            "seen": counts,
            "rejected": np.bincount(inverse[is_blocked], minlength=len(ngrams)),
        }

    examples = labelled.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("url").isNotNull()
    )
    examples = examples.selectExpr("url", f"verdict = '{BLOCK}' AS blocked")
    is_held_out = F.expr(f"pmod(xxhash64(url), {CALIBRATION_SAMPLE_MODULUS}) = 0")

    training = examples.filter(~is_held_out)
    counts = map_slices(
        training,
        count_ngrams,
        "gram long, seen long, rejected long",
        "url",
        URL_BATCH_BYTES,
    )
    totals = counts.groupBy("gram").agg(
        *aliased_columns(seen="sum(seen)", rejected="sum(rejected)")
    )
    frequent_ngrams = totals.filter(F.col("seen") >= min_count).selectExpr(
        "gram", "seen - rejected AS accepted", "rejected"
    )
    counts_checkpoint = Checkpoint(
        frequent_ngrams, **{kind: f"count_if({kind} > 0)" for kind in KINDS}
    )
    model = UrlModel(counts_checkpoint.frame, order)
    if not all(counts_checkpoint.figures[kind] for kind in KINDS):
        return model

    with scratch_scope():
        scored = model.with_log_ratio(examples.filter(is_held_out))
        histogram = scored.groupBy(
            F.round("log_ratio", CALIBRATION_DIGITS).alias("ratio")
        )
        bins = histogram.agg(
            *aliased_columns(
                accepted="count_if(NOT blocked)", rejected="count_if(blocked)"
            )
        ).toArrow()
    slope, intercept = _fit_logistic_regression(
        *(column.to_numpy() for column in bins.sort_by("ratio").columns)
    )
    return dataclasses.replace(model, slope=slope, intercept=intercept)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host`` and ``path`` with the matching ``rule`` and its ``verdict``, or nulls.

    The host follows the first ``://`` and is lowercased (ASCII only). A URL that is null or has no ``://`` gets an
    empty host and path. The longest matching rule takes precedence, with ties going to the one listed first.
    """
    url = F.col("url").cast("string")
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, longest_first), F.lit(None).cast("array<string>")
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, returning the :func:`apply_rules` columns plus ``log_ratio`` and ``block_probability``.

    When no rule matches, the ``verdict`` is ``block`` if that probability exceeds ``threshold`` and ``allow``
    otherwise. If no model is given, one is trained on the URLs labelled by the rules. A null URL is scored as an empty
    string. Duplicate rows get the same result, other columns are ignored, and empty input gives an empty result.
    """
    rule_results = apply_rules(pages, rules)
    model = model or learn_url_model(rule_results)
    probability = 1 / (1 + F.exp(-(model.slope * F.col("log_ratio") + model.intercept)))
    scored = model.with_log_ratio(rule_results).withColumn(
        "block_probability", probability
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
