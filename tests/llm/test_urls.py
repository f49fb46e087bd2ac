"""Tests for URL filtering rules and the allow/block character language models. All URLs are synthetic."""

import collections
import math
import random
import string

import numpy as np
import pytest

from paysieve.llm import urls
from paysieve.llm.queries import URL_RULES
from tests.event_log import EventLogRecorder
from tests.llm.corpora import to_multiset

CASES = {
    "https://WWW.Example.ORG/es/Á?x=/y#z": (
        "www.example.org",
        "/es/Á",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://É.com/fr/\n://x": ("É.com", "/fr/\n://x", "com/fr/", "allow"),
    "http://a.com/DE/": ("a.com", "/DE/", None, None),
    "http://a.org?next=/": ("a.org", "", None, None),
    "http://a.org:80/": ("a.org:80", "/", None, None),
    "example.org/es/": ("", "", None, None),
    "x" * 100_000: ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_urls(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    stems = {
        "allow": ["library", "science", "history", "garden"],
        "block": ["casino", "jackpot", "pills", "xxbet"],
    }
    verdicts = rng.choices(list(stems), [3, 1], k=count)
    return [
        (
            page_id,
            f"https://{'-'.join(rng.sample(stems[verdict], 2))}.test/{rng.randrange(10**5)}",
            verdict,
        )
        for page_id, verdict in enumerate(verdicts)
    ]


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, verdict string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return urls.learn_url_model(make_pages_df(spark, generate_urls(0, 1000)))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rows = [(page_id, url, "clash") for url in CASES for page_id in (1, 1, None)]
    classified = urls.filter_urls(make_pages_df(spark, rows), URL_RULES).collect()
    assert to_multiset(row[:2] for row in classified) == to_multiset(
        row[:2] for row in rows
    )
    for row in classified:
        *expected_fields, verdict = CASES[row.url]
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ("block" if row.block_probability > 0.5 else "allow")
        )


def test_classifies_holdout_urls_with_calibrated_probabilities(spark, model):
    holdout_rows = generate_urls(1, 400)
    classified = urls.filter_urls(
        make_pages_df(spark, holdout_rows), [], model
    ).collect()
    assert to_multiset(
        (row.page_id, row.url, row.verdict) for row in classified
    ) == to_multiset(holdout_rows)
    block_rate = np.mean([row.verdict == "block" for row in classified])
    assert np.mean([row.block_probability for row in classified]) == pytest.approx(
        block_rate, abs=0.02
    )


@pytest.mark.parametrize("context", [b"casin", b"libra", b"zzzzz"])
def test_conditional_probabilities_sum_to_one(spark, model, context):
    first_ngram = model.order << 56 | int.from_bytes(context) << 8
    ngrams = spark.range(first_ngram, first_ngram + urls.ALPHABET_SIZE).toDF("gram")
    probabilities = (
        model.probabilities(ngrams).toArrow().sort_by("gram")["rejected"].to_numpy()
    )
    assert probabilities.sum() == pytest.approx(1) and probabilities.min() > 0
    assert context != b"casin" or probabilities[ord("o")] > 0.99


def test_model_retains_rare_hosts_among_over_a_million_more_frequent_ngrams(spark):
    rng = random.Random(0)
    common_urls = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=500))
        for _ in range(1200)
    ]
    hosts = {"q_~_q": "allow", "casino": "block"}
    rare_rows = [
        (1, f"http://{host}.test/{i}", verdict)
        for host, verdict in hosts.items()
        for i in range(4)
    ]
    large_model = urls.learn_url_model(
        make_pages_df(
            spark, [(0, url, "allow") for url in common_urls] * 20 + rare_rows * 2
        )
    )
    test_pages = make_pages_df(
        spark,
        [
            (page_id, f"http://{host}.test/9", None)
            for page_id, host in enumerate(hosts)
        ],
    )
    allowed, blocked = sorted(urls.filter_urls(test_pages, [], large_model).collect())
    assert allowed.log_ratio < 0 < blocked.log_ratio and blocked.verdict == "block"
    assert large_model.counts.count() > 1_000_000


def log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def extract_ngrams(text: str) -> list[tuple[bytes, int]]:
        padded = (
            bytes([urls.BEFORE] * order) + text.encode().lower() + bytes([urls.AFTER])
        )
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = collections.defaultdict(collections.Counter)
    for context, symbol in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1
    log_probs = []
    for context, symbol in extract_ngrams(url):
        probability = 1 / urls.ALPHABET_SIZE
        for start in range(order, -1, -1):
            if counts := counts_by_context[context[start:]]:
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


def test_join_based_log_ratios_match_reference_witten_bell_models(spark, as_if_large):
    labelled = make_pages_df(spark, generate_urls(2, 60))
    training_rows = labelled.filter(
        f"pmod(xxhash64(url), {urls.CALIBRATION_SAMPLE_MODULUS}) != 0"
    ).collect()
    allowed, blocked = (
        [row.url for row in training_rows if row.verdict == verdict]
        for verdict in ("allow", "block")
    )
    rows = [
        *generate_urls(3, 5),
        (5, "HTTPS://Casino.test/É", None),
        (6, "", None),
        (None, None, None),
    ] * 2
    scored = (
        urls.learn_url_model(labelled, urls.MAX_ORDER, 1)
        .with_log_ratio(make_pages_df(spark, rows))
        .collect()
    )
    assert to_multiset(row[:3] for row in scored) == to_multiset(rows) and set(
        to_multiset(scored).values()
    ) == {2}
    for row in scored:
        allow_score, block_score = (
            log_likelihood(row.url or "", class_urls, urls.MAX_ORDER)
            for class_urls in (allowed, blocked)
        )
        assert row.log_ratio == pytest.approx(block_score - allow_score, abs=1e-10)


def test_scoring_does_not_broadcast_ngram_or_url_tables(spark, model):
    recorder = EventLogRecorder(spark)
    assert (
        model.with_log_ratio(make_pages_df(spark, generate_urls(4, 50))).count() == 50
    )
    assert "BroadcastExchange" not in recorder.operators()


def test_logistic_regression_recovers_known_coefficients():
    log_ratios = np.linspace(-3, 3, 61)
    blocked_counts = 1e6 / (1 + np.exp(-(2 * log_ratios - 1)))
    assert urls._fit_logistic_regression(
        log_ratios, 1e6 - blocked_counts, blocked_counts
    ) == pytest.approx((2, -1), abs=1e-3)


def test_unmatched_urls_are_allowed_when_training_data_lacks_a_class(spark):
    rows = [(page_id, f"http://a.com/de/{page_id}", None) for page_id in range(20)] + [
        (99, "http://a.net/de/1", None)
    ]
    unmatched_row = (
        urls.filter_urls(make_pages_df(spark, rows), URL_RULES)
        .filter("page_id = 99")
        .first()
    )
    assert (unmatched_row.verdict, unmatched_row.block_probability) == ("allow", 0.5)
    assert urls.filter_urls(make_pages_df(spark, []), URL_RULES).collect() == []
