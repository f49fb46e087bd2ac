"""Tests for language identification using hyperdimensional profiles."""

import collections
import math
import random
import re

import pytest

from paysieve.llm import queries
from paysieve.llm.language import (
    identify_language,
    filter_known_languages,
    learn_profiles,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df

SAMPLES = {
    "en": "The weather was fine that morning, and they walked through the woods with their children.",
    "de": "Das Wetter war schön an diesem Morgen, und sie gingen mit ihren Kindern durch den Wald.",
    "ru": "В то утро погода была прекрасной, и они гуляли по лесу со своими детьми.",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*SAMPLES.items(), (None, "unlabelled"), ("fr", None), ("es", "123")]
    return learn_profiles(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


def trigram_weights(text: str) -> dict[str, float]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text} ").lower()
    counts = collections.Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )
    return {
        trigram: math.sqrt(count / counts.total()) for trigram, count in counts.items()
    }


def test_score_approximates_cosine_similarity_of_trigram_weights(spark, profiles):
    texts = {
        "en": "THEY walked there, 12 children!",
        "de": "sie gingen durch diesen Wald",
        "ru": "они гуляли",
    }
    assert profiles.languages == ("de", "en", "ru")
    rows = (
        identify_language(
            make_documents_df(spark, list(enumerate(texts.values()))), profiles
        )
        .sort("doc_id")
        .collect()
    )
    for row, (language, text) in zip(rows, texts.items(), strict=True):
        profile_weights = trigram_weights(SAMPLES[language])
        cosine = sum(
            weight * profile_weights.get(trigram, 0)
            for trigram, weight in trigram_weights(text).items()
        )
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(cosine, abs=profiles.chance_score),
        )


def test_prediction_uses_full_text(spark, profiles):
    docs_df = make_documents_df(
        spark, [(1, "they walked " + "1 " * 400_000 + SAMPLES["ru"])]
    )
    assert identify_language(docs_df, profiles).first().lang_pred == "ru"


def test_edge_case_predictions_are_independent_of_partitioning(
    odd_docs, no_docs, profiles
):
    result = to_multiset(identify_language(odd_docs, profiles))
    assert result == to_multiset(identify_language(odd_docs.coalesce(1), profiles))
    assert result.total() == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, _, score in result
    )
    assert {doc_id for doc_id, language, _ in result if language == "und"} == {
        1,
        2,
        3,
        None,
    }
    assert identify_language(no_docs, profiles).collect() == []


def test_language_ties_are_broken_alphabetically(spark):
    identical_profiles = learn_profiles(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    assert tuple(
        identify_language(
            make_documents_df(spark, [(1, "same")]), identical_profiles
        ).first()
    ) == (1, "a", 1.0)


def test_filter_keeps_only_known_languages(spark, profiles):
    rows = [
        (1, SAMPLES["de"]),
        (2, "κανείς δεν ξέρει αυτή τη γλώσσα"),
        (3, "#$% 12"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    assert to_multiset(filter_known_languages(docs_df, profiles)) == to_multiset(
        docs_df.filter("doc_id = 1")
    )


def test_filter_drops_unknown_language_in_same_script_and_keeps_short_known_texts(
    spark,
):
    # Synthetic texts: words drawn at random from SAMPLES, plus one Swedish sentence.
    rng = random.Random(0)
    known_rows = [
        (language, " ".join(rng.choices(SAMPLES[language].split(), k=num_words)))
        for language in ("en", "de")
        for num_words in [2, 4, 8, 16, 32] * 30
    ]
    known_rows += [
        (None, "the woods"),
        (None, "sie gingen"),
        (None, SAMPLES["en"]),
        ("en", SAMPLES["de"]),
    ]
    swedish = "Under vintern ligger staden tyst, och ingen vet varför tåget från norr alltid kommer för sent."
    docs_df = spark.createDataFrame(
        [*known_rows, (None, swedish)], "lang string, text string"
    ).coalesce(2)
    learned_profiles = learn_profiles(docs_df)
    assert (
        filter_known_languages(
            docs_df, learned_profiles, learned_profiles.chance_score
        ).count()
        == len(known_rows) + 1
    )
    assert to_multiset(
        filter_known_languages(docs_df, learned_profiles)
    ) == to_multiset(known_rows)


def test_filter_drops_language_missing_from_training_labels(spark, small_data):
    docs_df = queries.documents(spark, small_data).selectExpr(
        "text", "lang = 'fr' AS alien", "nullif(lang, 'fr') AS lang"
    )
    filtered_df = filter_known_languages(docs_df, learn_profiles(docs_df))
    before = to_multiset(docs_df.select("alien"))
    after = to_multiset(filtered_df.select("alien"))
    assert (
        after[(False,)] == before[(False,)] and after[(True,)] < 0.1 * before[(True,)]
    )


def test_empty_profiles_predict_undetermined_and_keep_all_texts_with_letters(
    odd_docs, no_docs
):
    empty_profiles = learn_profiles(no_docs)
    assert {
        (row.lang_pred, row.score)
        for row in identify_language(odd_docs, empty_profiles).collect()
    } == {("und", 0)}
    assert (
        filter_known_languages(odd_docs, empty_profiles).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_predictions_are_accurate_on_held_out_documents(spark, small_data):
    held_out_df = queries.language_predictions(spark, small_data).filter("held_out")
    joined_df = held_out_df.join(queries.documents(spark, small_data), "doc_id")
    count, accuracy = joined_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 150 and accuracy > 0.98
