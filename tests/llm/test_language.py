"""Test rank-order n-gram language identification against a brute-force reference and on held-out documents."""

import pytest

from tests.llm.brute_force import build_ngram_profile
from tests.llm.corpora import documents, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, learn_profiles
from tillhouse.operators.frames import create_small_table

TRAINING_TEXTS = {
    "de": "Der Fuchs springt über den Zaun, und die Katze schläft",
    "en": "The fox jumps over the fence while the cat sleeps",
    "ru": "Лиса прыгает через забор, а кошка спит 𐐀𐐁",
}


def test_profiles_count_all_texts_without_truncation(spark):
    examples = [
        *TRAINING_TEXTS.items(),
        ("en", "ab " * 200_000 + "zz " * 250_000),
        ("de", TRAINING_TEXTS["de"]),
    ]
    train_df = create_small_table(
        spark,
        [*examples, (None, "nothing"), ("xx", None), ("yy", "123")],
        "lang string, text string",
    )
    text_by_lang = {
        lang: " ".join(text for label, text in examples if label == lang)
        for lang in TRAINING_TEXTS
    }
    assert learn_profiles(train_df, size=40) == {
        lang: build_ngram_profile(text, 40) for lang, text in text_by_lang.items()
    }
    assert learn_profiles(train_df.limit(0)) == {}


def test_scores_match_normalized_out_of_place_distance(spark):
    size = 30
    texts = ["the cat", "über die Katze", "КОШКА", "𐐀", "q", "the fence " * 60_000]
    profiles = {
        lang: build_ngram_profile(text, size) for lang, text in TRAINING_TEXTS.items()
    }
    result = identify_languages(documents(spark, enumerate(texts)), profiles, size)
    for text, (_, lang, score) in zip(
        texts,
        collect_sorted_tuples(result, ["doc_id", "lang_pred", "score"]),
        strict=True,
    ):
        doc_profile = build_ngram_profile(text, size)
        distance, nearest_lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else size
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang_code,
            )
            for lang_code, lang_profile in profiles.items()
        )
        assert (lang, score) == (
            nearest_lang,
            pytest.approx(1 - distance / (size * len(doc_profile))),
        )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, [(1, None), (1, None), (2, ""), (3, "12 ² ?!"), (None, "a")]
    )
    result = identify_languages(docs, {"second": ["a"], "first": ["a"]})
    assert result.columns == docs.columns
    assert [
        lang for _, lang in collect_sorted_tuples(result, ["doc_id", "lang_pred"])
    ] == ["und"] * 4 + ["first"]
    assert set(
        collect_sorted_tuples(identify_languages(docs, {}), ["lang_pred", "score"])
    ) == {("und", 0.0)}
    assert identify_languages(docs.limit(0), {}).collect() == []


def test_held_out_accuracy(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    result_pdf = (
        queries.document_languages(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert len(result_pdf) == labels_df.count() and result_pdf.score.between(0, 1).all()
    assert 0.2 < result_pdf.held_out.mean() < 0.3
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.98
