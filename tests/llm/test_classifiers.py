"""Tests for the toxicity and quality classifiers and their training samples. All toxic text is synthetic."""

from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import documents, random_text, collect_sorted_tuples
from tillhouse.llm import quality, queries, toxicity
from tillhouse.llm.labelled import LabelledSample, SampleLimits, draw_sample
from tillhouse.llm.subwords import NUM_BUCKETS, SubwordBags
from tillhouse.operators.frames import create_small_table


def make_sample(negatives: list[str], positives: list[str]) -> LabelledSample:
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    return LabelledSample(
        [text.encode() for text in negatives + positives],
        labels,
        (len(negatives), len(positives)),
    )


def make_spammy_text(text: str) -> str:
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def toxicity_model():
    insults = ("nincompoop", "blockhead")
    toxic_texts = [
        f"{random_text(30, seed)} {insults[seed % 2]} {random_text(10, -seed)}"
        for seed in range(1, 61)
    ]
    return toxicity.fit_toxicity(
        make_sample([random_text(40, seed) for seed in range(100, 220)], toxic_texts)
    )


@pytest.fixture(scope="module")
def quality_model():
    spam_texts = [make_spammy_text(random_text(30, seed)) for seed in range(30)]
    return quality.fit_quality(
        make_sample(spam_texts, [random_text(30, -seed) for seed in range(60)])
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "floor"),
    [
        (queries.toxicity_scores, "toxic", 0.3, 0.75),
        (queries.quality_scores, "quality", 0.7, 0.9),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, larger_sample_dir, query, label, threshold, floor
):
    scores = query(spark, larger_sample_dir).toPandas()
    assert (
        scores.doc_id.is_unique
        and len(scores) == 1_000
        and scores.score.between(0, 1).all()
    )
    assert (scores.predicted == (scores.score >= threshold)).all()
    assert scores.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    eval_pdf = scores[scores.held_out].merge(
        spark.read.parquet(f"{larger_sample_dir}/labels.parquet").toPandas()
    )
    assert (eval_pdf.predicted == eval_pdf[label]).groupby(
        eval_pdf[label]
    ).mean().min() >= floor


def test_training_sample_excludes_held_out_documents(spark, tmp_path):
    documents(spark, [(doc_id, str(doc_id)) for doc_id in range(60)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(60).selectExpr("id AS doc_id", "id % 2 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    sampled_texts = queries.training_sample(spark, str(tmp_path), "toxic").texts
    assert set(sampled_texts) == {
        text
        for text in (str(doc_id).encode() for doc_id in range(60))
        if crc32(text) % 4 != 2
    }


def test_sample_respects_limits_and_skips_invalid_labels(spark):
    texts = [(n, "x" * 10) for n in range(20)] + [
        (20, "y" * 500),
        (21, None),
        (22, "a"),
        (22, "b"),
        (None, "c"),
    ]
    labels = [(n, 0) for n in range(19)] + [
        (19, None),
        (19, 7),
        (20, 1),
        (21, 1),
        (22, 0),
        (22, 1),
        (99, 1),
        (None, 1),
    ]
    labels_df = create_small_table(spark, labels, "doc_id long, toxic int")
    sample = draw_sample(
        documents(spark, texts),
        labels_df,
        "toxic",
        SampleLimits(rows=8, text_bytes=200),
    )
    assert sorted(zip(sample.labels, sample.texts)) == [(0, b"x" * 10)] * 4 + [
        (1, b""),
        (1, b"b"),
    ]
    assert sample.population == (19, 3)
    assert draw_sample(documents(spark, []), labels_df, "toxic").population == (0, 0)


def test_subword_features_detect_unseen_misspellings(toxicity_model):
    words = ("NINCOMPOOOP", "nincompo0p", "blockheads", "blokhead", "teapot")
    scores = toxicity_model.scores(
        [f"{word} {random_text(15, 0)} {word}".encode() for word in words]
    )
    assert (scores >= toxicity.DEFAULT_THRESHOLD).tolist() == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_toxicity_score_is_softmax_of_mean_embedding(toxicity_model):
    text = f"{random_text(20, 7)} blockhead".encode()
    bags = SubwordBags([text])
    assert bags.sizes()[0] == sum(
        1 + sum(max(len(w) + 3 - n, 0) for n in range(3, 7))
        for w in text.decode().split()
    )
    embeddings = dict(zip(toxicity_model.buckets, toxicity_model.embeddings))
    _, buckets, counts = bags.entries(np.ones(NUM_BUCKETS, bool))
    mean_embedding = sum(
        count * embeddings.get(bucket, 0) for bucket, count in zip(buckets, counts)
    ) / (counts.sum() + 500)
    exp_logits = np.exp(mean_embedding @ toxicity_model.head + toxicity_model.bias)
    assert toxicity_model.scores([text])[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_log_count_ratios():
    rows = [np.array(buckets) for buckets in ([0, 1], [0, 2], [0], [3])]
    ratios = quality.log_count_ratios(rows, np.array([1, 1, 0, 0]), smoothing=1.0)
    np.testing.assert_allclose(
        ratios[:5], np.log([1, 1.75, 1.75, 1 / 2.5, 1]), atol=1e-6
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(3)
    feature_mask = rng.random((60, 6)) < 0.5
    scales = rng.normal(size=6)
    signs = np.where(feature_mask[:, 0] ^ (rng.random(60) < 0.2), 1, -1)
    vectors = (
        feature_mask
        * scales
        / np.maximum(np.linalg.norm(feature_mask * scales, axis=1, keepdims=True), 1e-9)
    )
    settings = quality.QualitySettings(cost=0.7, tolerance=1e-7, max_passes=3_000)
    weights, bias = quality.dual_coordinate_descent(
        [np.flatnonzero(row) for row in feature_mask], scales, signs, settings
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.7
            * np.maximum(1 - signs * (vectors @ params[:-1] + params[-1]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution + noise) > objective(solution) - 1e-5
        for noise in rng.normal(0, 0.02, (2_000, 7))
    )


def test_ngram_features_are_independent_of_batch():
    texts = [b"go go", b"go on", b"", b"On, on!"]
    for text, buckets in zip(texts, quality.hash_ngrams(texts), strict=True):
        assert buckets.tolist() == quality.hash_ngrams([text])[0].tolist()


def test_handles_edge_case_rows(spark, toxicity_model, quality_model):
    long_text = random_text(40_000, 1)
    texts = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, make_spammy_text(f"{random_text(9, 2)} blockhead ") * 9_000),
    ]
    docs = documents(spark, texts)
    for scored_df, expected_predictions in (
        (toxicity.score_toxicity(docs, toxicity_model), [0, 0, 1]),
        (quality.score_quality(docs, quality_model), [1, 1, 0]),
    ):
        null_row, empty_row, *other_rows = collect_sorted_tuples(
            scored_df, ["doc_id", "predicted", "score"]
        )
        assert scored_df.columns == docs.columns
        assert 0 < null_row[2] == empty_row[2] < 1
        assert [row[1] for row in other_rows] == expected_predictions
    assert toxicity.score_toxicity(documents(spark, []), toxicity_model).collect() == []
    assert quality.score_quality(documents(spark, []), quality_model).collect() == []


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality.fit_quality])
@pytest.mark.parametrize(
    ("negatives", "positives", "prior"),
    [
        ([], [], 0.5),
        (["a", "b"], [], 0.25),
        ([], ["a", "b"], 0.75),
        ([""] * 6, [""] * 6, 0.5),
        (["tie"], ["tie"], 0.5),
    ],
)
def test_uninformative_training_data_falls_back_to_prior(
    fit, negatives, positives, prior
):
    assert fit(make_sample(negatives, positives)).scores(
        [b"", b"tie"]
    ) == pytest.approx([prior] * 2, abs=0.1)
