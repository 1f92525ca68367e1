"""Test the convolutional toxicity classifier's gradients and predictions on held-out texts."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import corpus, queries, toxicity
from logtally.llm.convnet import ConvNet, HashedTexts
from logtally.llm.toxicity import (
    ToxicitySettings,
    best_threshold,
    score_toxicity,
    train_toxicity_model,
)
from logtally.llm.training import SampleLimits
from tests.llm.builders import EDGE_CASE_TEXTS, documents, random_text, rows

# Harmless synthetic placeholders for toxic words.
TOXIC_MARKERS = {"aa": ["blorp", "snarf", "quux"], "bb": ["zwirk", "flumm"]}
EXAMPLE_SCHEMA = "text string, lang string, toxic int"
SMALL_SAMPLE = ToxicitySettings(sample=SampleLimits(documents=200))


def make_example(rng, lang, toxic):
    words = random_text(rng, rng.randint(20, 200)).split()
    for _ in range(toxic * (1 + len(words) // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_MARKERS[lang]))
    return " ".join(words), lang, toxic


def make_examples(seed, count):
    rng = random.Random(seed)
    return [
        make_example(rng, rng.choice(list(TOXIC_MARKERS)), int(rng.random() < 0.25))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [("blorp", "aa", None), ("blorp", None, 7), (None, None, 0)]
    edge_cases.append((random_text(random.Random(0), 200_000), "aa", 0))
    return train_toxicity_model(
        rows(spark, make_examples(1, 800) + edge_cases, EXAMPLE_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(rng.normal(size=(50, 3)), (1, 3), 2, rng)
    texts = HashedTexts.of(
        pa.array([random_text(random.Random(0), 150), "", "a b"]), 50
    )
    targets = np.array([1, 0, 0])

    def numerical_gradient(params, index):
        losses = []
        for step in (1e-6, -1e-6):
            params[index] += step
            losses.append(
                np.logaddexp(0, network.logits(texts) * (1 - 2 * targets)).mean()
            )
            params[index] -= step
        return (losses[0] - losses[1]) / 2e-6

    weight_grads, buckets, embedding_grads = network.gradients(texts, targets)
    for name, gradient in weight_grads.items():
        assert gradient.any()
        for index in zip(*gradient.nonzero()):
            assert gradient[index] == pytest.approx(
                numerical_gradient(network.weights[name], index), abs=1e-7
            )
    for bucket, gradient in zip(buckets[1:], embedding_grads[1:]):
        assert gradient[1] == pytest.approx(
            numerical_gradient(network.embeddings, (bucket, 1)), abs=1e-7
        )


def test_classifies_unseen_texts_with_per_language_thresholds(spark, model):
    assert set(model.thresholds) == set(TOXIC_MARKERS)
    scored = score_toxicity(
        rows(spark, make_examples(2, 300), EXAMPLE_SCHEMA), model
    ).toPandas()
    assert (scored.threshold == scored.lang.map(model.thresholds)).all()
    assert (scored.flagged == scored.toxic).mean() >= 0.98


def make_examples_with_language(rng, lang, labels):
    return [(make_example(rng, "aa", toxic)[0], lang, toxic) for toxic in labels]


def test_rare_language_calibration_uses_out_of_sample_texts(spark):
    rng = random.Random(4)
    values = [
        *make_examples(4, 2_000),
        *make_examples_with_language(rng, "rare", [0, 1] * 20),
        *make_examples_with_language(rng, None, [0, 1] * 20),
        *make_examples_with_language(rng, "copied", [0, 1] * 5) * 10,
        *make_examples_with_language(rng, "polite", [0] * 40),
    ]
    model = train_toxicity_model(rows(spark, values, EXAMPLE_SCHEMA), SMALL_SAMPLE)
    assert set(model.thresholds) == {*TOXIC_MARKERS, "rare"}


def test_small_corpus_calibration_includes_training_texts(spark):
    values = make_examples_with_language(random.Random(6), "aa", [0, 0, 1] * 10)
    assert set(
        train_toxicity_model(rows(spark, values, EXAMPLE_SCHEMA)).thresholds
    ) == {"aa"}


def test_thresholds_match_search_over_all_labelled_texts(spark):
    rng = random.Random(5)
    # Add synthetic label noise so that the score distributions of the two classes overlap.
    noisy = [
        (text, lang, toxic ^ (rng.random() < 0.1))
        for text, lang, toxic in make_examples(5, 1_200)
    ]
    labelled_df = rows(spark, noisy + noisy[:300] * 2, EXAMPLE_SCHEMA)
    with patch.object(
        toxicity, "_score_histogram", wraps=toxicity._score_histogram
    ) as histogram_spy:
        model = train_toxicity_model(labelled_df, SMALL_SAMPLE)

    scored = score_toxicity(labelled_df.distinct(), model).withColumn(
        "key", F.xxhash64("text")
    )
    scored = scored.toPandas().merge(
        histogram_spy.call_args.args[2].to_pandas(), how="left"
    )
    train_pdf = scored.dropna()
    assert len(train_pdf) == 160
    assert (
        abs(train_pdf.score - train_pdf.toxic).mean()
        < abs(train_pdf.cross_score - train_pdf.toxic).mean()
    )
    scored["score"] = scored.cross_score.fillna(scored.score)
    assert model.thresholds == {
        lang: best_threshold(
            group.score.to_numpy(), group.toxic.to_numpy(), np.ones(len(group))
        )
        for lang, group in scored.groupby("lang")
    }


def test_training_on_two_texts_without_language_column(spark):
    labelled_df = rows(spark, [(None, 0), ("blorp", 1)], "text string, toxic int")
    assert train_toxicity_model(labelled_df).thresholds == {}


def test_scoring_is_batch_independent_and_does_not_truncate_long_texts(model):
    rng = random.Random(3)
    clean = random_text(rng, 40_000)
    texts = ["an", "BLORP!!", clean, f"{clean} {make_example(rng, 'aa', 1)[0]}"]
    batch_scores = model.score(pa.array(texts))["score"]
    individual_scores = [model.score(pa.array([text]))["score"][0] for text in texts]
    assert batch_scores == pytest.approx(individual_scores, rel=1e-5)
    assert (batch_scores >= 0.3).tolist() == [False, True, False, True]


def test_edge_case_rows_are_scored_with_default_threshold(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, lang=None).withColumn(
        "score", F.lit("x")
    )
    for df in (docs, docs.drop("lang")):
        scored = score_toxicity(df, model).toPandas()
        assert len(scored) == 2 * len(EDGE_CASE_TEXTS)
        assert scored.score.between(0, 0.3).all()
        assert set(scored.threshold) == {0.3}
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "flagged"), [([], False), ([0], False), ([1], True)]
)
def test_training_with_fewer_than_two_classes(spark, labels, flagged):
    labelled_df = rows(
        spark, [("a", label) for label in labels], "text string, toxic int"
    )
    model = train_toxicity_model(labelled_df)
    assert score_toxicity(documents(spark, ["b"]), model).first().flagged == flagged


def test_best_threshold_uses_sample_weights():
    scores = np.array([0.1, 0.3, 0.5, 0.7])
    targets = np.array([0, 1, 0, 1])
    assert best_threshold(scores, targets, np.ones(4)) == 0.21
    assert best_threshold(scores, targets, np.array([9.0, 1, 9, 1])) == 0.61


def test_report_meets_target_precision_and_recall_on_held_out_documents(
    spark, large_data_dir
):
    scored = queries.toxicity_scores(spark, large_data_dir).where("held_out")
    scored = scored.join(corpus.read_labels(spark, large_data_dir), "doc_id").toPandas()
    assert (scored.predicted == (scored.score >= 0.3)).all()
    assert scored.predicted[scored.toxic == 1].mean() >= 0.9
    assert scored.toxic[scored.predicted == 1].mean() >= 0.9
