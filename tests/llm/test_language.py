"""Tests for language identification on held-out texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import corpus, queries
from logtally.llm.language import identify_languages, train_language_model
from logtally.llm.training import SampleLimits, bounded_sample
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    measure_peak_memory,
    random_text,
    rows,
)

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "th er on an re he",
    "bb": "ch ei un an ge er",
    "cc": "да не то ли ка ро",
}


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with one rare language and a few incorrect or missing labels."""
    rng = random.Random(1)
    labels = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 6
    values = [(random_text(rng, 60, SYLLABLES[lang]), lang) for lang in labels]
    values += [
        (random_text(rng, 60, SYLLABLES["aa"]), lang) for lang in ("bb", "bb", None)
    ]
    values += [(None, "dd"), ("12", "dd")]
    return train_language_model(rows(spark, values, "text string, lang string"))


def test_identifies_and_accepts_unseen_texts_in_every_language(model):
    rng = random.Random(2)
    assert model.languages == list(SYLLABLES)
    for lang, syllables in SYLLABLES.items():
        texts = [random_text(rng, rng.randint(8, 300), syllables) for _ in range(100)]
        predictions = model.predict(pa.array(texts))
        assert set(predictions["lang_pred"]) == {lang}
        assert predictions["accepted"].all()


def test_rejects_unknown_script_and_scores_full_text(model):
    rng = random.Random(3)
    greek = random_text(rng, 99, "κα λο μη πι στ")
    bilingual = f"{random_text(rng, 2_000, SYLLABLES['aa'])} {random_text(rng, 50_000, SYLLABLES['bb'])}"
    predictions = model.predict(pa.array([greek, bilingual]))
    assert (predictions["accepted"].tolist(), predictions["lang_pred"][1]) == (
        [False, True],
        "bb",
    )


@pytest.mark.parametrize("span", [1, 7, 500])
def test_scores_are_independent_of_span_boundaries(model, monkeypatch, span):
    rng = random.Random(5)
    texts = [random_text(rng, 3, syllables) for syllables in SYLLABLES.values()]
    texts = pa.array([*texts, *(text or "" for text in EDGE_CASE_TEXTS)])
    baseline = model.predict(texts)
    monkeypatch.setattr("logtally.llm.language._SPAN_CHARACTERS", span)
    assert model.predict(texts)["score"] == pytest.approx(baseline["score"], abs=1e-5)


@pytest.mark.parametrize("between", ["", " "])
def test_peak_memory_is_bounded_for_large_text(model, between):
    text = pa.array([between.join(random_words(random.Random(6), 400_000))])
    assert measure_peak_memory(lambda: model.predict(text)) < 40 * text.nbytes


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, lang=None).withColumn(
        "score", F.lit("x")
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES
            assert 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)


def test_handles_empty_and_single_document_corpora(spark):
    docs = documents(spark, ["word"])
    untrained_model = train_language_model(documents(spark, []))
    assert identify_languages(docs, untrained_model).first()[-3:] == ("und", 0, False)
    assert identify_languages(docs, train_language_model(docs)).first()[-3:] == (
        "en",
        1,
        True,
    )
    assert identify_languages(documents(spark, []), untrained_model).collect() == []


def test_learns_languages_from_long_texts_without_whitespace(spark):
    rng = random.Random(4)

    def make_unspaced_text(first_code_point, length):
        return "".join(chr(first_code_point + rng.randrange(80)) for _ in range(length))

    scripts = {"han": 0x4E00, "kana": 0x3041}
    values = [
        (make_unspaced_text(start, 300_000), lang) for lang, start in scripts.items()
    ]
    trained_model = train_language_model(
        rows(spark, values, "text string, lang string")
    )
    predictions = trained_model.predict(
        pa.array([make_unspaced_text(start, 12) for start in scripts.values()])
    )
    assert predictions["lang_pred"].tolist() == list(scripts)


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    values = [(f"text {n}", "many") for n in range(900)]
    values += [(f"{n}" * 400, "long") for n in range(9)]
    labelled_df = rows(
        spark, [*values, *[("copy", "one")] * 500], "text string, lang string"
    )
    sample_limits = SampleLimits(documents=60, text_bytes=3_000)
    sample = bounded_sample(labelled_df, ["lang"], sample_limits)
    assert sample.to_pandas().lang.value_counts().to_dict() == {
        "many": 20,
        "long": 2,
        "one": 1,
    }
    assert bounded_sample(labelled_df.repartition(5), ["lang"], sample_limits).equals(
        sample
    )
    with pytest.raises(ValueError, match="do not fit"):
        bounded_sample(labelled_df, ["lang"], SampleLimits(documents=2))


def test_report_is_accurate_on_held_out_documents(spark, data_dir):
    docs = corpus.documents(spark, data_dir)
    predictions = queries.document_languages(spark, data_dir).join(docs, "doc_id")
    held_out = predictions.where("held_out").toPandas()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert held_out.accepted.mean() >= 0.98
