"""Test text quality metrics and the threshold-based filters that use them."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logtally.llm import corpus, queries, text_measures
from logtally.llm.quality import evaluate_quality
from logtally.llm.text_measures import TextMetricsCalculator
from tests.builders import index_by
from tests.compare import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    rows,
    run_sql,
    split_words,
)

EIGHT_WORDS = "a b c d e f g h"
# Ethiopic letters, which are out of vocabulary and require byte fallback.
UNCOVERED_LETTERS = "".join(map(chr, range(0x1320, 0x1340)))


@pytest.fixture(scope="module")
def measure(sentencepiece_path):
    calculator = TextMetricsCalculator(sentencepiece_path)
    return lambda *texts: pa.table(calculator(pa.array(texts))).to_pylist()


def test_repetition_counts_are_per_text_and_include_first_occurrence(measure):
    texts = [
        f"{EIGHT_WORDS} x {EIGHT_WORDS} y",
        EIGHT_WORDS,
        EIGHT_WORDS,
        "z " * 9,
        "z " * 8,
        f"{EIGHT_WORDS} {EIGHT_WORDS.upper()}",
    ]
    assert [row["n_repeat_words"] for row in measure(*texts)] == [16, 0, 0, 9, 0, 0]
    assert measure("a\n\n \n \na\na \na\r\na")[0]["n_dup_lines"] == 2


def test_token_metrics_match_per_word_sentencepiece_encoding(
    measure, sentencepiece_path
):
    model = SentencePieceProcessor(model_file=sentencepiece_path)
    text = f"{random_text(random.Random(1), 70)} {UNCOVERED_LETTERS[:5]}"
    tokens = [token for word in split_words(text) for token in model.encode(word)]
    windows = [
        tokens[min(start, len(tokens) - 64) :][:64]
        for start in range(0, len(tokens), 64)
    ]
    entropies = [
        -sum(n / 64 * math.log2(n / 64) for n in Counter(w).values()) for w in windows
    ]

    (metrics,) = measure(text)
    assert metrics["n_tokens"] == len(tokens)
    assert metrics["n_fallback_tokens"] == sum(model.is_byte(tokens)) > 0
    assert metrics["token_entropy"] == pytest.approx(
        sum(entropies) / len(entropies) / 6
    )


def test_long_text_metrics_are_independent_of_block_size(
    measure, sentencepiece_path, monkeypatch
):
    words = random_words(random.Random(4), 80_000)
    texts = ["", " ".join(words), "a short one"]
    blockwise_metrics = measure(*texts)
    pieces = SentencePieceProcessor(model_file=sentencepiece_path).encode(words)
    assert blockwise_metrics[1]["n_tokens"] == sum(map(len, pieces))
    monkeypatch.setattr(text_measures, "_BLOCK_WINDOWS", 1 << 30)
    assert measure(*texts) == blockwise_metrics


def test_dominant_script_uses_word_count_with_alphabetical_tiebreak(measure):
    metrics = measure("«да» нет yes", "yes да", "12 34 x", "12 !", "")
    assert [row["script"] for row in metrics] == [
        "CYRILLIC",
        "CYRILLIC",
        "LATIN",
        None,
        None,
    ]


def test_applies_quality_thresholds_per_language(
    spark, sentencepiece_path, at_any_size
):
    rng = random.Random(2)

    def make_oov_text(num_words):
        return " ".join(random_words(rng, num_words, UNCOVERED_LETTERS))

    baseline = [(random_text(rng, 300), "en") for _ in range(40)]
    baseline += [(make_oov_text(80), "am") for _ in range(40)]
    # Synthetic texts, each with its acceptable rejection reasons (None if it should pass).
    cases = [
        (
            " | ".join(random_text(rng, 300).split()),
            "en",
            {"chars_per_token", "token_entropy"},
        ),
        (
            "".join(f"{word} " * 4 for word in random_text(rng, 80).split()),
            None,
            {"token_entropy"},
        ),
        (f"{random_text(rng, 600)} {make_oov_text(7)}", "en", {"byte_fallback_share"}),
        (
            " ".join(str(rng.getrandbits(40)) + "x" for _ in range(99)),
            "rare",
            {"chars_per_token"},
        ),
        (random_text(rng, 19), "en", {"too_short"}),
        (f"{random_text(rng, 30)}\n" * 9, "en", {"repetitive"}),
        (random_text(rng, 20), "en", {None}),
        (random_text(rng, 30_000), None, {None}),
    ]
    duplicates = [cases[0][:2]] * 100
    values = [
        (n, text, lang)
        for n, (text, lang, *_) in enumerate([*cases, *baseline, *duplicates])
    ]
    docs = rows(spark, values, "doc_id long, text string, lang string")
    results = index_by(evaluate_quality(docs, sentencepiece_path), "doc_id")
    for n, (*_, reasons) in enumerate(cases):
        assert results[n].reason in reasons, n
    assert sum(row.kept for row in results.values()) == len(baseline) + 2


def test_edge_case_counts_match_reference_sql(spark, sentencepiece_path):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            f"{EIGHT_WORDS}\n" * 3_000,
            random_text(random.Random(3), 50),
        ],
    )
    expected = run_sql(queries.REPETITION_COUNTS_SQL, docs)
    conflicting_df = docs.drop("lang").withColumns(
        {"kept": F.lit("x"), "_script_bands": F.lit(1)}
    )
    actual = evaluate_quality(
        conflicting_df.union(conflicting_df), sentencepiece_path
    ).toArrow()
    assert_same_rows(
        actual.select(expected.column_names), pa.concat_tables([expected] * 2)
    )
    assert (actual["kept"].to_numpy() != actual["base_failed"].to_numpy()).all()
    assert evaluate_quality(documents(spark, []), sentencepiece_path).collect() == []


def test_report_matches_reference_sql_and_labels(spark, data_dir):
    result_df = queries.document_quality_results(spark, data_dir)
    expected = run_sql(queries.REPETITION_COUNTS_SQL, data_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
    labelled_df = result_df.filter("NOT base_failed").join(
        corpus.read_labels(spark, data_dir), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.1
