"""Tests that lattice sums match brute-force enumeration and counts match the reference SQL."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import queries
from logtally.llm.lattice import PieceVocabulary
from logtally.llm.lm_scoring import score_documents
from tests.builders import index_by
from tests.compare import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    measure_peak_memory,
    random_text,
    run_sql,
)

TOY_VOCABULARY = PieceVocabulary(
    {b" a": -1.0, b"ab": -1.5, b"b": -2.0, b"a": -2.5, b" aba": -3.0, b"z": -9.0}
)


@pytest.fixture(scope="module")
def vocabulary(sentencepiece_path):
    return PieceVocabulary.from_sentencepiece(sentencepiece_path)


def segmentations(vocabulary, word):
    """Return every segmentation of ``word`` as a ``(pieces, probability)`` pair."""
    piece_probs = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probabilities)))

    def segment(suffix):
        if not suffix:
            yield []
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_probs:
                yield from ([suffix[:end], *tail] for tail in segment(suffix[end:]))

    return [
        (pieces, math.prod(map(piece_probs.get, pieces)))
        for pieces in segment(f" {word}".encode())
    ]


@pytest.mark.parametrize("span_bytes", [1, 3, 11, 1_000])
@pytest.mark.parametrize("long_stretch", [1, 4, 100])
def test_marginals_and_expected_counts_match_brute_force(
    vocabulary, monkeypatch, long_stretch, span_bytes
):
    monkeypatch.setattr("logtally.llm.lattice._SPAN_BYTES", span_bytes)
    monkeypatch.setattr("logtally.llm.lattice._LONG_STRETCH", long_stretch)
    words = ["a", "nation", "straße", "漢字", "😀!", "\x00▁", "=" * 13, "hahahahaha"]
    word_counts = np.arange(1, len(words) + 1)
    expected_marginals = []
    expected_counts = Counter()
    for word, weight in zip(words, word_counts):
        word_segmentations = segmentations(vocabulary, word)
        expected_marginals.append(
            sum(probability for _, probability in word_segmentations)
        )
        for pieces, probability in word_segmentations:
            for piece in pieces:
                expected_counts[piece] += weight * probability / expected_marginals[-1]

    lattice = vocabulary.lattice(pa.array(words))
    log_probs = vocabulary.log_probabilities
    assert lattice.log_marginals(log_probs) == pytest.approx(np.log(expected_marginals))
    piece_counts = zip(
        vocabulary.pieces, lattice.expected_counts(log_probs, word_counts)
    )
    assert {piece: count for piece, count in piece_counts if count} == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize("length", [5_000, 300_007])
def test_long_word_does_not_underflow(length):
    vocabulary = PieceVocabulary({b"a": -1.0, b"aa": -2.0})
    log_probs = dict(zip(vocabulary.pieces, vocabulary.log_probabilities))
    logp_space = log_probs[b" "]
    logp_a = log_probs[b"a"]
    logp_aa = log_probs[b"aa"]
    previous, current = -math.inf, logp_space
    for _ in range(length):
        previous, current = current, np.logaddexp(current + logp_a, previous + logp_aa)
    actual = vocabulary.lattice(pa.array(["a" * length])).log_marginals(
        vocabulary.log_probabilities
    )
    assert actual == pytest.approx([current], rel=1e-10)


def test_peak_memory_is_bounded_for_long_word(vocabulary):
    word = pa.array(["".join(random_words(random.Random(1), 400_000))])
    log_probs = vocabulary.log_probabilities
    assert (
        measure_peak_memory(lambda: vocabulary.lattice(word).log_marginals(log_probs))
        < 40 * word.nbytes
    )


def test_lattice_handles_empty_input():
    lattice = TOY_VOCABULARY.lattice(pa.array([], pa.string()))
    assert lattice.log_marginals(TOY_VOCABULARY.log_probabilities).tolist() == []
    assert not lattice.expected_counts(
        TOY_VOCABULARY.log_probabilities, np.zeros(0)
    ).any()


def test_document_score_includes_words_and_one_eos_token(spark):
    docs = documents(spark, ["ABa ab", None])
    scored = score_documents(docs, TOY_VOCABULARY, F.lit(True), adaptation_steps=0)
    scored = index_by(scored, "doc_id")
    eos_prob = 10 ** scored[1].score
    expected = eos_prob * math.prod(
        sum(
            probability * (1 - eos_prob) ** len(pieces)
            for pieces, probability in segmentations(TOY_VOCABULARY, word)
        )
        for word in ("aba", "ab")
    )
    assert (
        scored[0].score
        == scored[0].vocabulary_score
        == pytest.approx(math.log10(expected))
    )
    # Four training tokens, three distinct: each word has probability 2 / 8 and EOS has 3 / 8.
    assert scored[0].base_score == pytest.approx(math.log10(2 / 8 * 2 / 8 * 3 / 8))


def test_edge_case_counts_match_sql(spark, vocabulary, at_any_size):
    docs = documents(spark, EDGE_CASE_TEXTS * 2 + ["Word word WORD " * 10_000])
    expected = run_sql(queries.WORD_UNIGRAM_SCORES_SQL, docs)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    conflicting_cols_df = docs.withColumns(
        {"held_out": is_held_out, "score": F.lit("x"), "seen": F.lit("mine")}
    )
    scored = score_documents(conflicting_cols_df, vocabulary, ~is_held_out).toArrow()
    assert_same_rows(scored.select(expected.column_names), expected)
    assert set(scored["seen"].to_pylist()) == {"mine"}
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_training_improves_unseen_text_score_and_ignores_held_out_rows(
    spark, vocabulary
):
    rng = random.Random(1)
    texts = [random_text(rng, 200) for _ in range(41)]
    is_training = F.col("doc_id") < 40
    scores = [
        index_by(
            score_documents(
                documents(spark, [*texts, extra_text]), vocabulary, is_training
            ),
            "doc_id",
        )
        for extra_text in ("", " ".join(random_words(rng, 200)))
    ]
    assert scores[0][40].score == pytest.approx(scores[1][40].score)
    assert scores[1][40].score > scores[1][40].vocabulary_score > scores[1][41].score


def test_falls_back_to_vocabulary_score_without_training_rows(spark):
    docs = documents(spark, ["ab ab"])
    for row in score_documents(
        docs.union(docs), TOY_VOCABULARY, F.lit(None).cast("boolean")
    ).collect():
        assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
            3,
            0,
            0,
            0,
        )
        assert row.score == pytest.approx(row.vocabulary_score)
    assert (
        score_documents(documents(spark, []), TOY_VOCABULARY, F.lit(True)).collect()
        == []
    )


def test_report_counts_match_sql(spark, data_dir):
    expected = run_sql(queries.WORD_UNIGRAM_SCORES_SQL, data_dir)
    scored = queries.document_likelihoods(spark, data_dir)
    assert_same_rows(scored.select(expected.column_names), expected)
