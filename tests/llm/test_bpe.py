"""Tests for BPE encoding, decoding and token counts, with ``tokenizers`` as the reference."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.llm import bpe, corpus, queries
from logtally.llm.merges import MergeTable
from logtally.llm.pretokens import split_into_spans
from logtally.llm.token_counts import count_tokens
from logtally.scale import limits
from tests.builders import index_by, column
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    measure_peak_memory,
    rows,
)

EDGE_CASE_FRAGMENTS = [*"'s \n aé1!", "re", "ll", "  ", "<|endoftext|>", "=="]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_matches_reference_and_round_trips(byte_pairs, tokenizer, texts):
    ids, offsets = byte_pairs.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]
    assert byte_pairs.decode(ids, offsets).to_pylist() == texts


@pytest.mark.parametrize("unit", ["a", "ab", " ", "= ", "漢"])
def test_long_repeated_sequence_merges_left_to_right(byte_pairs, tokenizer, unit):
    text = unit * 100_001
    assert byte_pairs.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        tokenizer, text
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.lists(TEXTS, max_size=4).map("".join), max_size=4), st.integers(2, 9)
)
def test_splitting_into_spans_preserves_encoding(tokenizer, texts, span_bytes):
    spans, offsets = split_into_spans(
        pa.array(texts, pa.string()), ["<|endoftext|>"], span_bytes
    )
    ids = [reference_token_ids(tokenizer, span.decode()) for span in spans.to_pylist()]
    actual = [sum(ids[start:end], []) for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("gap", [" ", "。", "\n\n<|endoftext|>'s"])
def test_large_text_is_encoded_in_chunks(byte_pairs, tokenizer, monkeypatch, gap):
    texts = ["", gap.join(random_words(random.Random(1), 40_000)), "", "it's short"]
    unchunked_peak = measure_peak_memory(lambda: byte_pairs.encode(pa.array(texts)))
    monkeypatch.setattr(bpe, "_SPAN_BYTES", len(texts[1]) // 20)
    monkeypatch.setattr(bpe, "_ENCODE_SLAB_BYTES", len(texts[1]) // 5)
    results = []
    assert (
        measure_peak_memory(lambda: results.extend(byte_pairs.encode(pa.array(texts))))
        < unchunked_peak / 2
    )
    ids, offsets = results
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_special_token_is_not_matched_across_texts(byte_pairs, tokenizer):
    ids, _ = byte_pairs.encode(pa.array(["<|endof", "text|>"]))
    assert ids.tolist() == reference_token_ids(
        tokenizer, "<|endof"
    ) + reference_token_ids(tokenizer, "text|>")


def test_merges_apply_by_rank_within_word_boundaries():
    merge_table = MergeTable(
        np.array([(1, 2, 10), (0, 1, 11), (0, 10, 12), (10, 10, 13)])
    )
    symbols = np.array([0, 1, 2, 0, 1, 2, 1, 2, 1, 2])
    tokens, offsets = merge_table.apply(symbols, np.array([0, 3, 5, 5, 10]))
    assert (tokens.tolist(), offsets.tolist()) == ([12, 11, 2, 13], [0, 1, 2, 2, 4])


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="must rank after"):
        MergeTable(np.array([(0, 10, 12), (1, 2, 10)]))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.BytePairVocabulary(corpus.vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_and_duplicate_rows_round_trip(spark, byte_pairs, tokenizer, packed):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"N_Tokens": F.lit("x"), "_computed": F.lit(7)}
    )
    actual = bpe.decode(
        bpe.encode(docs.union(docs), byte_pairs, packed), byte_pairs
    ).collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS)
    for row in actual:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == reference_token_ids(tokenizer, row.text)
        assert (row.n_tokens, row.decoded, row["_computed"]) == (
            len(ids),
            row.text or "",
            7,
        )


def test_decoding_invalid_and_unknown_ids_matches_reference(
    spark, byte_pairs, tokenizer
):
    id_lists = np.random.default_rng(0).integers(0, 300, (200, 6)).tolist() + [
        [50256, 99_999, 64],
        [],
    ]
    values = [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    token_ids_df = rows(spark, values, "token_ids array<int>")
    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert column(bpe.decode(token_ids_df, byte_pairs), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_invalid_utf8_becomes_replacement_character(spark, byte_pairs):
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert column(bpe.decode(bpe.encode(docs, byte_pairs), byte_pairs), "decoded") == [
        "a\ufffdb"
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 600, 1 << 26])
def test_token_counts_are_independent_of_broadcast_threshold(
    spark, setting, byte_pairs, tokenizer, broadcast_bytes
):
    setting(limits.BROADCAST_BYTES, broadcast_bytes)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "the cat and the dog " * 20_000]
    values = [
        (None if n % 2 else 1, text, n, "mine", -1) for n, text in enumerate(texts)
    ]
    docs = rows(
        spark, values, "doc_id long, text string, _row int, term string, n_tokens int"
    )
    counts = index_by(count_tokens(docs, byte_pairs), "_row")
    assert {n: (row.n_bytes, row.n_tokens, row.term) for n, row in counts.items()} == {
        n: (
            len((text or "").encode()),
            len(reference_token_ids(tokenizer, text)),
            "mine",
        )
        for n, text in enumerate(texts)
    }


def test_empty_input_returns_no_rows(spark, byte_pairs):
    assert count_tokens(documents(spark, []), byte_pairs).collect() == []
    assert (
        bpe.decode(bpe.encode(documents(spark, []), byte_pairs), byte_pairs).collect()
        == []
    )


def test_reports_match_reference(spark, data_dir, tokenizer):
    digests = index_by(queries.encoding_digests(spark, data_dir), "doc_id")
    counts = index_by(queries.document_token_counts(spark, data_dir), "doc_id")
    docs = corpus.documents(spark, data_dir).collect()
    assert len(digests) == len(counts) == len(docs)
    for doc in docs:
        ids = np.array(reference_token_ids(tokenizer, doc.text), "<u4")
        text_bytes = doc.text.encode()
        hashes = (sha256(ids).hexdigest(), sha256(text_bytes).hexdigest())
        assert digests[doc.doc_id][1:] == (len(ids), *hashes)
        assert counts[doc.doc_id][1:] == (len(text_bytes), len(ids), len(ids) > 1024)
