"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm import corpus
from logtally.scale import limits
from logtally.sources.scratch import materialize
from tests.builders import index_by, column
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    rows,
)

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha",
    "bb": "ch ei un ge be zu ich au st ko",
}
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "size",
    "count",
    "row",
    "_salt",
    "_right_doc_id",
    "token_ids",
    "a.b c",
)


def run_each_stage(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"))
    return results


def test_each_stage_transforms_rows_and_preserves_columns(spark, tokenizer, setting):
    setting(limits.BROADCAST_BYTES, 0)
    rng = random.Random(1)
    clean = [
        (random_text(rng, 100, SYLLABLES[lang]), lang) for lang in list(SYLLABLES) * 40
    ]
    unknown_language = (random_text(rng, 100, "да не то ли ка ро ми ну бе жи"), None)
    near_duplicate = (f"{clean[0][0]} than", "aa")
    texts = [
        *clean,
        unknown_language,
        near_duplicate,
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    values = [
        (n, *labelled, "a" if n < 10 else None, None)
        for n, labelled in enumerate(texts)
    ]
    docs = rows(spark, [*values, values[1]], DOCUMENT_SCHEMA)
    docs = docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})

    *intermediate_dfs, encoded_df = run_each_stage(spark, docs).values()
    quality_ids, language_ids, deduplicated_ids, mixed_ids = (
        sorted(column(df, "doc_id")) for df in intermediate_dfs
    )
    assert quality_ids == sorted([*range(82), 1])
    assert language_ids == sorted([*range(80), 81, 1])
    assert deduplicated_ids == list(range(80))
    assert Counter(Counter(mixed_ids).values()) == {3: 10, 1: 50}
    for df in intermediate_dfs:
        assert df.columns == docs.columns
        assert df.distinct().exceptAll(docs).isEmpty()
    assert sorted(column(encoded_df, "doc_id")) == mixed_ids
    assert all(
        tokenizer.decode(row.token_ids) == texts[row.doc_id][0]
        for row in encoded_df.collect()
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs = documents(spark, ["word", "слово", "42", None], lang=None)
    assert column(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"), "doc_id"
    ) == [0, 1]


def test_each_stage_handles_empty_input(spark):
    assert all(
        df.isEmpty() for df in run_each_stage(spark, documents(spark, [])).values()
    )


def test_full_pipeline_tokenizes_deduplicated_documents(
    spark, small_data_dir, tokenizer
):
    docs = index_by(corpus.documents(spark, small_data_dir), "doc_id")
    result = corpus_pipeline.run(spark, small_data_dir).collect()
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in result}
    assert len(set(texts.values())) == len(texts) > len(docs) / 3
    assert all(text == docs[doc_id].text for doc_id, text in texts.items())
