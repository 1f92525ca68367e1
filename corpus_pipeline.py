"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of name. Every stage returns an empty DataFrame
for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import bpe, corpus
from logtally.llm.language import (
    UNDETERMINED,
    has_letter,
    identify_languages,
    train_language_model,
)
from logtally.llm.mixing import (
    cycled_weights,
    mixed_documents,
    plan_mix,
    document_word_counts,
)
from logtally.llm.near_duplicates import drop_near_duplicates
from logtally.llm.quality import evaluate_quality
from logtally.scale.parallel import ensure_min_parallelism
from logtally.session import build_session
from logtally.sources.scratch import create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    The rules depend only on text and language, so duplicate rows are all kept or all dropped.
    """
    vocab_path = corpus.vocabulary_path(corpus.SENTENCEPIECE_FILE)
    return (
        evaluate_quality(_with_original_row(docs), vocab_path)
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts in other languages.

    Classification uses only the text, even if ``lang`` is null. Texts without letters are always
    dropped. If no row is labelled, there is no training data, so all other rows are kept.
    """
    model = train_language_model(docs)
    if model.languages == [UNDETERMINED]:
        return docs.filter(has_letter())
    return (
        identify_languages(_with_original_row(docs), model)
        .filter("accepted")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, to source weights cycling through 5, 2, 1.

    Rows are returned in mix order. A null source sorts last, and texts without words are dropped.
    """
    word_counts = document_word_counts(docs)
    return mixed_documents(docs, plan_mix(word_counts, cycled_weights(word_counts)))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text has no tokens."""
    vocabulary = bpe.BytePairVocabulary(corpus.vocabulary_path(corpus.BYTE_BPE_FILE))
    return bpe.encode(docs, vocabulary).drop("text")


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the filter input columns, plus the original record as a ``row`` struct."""
    return ensure_min_parallelism(docs).select(
        "text", "lang", F.struct("*").alias("row")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
