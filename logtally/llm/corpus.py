"""Read corpus tables from a data directory and locate public tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.datasets import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels by ``doc_id``, for a subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file is read on the machine that submits the job and shipped with the tasks.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
