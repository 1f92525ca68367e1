"""Count tokens per document without encoding the full documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import text_column, with_computed_columns
from logtally.llm.bpe import BytePairVocabulary
from logtally.llm.term_sums import count_terms, sum_term_values
from logtally.sources.scratch import materialize


def count_tokens(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Replace ``text`` with its UTF-8 size ``n_bytes`` and its encoded length ``n_tokens``.

    Each distinct pre-token in the corpus is encoded once. Its token count is joined to the
    per-document pre-token frequencies and summed, so a document's token ids are never materialized.

    A special token in the text counts as one token, and none are added. Null or empty text has 0
    bytes and 0 tokens. The result has one row per input row, regardless of ids or duplicates. Other
    columns are preserved unless their names collide with an output column.
    """

    def count_pieces(pretokens: pa.Array) -> dict:
        return {"n_tokens": vocabulary.encode_pretokens(pretokens).value_lengths()}

    pretokens = count_terms(docs, vocabulary.split)
    piece_counts = materialize(
        with_computed_columns(pretokens, F.col("term"), count_pieces, "n_tokens long")
    )
    with_byte_counts = docs.withColumn(
        "n_bytes", F.octet_length(text_column()).cast("long")
    )
    return sum_term_values(with_byte_counts, vocabulary.split, piece_counts)
