"""Score document likelihood under a unigram language model over subword pieces.

The model samples pieces independently until it emits an end-of-sequence (EOS) token. A text's
probability is the sum over all its segmentations (Kudo, "Subword Regularization", 2018). No piece
spans two words, so the sum factors by word, and each distinct word in the corpus is scored once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import chunk_slices, with_computed_columns
from logtally.llm.lattice import PieceVocabulary
from logtally.llm.term_sums import count_terms, sum_term_values
from logtally.llm.words import split_lowered_words
from logtally.sources.scratch import materialize, materialize_with_metrics

# A chunk of typical words this size fits in one lattice span, so its edges are computed only once.
_LATTICE_CHUNK_BYTES = 1 << 20


def score_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    training: Column,
    adaptation_steps: int = 1,
    prior_strength: float = 10_000.0,
) -> DataFrame:
    """Replace ``text`` with its log10 probabilities, fitting on rows where ``training`` is true.

    A text's tokens are its ASCII-lowercased words plus one EOS token. The output columns are:

    - ``vocabulary_score``: the marginal probability under the vocabulary's original piece scores.
    - ``score``: the same after ``adaptation_steps`` of expectation maximisation on all training
      texts. The original scores act as a prior with a total pseudo-count of ``prior_strength``.
    - ``base_score``: a baseline unigram model over whole tokens with add-one smoothing.
    - ``n_tokens``, ``n_known`` (those seen in training) and ``train_tokens`` (the training total).

    A null or empty text has only the EOS token. A null ``training`` is treated as false, and with
    no training rows the vocabulary's scores are unchanged. Each input row produces one output row,
    and training rows are not deduplicated. Other columns are kept unless their names collide with
    an output column.
    """
    train_count = F.col("seen")
    words, metrics = materialize_with_metrics(
        count_terms(docs, split_lowered_words, seen=training),
        words=F.sum(train_count),
        distinct=F.count_if(train_count > 0),
    )
    n_eos = docs.filter(training).count()
    train_tokens = (metrics["words"] or 0) + n_eos
    distinct_tokens = metrics["distinct"] + (n_eos > 0)

    original = adapted = vocabulary.log_probabilities
    prior = weights = prior_strength * np.exp(original)
    for _ in range(adaptation_steps):
        weights = prior + _expected_piece_counts(
            words.filter(train_count > 0), vocabulary, adapted
        )
        adapted = np.log(weights / weights.sum())
    eos_prob = (n_eos + 1) / (max(weights.sum(), train_tokens) + n_eos + 1)

    def score_words(terms: pa.Array) -> dict:
        lattice = vocabulary.lattice(terms)
        return {
            name: lattice.log_marginals(log_probabilities + math.log1p(-eos_prob))
            / math.log(10)
            for name, log_probabilities in (
                ("score", adapted),
                ("vocabulary_score", original),
            )
        }

    values = words.select(
        "term",
        "occurrences",
        F.lit(1).cast("long").alias("n_tokens"),
        (train_count > 0).cast("long").alias("n_known"),
        F.log10(train_count + 1).alias("base_score"),
    )
    schema = "score double, vocabulary_score double"
    values = with_computed_columns(
        values, F.col("term"), score_words, schema, _LATTICE_CHUNK_BYTES
    )
    doc_totals = sum_term_values(docs, split_lowered_words, materialize(values))

    n_tokens = F.col("n_tokens") + 1
    denominator = math.log10(train_tokens + distinct_tokens + 1)
    return doc_totals.withColumns(
        {
            "n_tokens": n_tokens,
            "n_known": F.col("n_known") + int(n_eos > 0),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "base_score": F.col("base_score")
            + math.log10(n_eos + 1)
            - n_tokens * denominator,
            "score": F.col("score") + math.log10(eos_prob),
            "vocabulary_score": F.col("vocabulary_score") + math.log10(eos_prob),
        }
    )


def _expected_piece_counts(
    words: DataFrame, vocabulary: PieceVocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return expected piece counts weighted by ``seen``, collecting only one total per piece."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(log_probabilities))
        for batch in batches:
            for chunk in chunk_slices(batch["term"], _LATTICE_CHUNK_BYTES):
                lattice = vocabulary.lattice(batch["term"][chunk])
                sums += lattice.expected_counts(
                    log_probabilities, batch["seen"][chunk].to_numpy()
                )
        piece_ids = np.flatnonzero(sums)
        yield pa.record_batch({"piece": piece_ids, "uses": sums[piece_ids]})

    partial_df = words.select("term", "seen").mapInArrow(
        count_partition, "piece long, uses double"
    )
    counts = np.zeros(len(log_probabilities))
    for piece_id, count in partial_df.groupBy("piece").agg(F.sum("uses")).collect():
        counts[piece_id] = count
    return counts
