"""Predefined reports that run each operator with production settings on a data directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import bpe, corpus
from logtally.llm.language import identify_languages, train_language_model
from logtally.llm.lattice import PieceVocabulary
from logtally.llm.lm_scoring import score_documents
from logtally.llm.mixing import (
    cycled_weights,
    plan_mix,
    with_sampled_token_counts,
    document_word_counts,
)
from logtally.llm.near_duplicates import find_near_duplicates
from logtally.llm.neighbours import nearest_neighbours
from logtally.llm.quality import evaluate_quality
from logtally.llm.token_counts import count_tokens
from logtally.llm.toxicity import score_toxicity, train_toxicity_model
from logtally.llm.words import WORD_PATTERN
from logtally.scale.joins import LookupTable
from logtally.scale.parallel import ensure_min_parallelism

CONTEXT_TOKENS = 1_024
NEIGHBOURS = 5
QUERY_ID_MODULUS = 50

# The DuckDB queries cover the SQL-expressible parts of each report and serve as test oracles.
_WORDS = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"
_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_LOWERED_WORDS = f"regexp_extract_all(coalesce({_LOWERED}, ''), '{WORD_PATTERN}')"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY 1),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(_load_documents(spark, data_dir))


WORD_UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append({_LOWERED_WORDS}, ' end')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under the subword lattice model, with a 1/7 holdout."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    path = corpus.vocabulary_path(corpus.SENTENCEPIECE_FILE)
    vocabulary = PieceVocabulary.from_sentencepiece(path)
    scored = score_documents(docs, vocabulary, training=~F.col("held_out"))
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "vocabulary_score"
    )


REPETITION_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '{WORD_PATTERN}')]
               AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM split
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def document_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, tokenizer fertility and quality filter result."""
    docs = _load_documents(spark, data_dir, "lang")
    return evaluate_quality(
        docs, corpus.vocabulary_path(corpus.SENTENCEPIECE_FILE)
    ).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "reason"],
        *["script", "chars_per_token", "byte_fallback_share", "token_entropy"],
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    vocabulary = bpe.BytePairVocabulary(corpus.vocabulary_path(corpus.BYTE_BPE_FILE))
    token_counts = count_tokens(_load_documents(spark, data_dir), vocabulary)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of 50."""
    vectors = corpus.embeddings(spark, data_dir)
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    vocabulary = bpe.BytePairVocabulary(corpus.vocabulary_path(corpus.BYTE_BPE_FILE))
    encoded = bpe.encode(
        _load_documents(spark, data_dir), vocabulary, packed=True
    ).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = _in_fold(0, of=5)
    model = train_language_model(corpus.documents(spark, data_dir).filter(~held_out))
    predictions = identify_languages(_load_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1."""
    word_counts = document_word_counts(_load_documents(spark, data_dir, "source"))
    mix = plan_mix(word_counts, cycled_weights(word_counts))
    docs = LookupTable(mix.sources, ["source"]).join(
        with_sampled_token_counts(word_counts, mix)
    )
    return docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training.

    ``predicted`` uses a global threshold, while ``flagged`` uses the per-language threshold.
    """
    held_out = _in_fold(2, of=4)
    train_labels = (
        corpus.read_labels(spark, data_dir).filter(~held_out).select("doc_id", "toxic")
    )
    texts = corpus.documents(spark, data_dir).select("doc_id", "text", "lang")
    model = train_toxicity_model(
        LookupTable(train_labels, ["doc_id"]).join(texts, "inner")
    )
    predicted = (
        (F.col("score") >= model.default_threshold).cast("int").alias("predicted")
    )
    return score_toxicity(_load_documents(spark, data_dir, "lang"), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_min_parallelism(
        corpus.documents(spark, data_dir).select("doc_id", "text", *columns)
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
