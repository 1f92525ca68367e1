"""Shared classifier training utilities: bounded stratified sampling and score calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.batches import text_column
from logtally.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Both limits are split evenly across strata."""

    documents: int = 6_000
    text_bytes: int = 24 << 20


def bounded_sample(df: DataFrame, strata: list[str], limits: SampleLimits) -> pa.Table:
    """Return a stratified sample of distinct, untruncated texts, selected and sorted by text hash.

    Hashing only the text makes the sample independent of ids and partitioning, and duplicates do
    not raise a text's chance of selection. A stratum within its quota is included in full.

    The result contains ``text``, the strata columns (which must not be null), the minimum of every
    other column of ``df``, and the sample weight ``stands_for``: the approximate number of distinct
    texts that each row represents.
    """
    other_cols = [name for name in df.columns if name not in ("text", *strata)]
    df = df.withColumn("text", text_column()).withColumn("draw", F.xxhash64("text"))
    stratum_sizes = df.groupBy(*strata).agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    stratum_sizes = materialize(stratum_sizes)
    n_strata = max(stratum_sizes.count(), 1)
    if n_strata > limits.documents:
        raise ValueError(
            f"{n_strata} classes do not fit a sample of {limits.documents} documents"
        )
    max_rows = limits.documents // n_strata
    max_bytes = limits.text_bytes // n_strata

    # Prefilter by hash to about twice the quota to avoid sorting a large stratum.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    candidates = df.join(F.broadcast(stratum_sizes), strata).filter(
        (approx_rank <= 2 * max_rows + 20) & (F.octet_length("text") <= max_bytes)
    )
    min_aggs = [F.min(name).alias(name) for name in ("draw", "texts", *other_cols)]
    candidates = candidates.groupBy(*strata, "text").agg(*min_aggs)
    window = Window.partitionBy(*strata).orderBy("draw", "text")
    in_quota = (F.row_number().over(window) <= max_rows) & (
        F.sum(F.octet_length("text")).over(window) <= max_bytes
    )
    weight = F.col("texts") / F.count("*").over(Window.partitionBy(*strata))
    sample = (
        candidates.withColumn("within", in_quota)
        .filter("within")
        .withColumn("stands_for", weight)
    )
    sort_keys = [(name, "ascending") for name in ("draw", *strata)]
    return (
        sample.drop("within", "texts").toArrow().sort_by(sort_keys).drop_columns("draw")
    )


def split_train_calibration(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and calibration indices, holding out every fifth row of each class."""
    holdout_idx = np.concatenate(
        [np.flatnonzero(labels == c)[4::5] for c in np.unique(labels)]
    )
    return np.setdiff1d(np.arange(len(labels)), holdout_idx), holdout_idx


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the maximum-likelihood softmax temperature. Return 1 for empty input."""
    temperatures = np.append(1.0, np.geomspace(0.5, 8, 33))
    row_idx = np.arange(len(labels))
    log_likelihoods = [
        log_softmax(logits / t)[row_idx, labels].sum() for t in temperatures
    ]
    return float(temperatures[np.argmax(log_likelihoods)])
