"""Toxicity scoring with a convolutional classifier and per-language calibrated thresholds.

The network (see :mod:`logtally.llm.convnet`) is trained on a bounded sample of labelled texts, then
applied to each full text without a shuffle. Thresholds are calibrated on all labelled texts.
"""

from dataclasses import dataclass, replace
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import ragged
from logtally.llm.batches import (
    language_column,
    chunk_slices,
    text_column,
    with_computed_columns,
)
from logtally.llm.convnet import Adagrad, ConvNet, HashedTexts, sigmoid
from logtally.llm.training import SampleLimits, bounded_sample, split_train_calibration

_SLAB_BYTES = 1 << 20
_BATCH_TEXTS = 32
_WORDS_PER_PLACE = 4_096
_CANDIDATES = np.arange(5, 96) / 100

# Cross-validation folds over the 80% training split, so each fold is 20% of the sample.
_FOLDS = 4

# G-test critical value at p = 0.001 for independence between a word and the label.
_CHANCE_G = 10.83


@dataclass(frozen=True)
class ToxicitySettings:
    sample: SampleLimits = SampleLimits(documents=6_000, text_bytes=24 << 20)
    buckets: int = 1 << 20
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    # Training stops at the step or epoch limit, whichever comes first.
    steps: int = 300
    epochs: int = 60
    learning_rate: float = 0.2
    # Used when a language is unknown or has too few distinct texts in either class.
    default_threshold: float = 0.3
    min_calibration_texts: int = 10
    seed: int = 0


DEFAULT_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    network: ConvNet
    thresholds: dict[str, float]
    default_threshold: float

    def score(self, texts: pa.Array) -> dict:
        hashed = HashedTexts.of(texts, len(self.network.embeddings))
        return {"score": sigmoid(self.network.logits(hashed))}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic), ``threshold`` and ``flagged``.

    The score depends only on the text; null text is treated as empty. ``lang`` only selects the
    threshold, falling back to the default if it is null, missing or not calibrated. Scores at or
    above the threshold are flagged. Rows are scored independently, including duplicates, and
    existing columns with these names are overwritten.
    """
    threshold = F.lit(model.default_threshold)
    if model.thresholds:
        threshold_map = F.create_map(
            *(F.lit(x) for pair in model.thresholds.items() for x in pair)
        )
        threshold = F.coalesce(
            F.try_element_at(threshold_map, language_column(docs)), threshold
        )
    scored = with_computed_columns(
        docs, text_column(), model.score, "score double", _SLAB_BYTES
    )
    return scored.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )


def train_toxicity_model(
    labelled: DataFrame, settings: ToxicitySettings = DEFAULT_SETTINGS
) -> ToxicityModel:
    """Train a model to predict ``toxic`` (0 or 1) from ``text``, with thresholds per ``lang``.

    ``lang`` is optional. Rows with a null or any other label are ignored. The network is trained on
    80% of a sample bounded by ``settings.sample`` and class-balanced where possible; scores are
    corrected for the class priors among all distinct texts. Each language's threshold maximizes F1
    over all its distinct labelled texts, using out-of-sample scores. With no toxic examples every
    text scores near 0, and with only toxic examples near 1.
    """
    lang = language_column(labelled).alias("lang")
    key = F.xxhash64(text_column()).alias("key")
    labelled = labelled.select("text", F.col("toxic").try_cast("int"), lang, key)
    labelled = labelled.where(F.col("toxic").isin(0, 1))
    sample = bounded_sample(labelled, ["toxic"], settings.sample)
    targets = sample["toxic"].to_numpy()
    if len(set(targets)) < 2:
        network = _init_network(settings, np.random.default_rng(settings.seed))
        network.weights["bias"][:] = 10 if targets.any() else -10
        return ToxicityModel(network, {}, settings.default_threshold)

    raw_texts = sample["text"].combine_chunks()
    texts = HashedTexts.joined(
        [
            HashedTexts.of(raw_texts[chunk], settings.buckets)
            for chunk in chunk_slices(raw_texts)
        ]
    )
    train_indices, _ = split_train_calibration(targets)
    model = ToxicityModel(
        _train_network(sample, texts, train_indices, settings),
        {},
        settings.default_threshold,
    )
    histogram = _score_histogram(
        labelled,
        model,
        _cross_validation_scores(sample, texts, train_indices, settings),
    )
    return replace(
        model,
        thresholds=_fit_language_thresholds(histogram, settings.min_calibration_texts),
    )


def best_threshold(
    scores: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> float:
    """Return the threshold that maximizes weighted F1, choosing the middle one on ties."""
    flagged = scores >= _CANDIDATES[:, None]
    f1 = 2 * (flagged @ (weights * targets)) / (flagged @ weights + weights @ targets)
    best_candidates = _CANDIDATES[np.isclose(f1, f1.max())]
    return float(best_candidates[len(best_candidates) // 2])


def _cross_validation_scores(
    sample: pa.Table,
    texts: HashedTexts,
    train_indices: np.ndarray,
    settings: ToxicitySettings,
) -> pa.Table:
    """Compute each training text's out-of-fold score as ``cross_score``.

    The final model's scores on its own training texts are optimistically biased, and a small corpus
    has few other texts to calibrate on.
    """
    train_indices = train_indices[
        np.argsort(sample["toxic"].to_numpy()[train_indices], kind="stable")
    ]
    scores = np.zeros(len(sample))
    for fold in range(min(_FOLDS, len(train_indices))):
        held_out = train_indices[fold::_FOLDS]
        network = _train_network(
            sample, texts, np.setdiff1d(np.arange(len(sample)), held_out), settings
        )
        for batch in _split_into_batches(texts, held_out):
            scores[batch] = sigmoid(network.logits(texts.take(batch)))
    return (
        sample.select(["key", "toxic"])
        .append_column("cross_score", [scores])
        .take(train_indices)
    )


def _score_histogram(
    labelled: DataFrame, model: ToxicityModel, crossed: pa.Table
) -> DataFrame:
    """Count distinct ``texts`` by language, label and score bin (``level``).

    ``level`` is the highest candidate threshold at or below the score, so binning does not change
    the result at any candidate threshold. Out-of-fold scores in ``crossed`` take precedence.
    """
    out_of_fold_scores = F.broadcast(labelled.sparkSession.createDataFrame(crossed))
    scored = score_toxicity(labelled.where(F.col("lang").isNotNull()), model)
    score = F.coalesce("cross_score", "score")
    thresholds_met = F.filter(
        F.lit([0.0, *_CANDIDATES.tolist()]), lambda threshold: threshold <= score
    )
    return (
        scored.join(out_of_fold_scores, ["key", "toxic"], "left")
        .groupBy("lang", "toxic", F.array_max(thresholds_met).alias("level"))
        .agg(F.count_distinct("key").alias("texts"))
    )


def _fit_language_thresholds(histogram: DataFrame, min_texts: int) -> dict[str, float]:
    """Return the best threshold for each language with at least ``min_texts`` texts per class."""
    class_count = F.sum("texts").over(Window.partitionBy("lang", "toxic"))
    eligible_bins = histogram.withColumn("enough", class_count >= min_texts).where(
        "enough"
    )
    return {
        language: best_threshold(*group[["level", "toxic", "texts"]].to_numpy().T)
        for language, group in eligible_bins.toArrow().to_pandas().groupby("lang")
        if group["toxic"].nunique() == 2
    }


def _init_network(settings: ToxicitySettings, rng: np.random.Generator) -> ConvNet:
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    return ConvNet(embeddings, settings.widths, settings.filters_per_width, rng)


def _train_network(
    sample: pa.Table,
    texts: HashedTexts,
    train_indices: np.ndarray,
    settings: ToxicitySettings,
) -> ConvNet:
    """Train a network on the sample's ``train_indices`` and correct its bias for class priors."""
    targets = sample["toxic"].to_numpy()
    sample_weights = sample["stands_for"].to_numpy()
    rng = np.random.default_rng(settings.seed)
    network = _init_network(settings, rng)
    _fit(network, texts.take(train_indices), targets[train_indices], settings, rng)
    network.weights["bias"] += np.log(
        sample_weights[targets == 1][0] / sample_weights[targets == 0][0]
    )
    return network


def _fit(
    network: ConvNet,
    texts: HashedTexts,
    targets: np.ndarray,
    settings: ToxicitySettings,
    rng: np.random.Generator,
) -> None:
    # Max pooling only backpropagates to the argmax words, and in a long text a predictive word is
    # rarely the argmax by chance. Initialize one embedding dimension with each word's toxicity
    # weight, and initialize every filter to respond to that dimension.
    network.embeddings[:, 0] = _bucket_toxicity_weights(
        texts, targets, settings.buckets
    )
    network.weights["filters"][0, 0] = 1
    network.weights["filter_bias"][:] = -rng.uniform(
        0, 1, len(network.weights["filter_bias"])
    )

    learning_rate = settings.learning_rate
    optimizers = {
        name: Adagrad(param, learning_rate) for name, param in network.weights.items()
    }
    # Damping keeps words seen in a single text from being learned as fast as words seen in many.
    embedding_optimizer = Adagrad(network.embeddings, learning_rate / 4, damping=0.01)
    epochs = (
        _split_into_batches(texts, rng.permutation(len(targets)))
        for _ in range(settings.epochs)
    )
    for batch in islice(chain.from_iterable(epochs), settings.steps):
        weight_grads, buckets, embedding_grads = network.gradients(
            texts.take(batch), targets[batch]
        )
        for name, gradient in weight_grads.items():
            optimizers[name].step(gradient)
        embedding_optimizer.step(embedding_grads, buckets)


def _split_into_batches(texts: HashedTexts, indices: np.ndarray) -> list[np.ndarray]:
    """Split ``indices`` into roughly equal batches, counting a long text as several examples."""
    cumulative_sizes = np.cumsum(1 + np.diff(texts.bounds)[indices] // _WORDS_PER_PLACE)
    batch_ids = (
        cumulative_sizes
        * round(cumulative_sizes[-1] / _BATCH_TEXTS)
        // (cumulative_sizes[-1] + 1)
    )
    return np.split(indices, ragged.run_offsets(batch_ids)[1:-1])


def _bucket_toxicity_weights(
    texts: HashedTexts, targets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Score each hash bucket's association with toxic texts from 0 to 1 (0 if not significant).

    Words are deduplicated within each text, so a stem counts once per distinct word form.
    """
    counts = np.zeros((2, n_buckets), np.int32)
    toxic_doc_freq = np.zeros(n_buckets, np.int32)
    for target, start, end in zip(targets, texts.bounds, texts.bounds[1:]):
        words = texts.buckets[start:end]
        word_buckets = words[np.unique(words[:, 0], return_index=True)[1]].ravel()
        np.add.at(counts[target], word_buckets, 1)
        toxic_doc_freq[np.unique(word_buckets)] += target
    eligible_buckets = np.flatnonzero(toxic_doc_freq > 1)
    observed = counts[:, eligible_buckets]
    class_totals = counts.sum(axis=1) + 1
    expected = np.outer(class_totals / class_totals.sum(), observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    association = (observed[1] - expected[1]) / expected[0]
    weights = np.zeros(n_buckets, np.float32)
    weights[eligible_buckets] = np.maximum(association, 0) * (
        1 - _CHANCE_G / np.maximum(g_statistic, _CHANCE_G)
    )
    return weights
