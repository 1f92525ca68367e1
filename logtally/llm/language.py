"""Language identification with a linear softmax classifier over mean hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained on a bounded sample, then applied to the full text of every document without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from logtally.llm import ragged
from logtally.llm.batches import (
    language_column,
    chunk_slices,
    text_column,
    with_computed_columns,
)
from logtally.llm.training import (
    SampleLimits,
    bounded_sample,
    fit_temperature,
    log_softmax,
    split_train_calibration,
)
from logtally.llm.words import extend_hash, split_words

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BATCH_SIZE = 64
_CALIBRATION_BATCHES = 40
_MAX_SPAN_WORDS = 24
_MAX_WORD_LENGTH = 32
# Hashing uses over 100 bytes of memory per character, so it runs on spans of this size.
_SPAN_CHARACTERS = 1 << 17


@dataclass(frozen=True)
class LanguageSettings:
    sample: SampleLimits = SampleLimits(documents=4_000, text_bytes=12 << 20)
    buckets: int = 1 << 18
    dimensions: int = 8
    steps_per_language: int = 150
    learning_rate: float = 1.0
    # Calibration picks the highest threshold that rejects at most this fraction of correctly
    # classified texts, clipped to ``threshold_range``.
    false_rejections: float = 0.002
    threshold_range: tuple[float, float] = (0.55, 0.8)
    seed: int = 0


DEFAULT_SETTINGS = LanguageSettings()


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with ``embeddings`` (dimensions, buckets) and ``output`` (dimensions, languages).

    There is no bias term, and unseen subwords have zero embeddings. A text in an unknown script
    therefore gets near-uniform probabilities and is rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float

    def predict(self, texts: pa.Array) -> dict:
        words = split_words(texts)
        sums = np.zeros((len(self.embeddings), len(words.distinct)))
        ngram_counts = np.zeros(len(words.distinct), np.int64)
        for span, buckets, offsets in _Subwords(
            words.distinct, self.embeddings.shape[1]
        ).by_span():
            sums[:, span] += [
                ragged.segment_sums(row[buckets], offsets) for row in self.embeddings
            ]
            ngram_counts[span] += np.diff(offsets)
        totals = np.stack([words.total(dimension) for dimension in sums], axis=1)
        means = totals / np.maximum(words.total(ngram_counts), 1)[:, None]
        probabilities = np.exp(log_softmax(means @ self.output))
        preds = np.array(self.languages)[probabilities.argmax(axis=1)]
        preds = np.where(
            np.asarray(pc.match_substring_regex(texts, r"\pL")), preds, UNDETERMINED
        )
        score = probabilities.max(axis=1) * (preds != UNDETERMINED)
        return {"lang_pred": preds, "score": score, "accepted": score >= self.threshold}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

    Only ``text`` is used. A text that is null or has no letters is labelled ``und`` with score 0
    and is not accepted. Ties are broken alphabetically by language. Each row is scored
    independently, including duplicates. Existing columns with these names are overwritten.
    """
    schema = "lang_pred string, score double, accepted boolean"
    return with_computed_columns(docs, text_column(), model.predict, schema)


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = DEFAULT_SETTINGS
) -> LanguageModel:
    """Train an SGD classifier of ``lang`` from ``text`` on a sample bounded by ``settings.sample``.

    Rows with a null ``lang`` or no letters are ignored; if none remain, the model always predicts
    ``und``. A fifth of each language's texts is held out to calibrate the scores and the
    threshold. Training examples are short word spans, so the model also handles short texts well.
    """
    labelled = docs.filter(has_letter()).select(
        "text", language_column(docs).alias("lang")
    )
    sample = bounded_sample(labelled.dropna(), ["lang"], settings.sample)
    languages = sorted(pc.unique(sample["lang"]).to_pylist()) or [UNDETERMINED]
    rng = np.random.default_rng(settings.seed)
    model = LanguageModel(
        languages,
        np.zeros((settings.dimensions, settings.buckets), np.float32),
        rng.normal(size=(settings.dimensions, len(languages))),
        settings.threshold_range[0],
    )
    if not sample.num_rows:
        return model

    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    texts = sample["text"].combine_chunks()
    sampler = _ExampleSampler(texts, labels, settings.buckets, rng)
    train_rows, calibration_rows = split_train_calibration(labels)

    n_steps = settings.steps_per_language * len(languages)
    for lr in np.linspace(settings.learning_rate, 0, n_steps, endpoint=False):
        _sgd_step(model, *sampler.draw(train_rows), lr)
    if not len(calibration_rows):
        return model
    model = _calibrate_temperature(model, sampler, calibration_rows)
    return _calibrate_threshold(
        model, texts.take(calibration_rows), labels[calibration_rows], settings
    )


def has_letter() -> Column:
    """Return whether the text contains a letter, which language identification requires."""
    return text_column().rlike(r"\p{L}")


class _Subwords:
    """Hashes the character n-grams of words into buckets.

    Case is ignored, and non-letter characters are treated as word boundaries.
    """

    def __init__(self, words: pa.Array, n_buckets: int) -> None:
        letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
        padded = pc.binary_join_element_wise(
            " ", pc.ascii_trim_whitespace(letters), " ", ""
        )
        joined = (
            ragged.from_bytes(padded)[0].tobytes().decode() + " " * _MAX_NGRAM_LENGTH
        )
        self._points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._bounds = ragged.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        self._buckets = np.uint64(n_buckets)

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-gram buckets and their per-word offsets."""
        return self._starting_in(0, self._bounds[-1])[1:]

    def by_span(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (word slice, buckets, offsets) per span. A word may appear in multiple spans."""
        for start in range(0, self._bounds[-1], _SPAN_CHARACTERS):
            yield self._starting_in(
                start, min(start + _SPAN_CHARACTERS, self._bounds[-1])
            )

    def _starting_in(
        self, start: int, end: int
    ) -> tuple[slice, np.ndarray, np.ndarray]:
        first, last = np.searchsorted(self._bounds, [start + 1, end]) - [1, 0]
        offsets = self._bounds[first : last + 1]
        local_offsets = np.clip(offsets, start, end) - start
        # Characters remaining in the word at each position; none for words without letters.
        word_ends = np.repeat(
            offsets[1:] * (np.diff(offsets) > 2), np.diff(local_offsets)
        )
        remaining_chars = word_ends - np.arange(start, end)
        hashes = np.zeros(end - start, np.uint64)
        ngram_buckets = []
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = extend_hash(hashes, self._points[start + shift : end + shift])
            ngram_buckets.append((hashes % self._buckets).astype(np.int64))
        is_valid = remaining_chars[:, None] > np.arange(_MAX_NGRAM_LENGTH)
        # Exclude word-boundary unigrams, which are common to all languages.
        is_valid[:, 0] &= self._points[start:end] != ord(" ")
        ngram_offsets = ragged.lengths_to_offsets(is_valid.sum(axis=1))[local_offsets]
        return (
            slice(first, last),
            np.stack(ngram_buckets, axis=1)[is_valid],
            ngram_offsets,
        )


class _ExampleSampler:
    """Samples random word spans from the texts, balanced across languages."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        n_buckets: int,
        rng: np.random.Generator,
    ) -> None:
        # Split text without whitespace into word-sized chunks to bound the span length.
        texts = pc.replace_substring_regex(texts, rf"\S{{{_MAX_WORD_LENGTH}}}", r"\0 ")
        parts = [split_words(texts[chunk]) for chunk in chunk_slices(texts)]
        self._words = pa.concat_arrays(
            [part.distinct.take(part.codes) for part in parts]
        )
        self._bounds = ragged.lengths_to_offsets(
            np.concatenate([part.lengths for part in parts])
        )
        self._classes = labels
        self._buckets = n_buckets
        self._random = rng

    def draw(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample a batch from ``rows``; return its subword buckets, span offsets and labels."""
        weights = 1 / np.bincount(self._classes[rows])[self._classes[rows]]
        text_ids = self._random.choice(rows, _BATCH_SIZE, p=weights / weights.sum())
        text_starts = self._bounds[text_ids]
        text_ends = self._bounds[text_ids + 1]
        target_lengths = self._random.integers(
            1, _MAX_SPAN_WORDS, len(text_ids), endpoint=True
        )
        lengths = np.minimum(target_lengths, text_ends - text_starts)
        starts = self._random.integers(text_starts, text_ends - lengths, endpoint=True)
        words = self._words.take(ragged.concat_ranges(starts, lengths))
        buckets, offsets = _Subwords(words, self._buckets).whole()
        return (
            buckets,
            offsets[ragged.lengths_to_offsets(lengths)],
            self._classes[text_ids],
        )


def _mean_embeddings(
    model: LanguageModel, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    totals = np.stack(
        [ragged.segment_sums(row[buckets], offsets) for row in model.embeddings], axis=1
    )
    return totals / np.maximum(np.diff(offsets), 1)[:, None]


def _sgd_step(
    model: LanguageModel,
    buckets: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    lr: float,
) -> None:
    """Apply one SGD step on the cross-entropy loss, updating the model in place."""
    means = _mean_embeddings(model, buckets, offsets)
    counts = np.diff(offsets)
    d_logits = np.exp(log_softmax(means @ model.output))
    d_logits[np.arange(len(labels)), labels] -= 1
    updates = (lr * d_logits @ model.output.T / np.maximum(counts, 1)[:, None]).astype(
        np.float32
    )
    for dimension, update in zip(model.embeddings, updates.T):
        np.subtract.at(dimension, buckets, np.repeat(update, counts))
    model.output[:] -= lr * means.T @ d_logits / len(labels)


def _calibrate_temperature(
    model: LanguageModel, sampler: _ExampleSampler, calibration_rows: np.ndarray
) -> LanguageModel:
    """Calibrate the scores by temperature scaling on held-out word spans."""
    batches = (sampler.draw(calibration_rows) for _ in range(_CALIBRATION_BATCHES))
    means, labels = zip(
        *((_mean_embeddings(model, *inputs), y) for *inputs, y in batches)
    )
    temperature = fit_temperature(
        np.concatenate(means) @ model.output, np.concatenate(labels)
    )
    return replace(model, output=model.output / temperature)


def _calibrate_threshold(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    settings: LanguageSettings,
) -> LanguageModel:
    preds = pa.concat_tables(
        pa.table(model.predict(texts[chunk])) for chunk in chunk_slices(texts)
    )
    is_correct = preds["lang_pred"].to_numpy() == np.array(model.languages)[labels]
    scores = np.append(preds["score"].to_numpy()[is_correct], 1.0)
    threshold = np.quantile(scores, settings.false_rejections, method="lower")
    return replace(
        model, threshold=float(np.clip(threshold, *settings.threshold_range))
    )
