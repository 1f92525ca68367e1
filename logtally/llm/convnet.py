"""A small convolutional network over hashed word embeddings, with backpropagation, in NumPy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014).
Documents are far longer than sentences, so each filter is max-pooled twice: globally, and per
passage with the maxima averaged. The latter distinguishes an isolated match in a long text from
matches that occur throughout it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm import ragged
from logtally.llm.words import hash_terms, split_words

PASSAGE_WORDS = 64

_STEM_CHARACTERS = 5
# Bucket used to pad a text's last passage. Its embedding stays 0.
_PADDING_INDEX = 0


@dataclass(frozen=True)
class HashedTexts:
    """Two hash buckets per word (full form and stem), with the word offsets of each text."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> Self:
        """Tokenize and hash the texts, ignoring case and non-alphanumeric characters."""
        words = split_words(texts)
        forms = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
        )
        stems = pc.utf8_slice_codeunits(forms, 0, _STEM_CHARACTERS)
        hashes = np.stack([hash_terms(forms), ~hash_terms(stems)], axis=1)
        buckets = (hashes % np.uint64(n_buckets - 1) + 1).astype(np.int32)
        return cls(buckets.take(words.codes, axis=0), words.bounds)

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(
            np.concatenate([part.buckets for part in parts]),
            ragged.lengths_to_offsets(lengths),
        )

    def take(self, indices: np.ndarray) -> Self:
        lengths = np.diff(self.bounds)[indices]
        buckets = self.buckets.take(
            ragged.concat_ranges(self.bounds[indices], lengths), axis=0
        )
        return type(self)(buckets, ragged.lengths_to_offsets(lengths))


class ConvNet:
    """Maps each text to a logit. ``weights`` holds all trainable arrays except ``embeddings``."""

    def __init__(
        self,
        embeddings: np.ndarray,
        widths: tuple[int, ...],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> None:
        self.embeddings = embeddings
        self.embeddings[_PADDING_INDEX] = 0
        # All filters are stored in one array, zero-padded to the maximum width.
        filter_widths = np.repeat(widths, filters_per_width)
        self._in_filter = np.arange(max(widths))[:, None, None] < filter_widths
        shape = (max(widths), embeddings.shape[1], len(filter_widths))
        weights = {
            "filters": rng.normal(0, 0.1, shape) * self._in_filter,
            "filter_bias": np.zeros(len(filter_widths)),
            "output": rng.uniform(0, 0.1, (2, len(filter_widths))),
            "bias": np.zeros(1),
        }
        self.weights = {
            name: array.astype(embeddings.dtype) for name, array in weights.items()
        }

    def logits(self, texts: HashedTexts) -> np.ndarray:
        buckets, passage_offsets = self._lay_out(texts)
        return self._output(_pool(self._convolve(buckets).max(axis=1), passage_offsets))

    def gradients(
        self, texts: HashedTexts, targets: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Return the gradients for ``weights``, the active buckets, and their embedding gradients.
        """
        buckets, offsets = self._lay_out(texts)
        activations = self._convolve(buckets)
        maxima = activations.max(axis=1)
        pooled = _pool(maxima, offsets)
        d_logits = (sigmoid(self._output(pooled)) - targets) / len(targets)

        # Max pooling backpropagates only through the argmax window of each passage and filter.
        text_ids = ragged.segment_ids(offsets)
        is_max = maxima == pooled[text_ids, 0]
        max_scale = (
            is_max / np.maximum(np.add.reduceat(is_max, offsets[:-1]), 1)[text_ids]
        )
        mean_scale = 1 / np.diff(offsets)[text_ids, None]
        max_weights, mean_weights = self.weights["output"]
        d_maxima = d_logits[text_ids, None] * (
            max_scale * max_weights + mean_scale * mean_weights
        )
        d_maxima *= maxima > 0
        starts = (
            activations.argmax(axis=1) + PASSAGE_WORDS * np.arange(len(maxima))[:, None]
        )
        windows = buckets[starts + np.arange(len(self._in_filter))[:, None, None]]

        d_weights = {
            "filters": np.einsum("wpfd,pf->wdf", self._embed(windows), d_maxima)
            * self._in_filter,
            "filter_bias": d_maxima.sum(axis=0),
            "output": np.tensordot(d_logits, pooled, 1),
            "bias": d_logits.sum(keepdims=True),
        }
        d_words = np.einsum("wdf,pf->dwpf", self.weights["filters"], d_maxima)
        d_words *= windows[..., 0] != _PADDING_INDEX
        active_buckets, inverse = np.unique(windows.ravel(), return_inverse=True)
        d_embeddings = [
            np.bincount(inverse, np.repeat(dimension, 2)) for dimension in d_words
        ]
        return d_weights, active_buckets, np.stack(d_embeddings, axis=1)

    def _lay_out(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text to whole passages, with enough padding that no window spans two texts."""
        lengths = np.diff(texts.bounds)
        width = len(self._in_filter)
        offsets = ragged.lengths_to_offsets(-(-(lengths + width) // PASSAGE_WORDS))
        buckets = np.full(
            (offsets[-1] * PASSAGE_WORDS + width, 2), _PADDING_INDEX, np.int32
        )
        buckets[ragged.concat_ranges(offsets[:-1] * PASSAGE_WORDS, lengths)] = (
            texts.buckets
        )
        return buckets, offsets

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        forms, stems = (self.embeddings.take(buckets[..., i], axis=0) for i in range(2))
        return forms + stems

    def _convolve(self, buckets: np.ndarray) -> np.ndarray:
        """Return ReLU activations as (passage, word, filter); 0 for windows starting on padding."""
        vectors = self._embed(buckets)
        size = len(buckets) - len(self._in_filter)
        activations = np.tile(self.weights["filter_bias"], (size, 1))
        for offset, filters in enumerate(self.weights["filters"]):
            activations += vectors[offset : offset + size] @ filters
        activations[buckets[:size, 0] == _PADDING_INDEX] = 0
        np.maximum(activations, 0, out=activations)
        return activations.reshape(-1, PASSAGE_WORDS, activations.shape[1])

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return (pooled * self.weights["output"]).sum(axis=(1, 2)) + self.weights["bias"]


class Adagrad:
    """Updates one array in place, scaling each entry's step by its summed squared gradients."""

    def __init__(
        self, params: np.ndarray, learning_rate: float, damping: float = 1e-8
    ) -> None:
        self._array, self._rate = params, learning_rate
        self._squares = np.full_like(params, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._array[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _pool(maxima: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the max and mean of the per-passage maxima for each text and filter."""
    global_max = np.maximum.reduceat(maxima, offsets[:-1])
    mean = (
        np.add.reduceat(maxima, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    return np.stack([global_max, mean], axis=1)
