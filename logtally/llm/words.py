"""Dictionary-encoded tokenization, so that each distinct term is processed only once."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logtally.llm import ragged

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2 ** 64 divided by the golden ratio: the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, offsets: np.ndarray) -> Self:
        encoded = terms.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the term values in each text, given one value per distinct term."""
        return ragged.segment_sums(values[self.codes], self.bounds)

    def expand(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat-map the terms, given one list per distinct term. Return values and text offsets."""
        values, offsets = ragged.from_lists(lists.take(self.codes))
        return values, offsets[self.bounds]


def split_words(texts: pa.Array) -> Terms:
    """Tokenize each text into matches of :data:`WORD_PATTERN`."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = ragged.lengths_to_offsets(
        token_lists.value_lengths().fill_null(0).to_numpy()
    )
    return Terms.of(
        tokens.filter(non_empty), ragged.lengths_to_offsets(non_empty)[offsets]
    )


def split_lowered_words(texts: pa.Array) -> Terms:
    """Tokenize each text, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(terms))


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with its next element."""
    mixed = (hashes + next_values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_windows(words: Terms, width: int, counts: np.ndarray) -> np.ndarray:
    """Return 64-bit hashes of the first ``counts[i]`` sliding windows in each text ``i``.

    Each window spans ``width`` words and is zero-padded past the end of its text.
    """
    offsets = ragged.lengths_to_offsets(words.lengths + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ragged.concat_ranges(offsets[:-1], words.lengths)] = hash_terms(
        words.distinct
    )[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = extend_hash(hashes, padded[shift : shift + len(hashes)])
    return hashes[ragged.concat_ranges(offsets[:-1], counts)]
