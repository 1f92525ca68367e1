"""Text metrics used by the quality rules: repetition, script and tokenization statistics."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from logtally.llm import ragged
from logtally.llm.batches import chunk_slices
from logtally.llm.words import Terms, extend_hash, hash_windows, split_words

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, n_fallback_tokens long, token_entropy double"
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
ENTROPY_WINDOW_TOKENS = 64

# Counting uses about 50 bytes per token, so process this many windows at a time to bound memory.
_BLOCK_WINDOWS = 2_048


class TextMetricsCalculator:
    """Computes the :data:`SCHEMA` columns using a SentencePiece vocabulary."""

    def __init__(self, vocabulary_path: str) -> None:
        self._model = SentencePieceProcessor(model_file=vocabulary_path)
        token_ids = list(range(len(self._model)))
        # A vocabulary without byte pieces falls back to its unknown token instead.
        self._is_fallback = np.logical_or(
            self._model.is_byte(token_ids), self._model.is_unknown(token_ids)
        )

    def __call__(self, texts: pa.Array) -> dict:
        words = split_words(texts)
        data, byte_offsets = ragged.from_bytes(texts)
        symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
        pieces = (
            self._pieces(words.distinct[chunk])
            for chunk in chunk_slices(words.distinct)
        )
        tokens, token_offsets = words.expand(ragged.concat_id_lists(pieces))
        return {
            "n_words": words.lengths,
            "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
            "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_offsets)),
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": _count_repeated_ngram_words(words),
            "script": _dominant_scripts(words),
            "n_tokens": np.diff(token_offsets),
            "n_fallback_tokens": ragged.segment_sums(
                self._is_fallback[tokens], token_offsets
            ),
            "token_entropy": _token_entropies(tokens, token_offsets),
        }

    def _pieces(self, words: pa.Array) -> pa.Array:
        return pa.array(
            self._model.encode(words.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: Terms) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngram_counts = np.maximum(words.lengths - REPEAT_WINDOW_WORDS + 1, 0)
    text_ids = ragged.segment_ids(ragged.lengths_to_offsets(ngram_counts)).astype(
        np.uint64
    )
    hashes = extend_hash(
        hash_windows(words, REPEAT_WINDOW_WORDS, ngram_counts), text_ids
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = ragged.concat_ranges(words.bounds[:-1], ngram_counts)[
        np.asarray(is_repeated)
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return ragged.segment_sums(is_covered, words.bounds)


def _dominant_scripts(words: Terms) -> pa.Array:
    """Return each text's most common script, using the Unicode name of each word's first letter."""
    letters = pc.struct_field(
        pc.extract_regex(words.distinct, r"(?P<letter>\pL)"), "letter"
    )
    letters = letters.dictionary_encode()
    script_names = [
        unicodedata.name(c, "OTHER").split()[0] for c in letters.dictionary.to_pylist()
    ]
    scripts, letter_to_script = np.unique(
        np.array(["", *script_names]), return_inverse=True
    )
    script_ids = letter_to_script[letters.indices.fill_null(-1).to_numpy() + 1][
        words.codes
    ]
    shape = (len(words.lengths), len(scripts))
    flat_indices = ragged.segment_ids(words.bounds) * len(scripts) + script_ids
    counts = np.bincount(
        flat_indices[script_ids > 0], minlength=np.prod(shape)
    ).reshape(shape)
    return pa.array(
        scripts[counts.argmax(axis=1)], pa.string(), mask=~counts.any(axis=1)
    )


def _token_entropies(tokens: np.ndarray, token_offsets: np.ndarray) -> pa.Array:
    """Return each text's normalized token entropy, averaged over windows that cover the text.

    Whole-text entropy grows with text length, whereas windowed entropy does not.
    """
    lengths = np.diff(token_offsets)
    window_counts = -(-lengths // ENTROPY_WINDOW_TOKENS)
    window_offsets = ragged.lengths_to_offsets(window_counts)
    text_ids = ragged.segment_ids(window_offsets)
    sizes = np.minimum(lengths, ENTROPY_WINDOW_TOKENS)[text_ids]
    relative_starts = (
        np.arange(len(text_ids)) - window_offsets[text_ids]
    ) * ENTROPY_WINDOW_TOKENS
    # The last window overlaps the previous one so that it is also full length.
    starts = token_offsets[text_ids] + np.minimum(
        relative_starts, lengths[text_ids] - sizes
    )

    entropies = np.zeros(len(starts))
    for block_start in range(0, len(starts), _BLOCK_WINDOWS):
        block = slice(block_start, block_start + _BLOCK_WINDOWS)
        entropies[block] = _window_entropies(tokens, starts[block], sizes[block])
    return pa.array(
        ragged.segment_sums(entropies, window_offsets) / np.maximum(window_counts, 1),
        mask=window_counts == 0,
    )


def _window_entropies(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    window_ids = ragged.segment_ids(ragged.lengths_to_offsets(sizes))
    keys = np.sort(window_ids << 32 | tokens[ragged.concat_ranges(starts, sizes)])
    run_offsets = ragged.run_offsets(keys)
    counts = np.diff(run_offsets)
    entropy_deficit = (
        np.bincount(keys[run_offsets[:-1]] >> 32, counts * np.log2(counts), len(sizes))
        / sizes
    )
    return 1 - entropy_deficit / np.log2(np.maximum(sizes, 2))
