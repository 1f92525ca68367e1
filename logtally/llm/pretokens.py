r"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

Pre-token boundaries match those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, applied between
the vocabulary's special tokens. BPE merges never cross a boundary.
"""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from logtally.llm import ragged
from logtally.llm.words import Terms

_LETTER, _NUMBER, _OTHER, _WHITE = range(4)

# English contraction suffixes that form one pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_pretokens(texts: pa.Array, special_tokens: Collection[str]) -> Terms:
    """Split each text losslessly into pre-tokens. Each special token is a single pre-token."""
    data, offsets = ragged.from_bytes(texts)
    special_spans = _find_special_tokens(data, offsets, special_tokens)
    # The pattern cannot look past a hard boundary: the edge of a text or special token.
    hard_boundary = np.zeros(len(data) + 1, bool)
    hard_boundary[offsets] = hard_boundary[special_spans.ravel()] = True

    char_classes = _classify_bytes(data)
    split_mask = hard_boundary.copy()
    split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
    _split_last_whitespace(split_mask, data, char_classes, hard_boundary)
    _split_contractions(split_mask, data, hard_boundary)
    split_mask[
        ragged.concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False

    split_offsets = np.flatnonzero(split_mask)
    return Terms.of(
        ragged.to_bytes(data, split_offsets), np.searchsorted(split_offsets, offsets)
    )


def split_into_spans(
    texts: pa.Array, special_tokens: Collection[str], span_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into spans of about ``span_bytes`` and return them with per-text offsets.

    Spans never split a pre-token, so pre-tokenizing them separately gives the same result.
    """
    data, offsets = ragged.from_bytes(texts)
    split_offsets = [
        offsets[i] + split_offset
        for i in np.flatnonzero(np.diff(offsets) > span_bytes)
        for split_offset in _safe_split_offsets(
            data[offsets[i] : offsets[i + 1]], special_tokens, span_bytes
        )
    ]
    spans = ragged.to_bytes(
        data, np.insert(offsets, np.searchsorted(offsets, split_offsets), split_offsets)
    )
    return spans, np.arange(len(offsets)) + np.searchsorted(split_offsets, offsets)


def _safe_split_offsets(
    text: np.ndarray, special_tokens: Collection[str], step: int
) -> Iterator[int]:
    """Yield the next offset after every ``step`` bytes that no match or lookahead crosses.

    An offset is safe where letters or numbers end or whitespace begins, outside special tokens.
    """
    special_starts, special_ends = _find_special_tokens(
        text, np.array([0, len(text)]), special_tokens
    ).T
    starts = _character_starts(text, np.arange(step, len(text), step))
    for start, end in pairwise([*starts, len(text)]):
        char_classes = _classify_bytes(text[start:end])
        left, right = char_classes[:-1], char_classes[1:]
        is_safe = (left != right) & (
            (left == _LETTER) | (left == _NUMBER) | (right == _WHITE)
        )
        offsets = start + 1 + np.flatnonzero(is_safe)
        outside_special = np.searchsorted(special_starts, offsets) == np.searchsorted(
            special_ends, offsets, side="right"
        )
        yield from offsets[outside_special][:1]


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the start and end offset of each special token, using leftmost-longest matching."""
    if not special_tokens:
        return np.zeros((0, 2), np.int64)
    longest_first = sorted(
        (token.encode() for token in special_tokens), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    text_spans = pairwise(offsets.tolist())
    match_spans = (
        match.span()
        for span in text_spans
        for match in pattern.finditer(data.data, *span)
    )
    return np.fromiter(match_spans, (np.int64, 2))


def _split_last_whitespace(
    split_mask: np.ndarray,
    data: np.ndarray,
    char_classes: np.ndarray,
    hard_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before text; a space joins the next pre-token."""
    is_whitespace = char_classes == _WHITE
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundary[1:-1]
    )
    split_mask[run_ends[data[run_ends] == ord(" ")] + 1] = False
    split_mask[_character_starts(data, run_ends)] = True


def _character_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Move each offset back to the first byte of its UTF-8 character."""
    while (is_continuation := data[offsets] & 0xC0 == 0x80).any():
        offsets = offsets - is_continuation
    return offsets


def _split_contractions(
    split_mask: np.ndarray, data: np.ndarray, hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    char_classes = _classify_code_points(np.arange(128))[data & 0x7F]
    is_multibyte = data >= 0x80
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(0x110000, np.uint8)
    lookup[unique_code_points] = _classify_code_points(unique_code_points)
    char_classes[is_multibyte] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with ``tokenizers``, as letters and numbers vary by Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        for example, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
            if len(pre_tokenize(example + character)) == 1:
                return char_class
        return _WHITE

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)
