"""Subword segmentation lattices and the forward-backward algorithm in log space."""

import math
from collections.abc import Callable
from functools import lru_cache, partial, reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from logtally.llm import ragged

_SPACE = b" "

# Zipf-Mandelbrot offset: the piece of rank r has weight 1 / (r + offset).
_ZIPF_OFFSET = 2.7

# Edges use on the order of 100 bytes per byte of text, so only one span's edges are kept in memory.
_SPAN_BYTES = 1 << 17

# Segments longer than this many bytes, such as one repeated letter, are processed in blocks.
_LONG_STRETCH = 8_192


class PieceVocabulary:
    """Byte strings with log weights. A leading space marks a word-initial piece.

    Every single byte is a piece, so any word has a segmentation. Bytes missing from ``scores``
    default to its minimum score.
    """

    def __init__(self, scores: dict[bytes, float]) -> None:
        scores = {
            piece: score for piece, score in scores.items() if _SPACE not in piece[1:]
        }
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        self.pieces = list(scores)
        self._longest = max(map(len, self.pieces))
        weights = np.array(list(scores.values()))
        self.log_probabilities = weights - np.logaddexp.reduce(weights)

        # Build a trie: the key ``256 * node + byte`` maps to a child node, which may be terminal.
        children: dict[int, int] = {}
        terminals: dict[int, int] = {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminals[node] = piece_id
        edges = [
            (key, child, terminals.get(child, -1))
            for key, child in sorted(children.items())
        ]
        edges.append((np.iinfo(np.int64).max, 0, -1))
        self._keys, self._children, self._ended = np.array(edges).T.copy()

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load pieces and scores from a SentencePiece ``.model`` file.

        Unigram model scores are already log probabilities. BPE model scores are negated ranks,
        detected by all being integers, and are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log(np.clip(-scores, 0, len(scores)) + _ZIPF_OFFSET)
        pieces = (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))
        return cls(dict(zip(pieces, scores.tolist())))

    def lattice(self, words: pa.Array) -> "Lattice":
        """Build the lattice of all piece matches in the words, each word prefixed with a space."""
        data, offsets = ragged.from_bytes(words)
        # Spaces occur only at the start of a piece, so trie traversal never crosses into a new word.
        data = np.insert(data, offsets, _SPACE[0])
        return Lattice(
            partial(self._find_pieces, data), offsets + np.arange(len(offsets))
        )

    def _find_pieces(self, data: np.ndarray, first: int, last: int) -> np.ndarray:
        """Return the starts, ends and ids of the pieces that overlap ``data[first:last]``."""
        starts = np.arange(max(first - self._longest, 0), last)
        nodes = np.zeros(len(starts), np.int64)
        edges = []
        length = 0
        while len(starts):
            keys = 256 * nodes + data[starts + length]
            indices = np.searchsorted(self._keys, keys)
            is_match = self._keys[indices] == keys
            starts = starts[is_match]
            indices = indices[is_match]
            length = length + 1
            nodes = self._children[indices]
            piece_ids = self._ended[indices]
            ends = starts + length
            edges.append(
                np.stack([starts, ends, piece_ids])[
                    :, (piece_ids >= 0) & (ends > first)
                ]
            )
        return np.concatenate(edges, axis=1)


class Lattice:
    """Segmentations of the words delimited by ``offsets``, as paths between byte positions.

    ``find_edges`` returns the starts, ends and piece ids of the edges that overlap a span. A cut
    point is a position that no edge crosses; the segments between cut points are independent.
    """

    def __init__(
        self, find_edges: Callable[[int, int], np.ndarray], offsets: np.ndarray
    ) -> None:
        self._edges = lru_cache(maxsize=1)(find_edges)
        self._bounds = offsets
        self._size = int(offsets[-1])
        self._spans = list(pairwise([*range(0, self._size, _SPAN_BYTES), self._size]))

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations."""
        _, cuts, totals = self._sweep(log_probabilities)
        return ragged.segment_sums(totals, np.searchsorted(cuts, self._bounds))

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over segmentations, weighted by ``word_counts``."""
        alpha, cuts, totals = self._sweep(log_probabilities)
        beta = self._sweep(log_probabilities, mirrored=True)[0][::-1]
        counts = np.zeros(len(log_probabilities))
        for first, last in self._spans:
            edges = self._edges(first, last)
            starts, ends, piece_ids = edges[:, edges[0] >= first]
            log_joint = alpha[starts] + log_probabilities[piece_ids] + beta[ends]
            posteriors = np.exp(log_joint - totals[np.searchsorted(cuts, ends) - 1])
            edge_counts = (
                posteriors * word_counts[np.searchsorted(self._bounds, ends) - 1]
            )
            counts += np.bincount(piece_ids, edge_counts, len(counts))
        return counts

    def _sweep(
        self, log_probabilities: np.ndarray, mirrored: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, or the backward pass if ``mirrored``.

        Return each position's log weight since the previous cut point, the cut points, and each
        segment's total log weight.
        """
        alpha = np.zeros(self._size + 1)
        is_cut = np.ones(self._size + 1, bool)
        for first, last in reversed(self._spans) if mirrored else self._spans:
            starts, ends, piece_ids = self._edges(first, last)
            if mirrored:
                starts, ends, first, last = (
                    self._size - i for i in (ends, starts, last, first)
                )
            lookback = np.maximum(first - np.arange((ends - starts).max()), 0)
            window = np.where(is_cut[lookback], 0, alpha[lookback])
            alpha[first + 1 : last + 1], is_cut[first + 1 : last + 1] = _forward(
                starts - first,
                ends - first,
                log_probabilities[piece_ids],
                last - first,
                window,
            )
        cuts = np.flatnonzero(is_cut)
        totals, alpha[cuts] = alpha[cuts[1:]], 0
        return alpha, cuts, totals


def _forward(
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
    size: int,
    window: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward log weights and the cut point mask for positions 1 to ``size``.

    Each weight sums all paths from the previous cut point. ``window`` holds the weights at
    positions 0, -1 and so on, up to the maximum edge length. Segments are processed together, one
    byte per step, unless they are long or start before this span.
    """
    start_counts = np.bincount(np.maximum(starts + 1, 0), minlength=size + 1)
    is_cut = np.cumsum(start_counts - np.bincount(ends)[: size + 1]) == 0
    offsets = np.flatnonzero(np.concatenate([[True], is_cut[1:-1], [True]]))
    incoming = np.full((len(window), size + len(window)), -np.inf)
    incoming[ends - starts - 1, ends] = weights

    alpha = np.zeros(size + 1)
    state = np.zeros(size + 1)
    use_blocks = (np.diff(offsets) > _LONG_STRETCH) | ~is_cut[offsets[:-1]]
    for start, end in zip(offsets[:-1][use_blocks], offsets[1:][use_blocks]):
        initial = np.zeros_like(window) if is_cut[start] else window
        alpha[start + 1 : end + 1] = _forward_in_blocks(
            incoming[:, start + 1 : end + 1], initial
        )

    lags = np.arange(1, len(window) + 1)[:, None]
    positions = offsets[:-1][~use_blocks]
    segment_ends = offsets[1:][~use_blocks]
    step = 0
    while len(positions):
        positions, step = positions + 1, step + 1
        alpha[positions] = _logsumexp(
            state[positions - lags[:step]] + incoming[:step, positions]
        )
        is_active = positions < segment_ends
        positions = positions[is_active]
        segment_ends = segment_ends[is_active]
        state[positions] = alpha[positions]
    return alpha[1:], is_cut[1:]


def _forward_in_blocks(incoming: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Run the forward recurrence on an n-byte segment as a blocked scan, in ~3 * sqrt(n) steps.

    The recurrence is linear in a lookback window as wide as the longest piece. First compute the
    transfer matrices of all blocks together, then chain them to get each block's initial window,
    and finally rerun all blocks from those windows.
    """
    size = incoming.shape[1]
    width = np.flatnonzero(incoming.max(axis=1) > -np.inf)[-1] + 1
    n_blocks = math.isqrt(size)
    padded = np.pad(incoming[:width], [(0, 0), (0, -size % n_blocks)])
    steps = np.moveaxis(padded.reshape(width, 1, n_blocks, -1), -1, 0).copy()

    def advance(windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([_logsumexp(windows + weights)[None], windows[:-1]])

    log_identity = np.where(np.eye(width), 0.0, -np.inf)
    transfers = reduce(
        advance, steps, np.repeat(log_identity[:, :, None], n_blocks, axis=2)
    )
    initial_windows = [window[:width]]
    for transfer in transfers.T[:-1]:
        initial_windows.append(_logsumexp(transfer + initial_windows[-1][:, None]))

    windows, alpha = np.array(initial_windows).T[:, None], np.empty(
        (n_blocks, len(steps))
    )
    for step, weights in enumerate(steps):
        windows = advance(windows, weights)
        alpha[:, step] = windows[0, 0]
    return alpha.ravel()[:size]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along the first axis."""
    max_term = terms.max(axis=0, initial=np.finfo(float).min)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
