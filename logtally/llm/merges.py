"""Apply BPE merges to a batch of words using an inverted index of pair positions."""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from logtally.llm import ragged

# Sentinel that separates words and replaces symbols merged into their left neighbour.
_GAP = -1


class MergeTable:
    """BPE merge rules as rows of (left, right, merged) token ids, ordered by rank."""

    def __init__(self, merges: np.ndarray) -> None:
        self.merges = merges.astype(np.int32).reshape(-1, 3)
        left, right, merged = self.merges.T
        ranks = np.arange(len(merged), dtype=np.int32)
        max_producer_rank = np.full(self.merges.max(initial=0) + 1, -1)
        np.maximum.at(max_producer_rank, merged, ranks)
        if (
            np.maximum(max_producer_rank[left], max_producer_rank[right]) >= ranks
        ).any():
            raise ValueError(
                "a merge must rank after every merge that makes one of its parts"
            )

        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        # Append a sentinel larger than any pair key so binary search always returns a valid index.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(-1))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word until no rule applies; return the tokens and their word offsets.

        Each matching rule is applied once at all its positions, in ascending rank order. Only pairs
        adjacent to a new token are looked up again, so runtime is near linear even for huge words.
        """
        tokens = np.insert(symbols.astype(np.int32), offsets, _GAP)
        next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        index = _PairIndex()
        index.add(self.ranks(tokens[:-1], tokens[1:]), prev_pos[1:])

        for rank, starts in index.drain():
            left, right, merged = self.merges[rank]
            starts = starts[
                (tokens[starts] == left) & (tokens[next_pos[starts]] == right)
            ]
            if not len(starts):
                continue
            if left == right:
                starts = _drop_overlapping_pairs(np.unique(starts), next_pos)
            right_pos = next_pos[starts]
            tokens[starts], tokens[right_pos] = merged, _GAP
            next_pos[starts] = next_pos[right_pos]
            prev_pos[next_pos[starts]] = starts
            # Left neighbours merged in this step are already included in ``starts``.
            neighbours = prev_pos[starts]
            changed = np.concatenate([neighbours[tokens[neighbours] != merged], starts])
            index.add(self.ranks(tokens[changed], tokens[next_pos[changed]]), changed)

        is_token = tokens != _GAP
        return (
            tokens[is_token],
            ragged.lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))],
        )


class _PairIndex:
    """Maps each pending merge rank to the positions of its pair. Entries may be stale."""

    def __init__(self) -> None:
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        ranks, positions = ranks[order], positions[order]
        offsets = ragged.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._places:
                heapq.heappush(self._active, rank)
            self._places.setdefault(rank, []).append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop (rank, positions) in ascending order; higher ranks may be added during iteration."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._places.pop(rank))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting from the left."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
