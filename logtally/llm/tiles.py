"""Verify near-duplicate candidates in tiles: groups of documents small enough for one task.

Candidate pairs are never materialized as rows. Each tile is first pruned using signatures alone,
and texts are joined only for documents that still have a candidate match. The tile then emits one
edge for each component it merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logtally.llm import ragged
from logtally.llm.minhash import SIGNATURE_TYPE, MinHash
from logtally.scale.joins import LookupTable
from logtally.sources.scratch import materialize

_TILE_KEY = ["pivot", "tile"]
_TEXT_KEY = ["doc_id", "version"]


def link_within_tiles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges (``node``, ``component``) between components that share a tile.

    ``members`` has ``pivot``, ``tile``, ``signature``, ``label``, and the join keys for ``texts``:
    ``doc_id`` and ``version``. A label is the id of a document already known to be in the same
    connected component, so documents with the same label are not compared.
    """
    members = members.select(*_TILE_KEY, *_TEXT_KEY, "label", "signature")

    def prune_candidates(tile: pa.Table) -> pa.Table:
        tile, signatures, labels = _order_pivot_first(tile)
        has_match = np.zeros(len(tile), bool)
        for i in range(len(tile) - 1):
            candidates = _later_unlinked_indices(labels, i)
            candidates = minhash.survivors(
                signatures, i, candidates[~(has_match[candidates] & has_match[i])]
            )
            has_match[candidates] = True
            has_match[i] |= len(candidates) > 0
        return tile.filter(has_match)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile, signatures, initial_labels = _order_pivot_first(tile)
        shingle_sets = _ShingleSets(
            *minhash.shingle_sets(tile["text"].combine_chunks())
        )
        labels = initial_labels.copy()
        for i in range(len(tile) - 1):
            candidates = minhash.survivors(
                signatures, i, _later_unlinked_indices(labels, i)
            )
            if len(candidates):
                matches = candidates[
                    minhash.reaches_threshold(*shingle_sets.overlaps(i, candidates))
                ]
                merged_labels = np.append(labels[matches], labels[i])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return pa.table({"node": initial_labels, "component": labels}).filter(
            initial_labels != labels
        )

    pruned_members = members.groupBy(*_TILE_KEY).applyInArrow(
        prune_candidates, members.schema
    )
    with_texts = LookupTable(pruned_members, _TEXT_KEY).join(texts, "inner")
    edges = with_texts.groupBy(*_TILE_KEY).applyInArrow(
        verify_candidates, "node long, component long"
    )
    return materialize(edges)


def count_exclusive_shingles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Count each outsider's shingles that appear in no other component of its pivot.

    The result has ``pivot``, ``version`` and the count as ``private``. ``members`` is as in
    :func:`link_within_tiles`, plus ``tiles`` (the pivot's tile count) and the ``outsider`` flag.

    Each tile deduplicates its shingles and hash-partitions them into ``tiles`` shards, so a shingle
    shared by all documents does not cause skew. The shards return the shingles that are exclusive
    to one component.
    """

    def shard_shingles(tile: pa.Table) -> pa.Table:
        shingles, offsets = minhash.shingle_sets(tile["text"].combine_chunks())
        shingle_docs = tile.select(["tile", "label", "outsider"]).take(
            ragged.segment_ids(offsets)
        )
        entries, run_offsets = _mark_exclusive_shingles(
            shingle_docs.append_column("shingle", [shingles.view(np.int64)])
        )
        entries = entries.take(run_offsets[:-1])
        shard_ids = entries["shingle"].to_numpy() % tile["tiles"][0].as_py()
        return _pack_by_key(tile, "shard", shard_ids, entries.to_struct_array())

    def find_exclusive(shard: pa.Table) -> pa.Table:
        entries, _ = _mark_exclusive_shingles(
            pa.Table.from_struct_array(_unpack_packets(shard))
        )
        exclusive = entries.filter(entries["outsider"])
        return _pack_by_key(
            shard, "tile", exclusive["tile"].to_numpy(), exclusive["shingle"]
        )

    def count_exclusive(tile: pa.Table, exclusive_shingles: pa.Table) -> pa.Table:
        tile = tile.filter(tile["outsider"])
        shingles, offsets = minhash.shingle_sets(tile["text"].combine_chunks())
        is_exclusive = np.asarray(
            pc.is_in(shingles.view(np.int64), _unpack_packets(exclusive_shingles))
        )
        counts = ragged.segment_sums(is_exclusive, offsets)
        return tile.select(["pivot", "version"]).append_column("private", [counts])

    members = members.select(*_TILE_KEY, "tiles", *_TEXT_KEY, "label", "outsider")
    tiles = materialize(LookupTable(members, _TEXT_KEY).join(texts, "inner")).groupBy(
        *_TILE_KEY
    )
    entry_type = "struct<tile long, label long, outsider boolean, shingle long>"
    exclusive_shingles = (
        tiles.applyInArrow(
            shard_shingles, f"pivot long, shard long, packet array<{entry_type}>"
        )
        .groupBy("pivot", "shard")
        .applyInArrow(find_exclusive, "pivot long, tile long, packet array<long>")
    )
    cogrouped = tiles.cogroup(exclusive_shingles.groupBy(*_TILE_KEY))
    return cogrouped.applyInArrow(
        count_exclusive, "pivot long, version long, private long"
    )


def _mark_exclusive_shingles(entries: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort entries by shingle and return them with their run offsets.

    ``outsider`` stays true only if all entries for the shingle are outsiders with the same label.
    """
    entries = entries.take(np.argsort(entries["shingle"].to_numpy()))
    run_offsets = ragged.run_offsets(entries["shingle"].to_numpy())
    labels = entries["label"].to_numpy()
    run_ids = ragged.segment_ids(run_offsets)
    is_same_label_outsider = entries["outsider"].to_numpy() & (
        labels == labels[run_offsets[run_ids]]
    )
    is_exclusive = np.logical_and.reduceat(is_same_label_outsider, run_offsets[:-1])[
        run_ids
    ]
    return (
        entries.set_column(
            entries.column_names.index("outsider"), "outsider", [is_exclusive]
        ),
        run_offsets,
    )


def _pack_by_key(
    group: pa.Table, key_col: str, keys: np.ndarray, items: pa.ChunkedArray
) -> pa.Table:
    """Return one row per distinct key, with the group's ``pivot`` and a ``packet`` list of items."""
    order = np.argsort(keys)
    run_offsets = ragged.run_offsets(keys[order])
    return pa.table(
        {
            "pivot": pa.repeat(group["pivot"][0], len(run_offsets) - 1),
            key_col: keys[order[run_offsets[:-1]]],
            "packet": ragged.to_lists(items.combine_chunks().take(order), run_offsets),
        }
    )


def _unpack_packets(packets: pa.Table) -> pa.Array:
    return packets["packet"].combine_chunks().flatten()


class _ShingleSets:
    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self._codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        self._bounds = offsets
        self._sizes = np.diff(offsets)

    def overlaps(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``index`` with each of ``candidates``."""
        in_set = np.zeros(len(self._codes), bool)
        in_set[self._codes[self._bounds[index] : self._bounds[index + 1]]] = True
        sizes = self._sizes[candidates]
        candidate_codes = self._codes[
            ragged.concat_ranges(self._bounds[candidates], sizes)
        ]
        intersection_sizes = ragged.segment_sums(
            in_set[candidate_codes], ragged.lengths_to_offsets(sizes)
        )
        return intersection_sizes, sizes + self._sizes[index] - intersection_sizes


def _order_pivot_first(tile: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the tile, signatures and labels with the pivot first, as it resolves most members."""
    doc_ids = tile["doc_id"].to_numpy()
    tile = tile.take(np.lexsort([doc_ids, doc_ids != tile["pivot"][0].as_py()]))
    data, _ = ragged.from_bytes(tile["signature"].combine_chunks())
    return (
        tile,
        data.view(SIGNATURE_TYPE).reshape(len(tile), -1),
        tile["label"].to_numpy(),
    )


def _later_unlinked_indices(labels: np.ndarray, index: int) -> np.ndarray:
    return index + 1 + np.flatnonzero(labels[index + 1 :] != labels[index])
