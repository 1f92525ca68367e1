"""Byte-level BPE encoding and decoding, with the same results as the tokenizers library.

Each task processes its partition in chunks. Merges are applied to all distinct pre-tokens in a
chunk using one pair occurrence index (see :mod:`logtally.llm.merges`). Very large texts are split
across chunks at pre-token boundaries. No shuffle is required.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import ragged
from logtally.llm.batches import chunk_slices, text_column, with_computed_columns
from logtally.llm.merges import MergeTable
from logtally.llm.pretokens import split_into_spans, split_pretokens
from logtally.llm.words import Terms

# Each active merge rank adds per-chunk overhead, so use larger chunks than the default.
_ENCODE_SLAB_BYTES = 4 << 20
_SPAN_BYTES = 1 << 20

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BytePairVocabulary:
    """A byte-level BPE tokenizer, loaded from a ``.json`` file in the tokenizers library format."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        vocab = config["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        nonprintable_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
        char_to_byte |= {
            chr(code_point): byte
            for code_point, byte in enumerate(nonprintable_bytes, 0x100)
        }
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        )

        id_to_bytes = {
            token_id: content.encode() for content, token_id in self._specials.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        # The extra last entry is empty and is used to decode unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def split(self, texts: pa.Array) -> Terms:
        return split_pretokens(texts, self._specials)

    def encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """Return a list of token ids for each pre-token."""
        special_indices = pc.index_in(
            pretokens, pa.array(list(self._specials), pa.string())
        )
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        # Use a one-byte placeholder for each special token while merging, then substitute its id.
        data, offsets = ragged.from_bytes(pc.if_else(is_special, " ", pretokens))
        tokens, offsets = self._merges.apply(self._byte_ids[data], offsets)
        special_ids = np.array(list(self._specials.values()), np.int32)
        tokens[offsets[:-1][is_special]] = special_ids[
            special_indices.drop_null().to_numpy()
        ]
        return ragged.to_lists(tokens, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        spans, span_offsets = split_into_spans(texts, self._specials, _SPAN_BYTES)
        encoded = (
            self._encode_slab(spans[chunk])
            for chunk in chunk_slices(spans, _ENCODE_SLAB_BYTES)
        )
        ids, offsets = ragged.from_lists(ragged.concat_id_lists(encoded))
        return ids, offsets[span_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = ragged.from_bytes(self._spellings.take(lookup_ids))
        encoded = ragged.to_bytes(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def _encode_slab(self, spans: pa.Array) -> pa.Array:
        pretokens = self.split(spans)
        return ragged.to_lists(
            *pretokens.expand(self.encode_pretokens(pretokens.distinct))
        )


def encode(
    docs: DataFrame, vocabulary: BytePairVocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, binary little-endian unsigned 32-bit integers, as in
    training shards. No extra tokens are inserted, and special token strings in the text map to
    their ids. A null or empty text has no tokens. Every row is encoded independently, including
    duplicates, and existing columns with the same names are replaced.
    """

    def encode_chunk(texts: pa.Array) -> dict:
        ids, offsets = vocabulary.encode(texts)
        if packed:
            token_ids = ragged.to_bytes(ids.astype("<u4"), offsets)
        else:
            token_ids = ragged.to_lists(ids, offsets)
        return {"token_ids": token_ids, "n_tokens": np.diff(offsets)}

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_columns(
        docs, text_column(), encode_chunk, schema, _ENCODE_SLAB_BYTES
    )


def decode(rows: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode packed or unpacked ``token_ids``, adding or replacing the ``decoded`` column.

    Special tokens are included in the output. A null list decodes to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_chunk(token_ids: pa.Array) -> dict:
        if pa.types.is_list(token_ids.type):
            return {"decoded": vocabulary.decode(*ragged.from_lists(token_ids))}
        data, offsets = ragged.from_bytes(token_ids)
        if (offsets % 4).any():
            raise ValueError("packed token ids must take four bytes each")
        return {"decoded": vocabulary.decode(data.view("<u4"), offsets // 4)}

    return with_computed_columns(
        rows, F.col("token_ids"), decode_chunk, "decoded string"
    )


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
