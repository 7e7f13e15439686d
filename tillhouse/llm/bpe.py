"""Byte-level BPE encoding and decoding with a given rank table.

Text is pre-tokenized into pieces with a regex. Within each piece, the adjacent pair whose concatenation has the lowest
rank is merged, leftmost first on ties, until no merges remain. A segment tree over the byte positions keeps that pair
at its root and each merge updates three leaves, so a piece of n bytes takes O(n log n) in the worst case.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Mapping
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    limit_arrow_batch_size,
    get_list_offsets,
    to_list_array,
    expand_ranges,
    broadcast_with_code,
    sliced_udf,
    slice_by_size,
    to_struct_array,
)
from tillhouse.llm.documents import pack_columns, text_of, unpack_columns
from tillhouse.sources.files import StoragePath
from tillhouse.sources.schemas import to_ddl

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Exclusive upper bound on ranks, which limits vocabulary size. Also the sentinel for a missing token or pair.
NO_RANK = 1 << 21

_ROUND_TRIP_FIELDS = {
    "token_ids": "array<int>",
    "n_tokens": "bigint",
    "ids_sha256": "string",
    "decoded": "binary",
}

_TEXT_BYTES_PER_BATCH = 2 << 20
_LEAVES_PER_BATCH = 1 << 17
_SEQUENTIAL_MERGE_THRESHOLD = 12


class Vocabulary:
    """A BPE vocabulary mapping tokens to ranks. All 256 bytes must have a rank so that any text can be encoded."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < NO_RANK for rank in ranks.values()
        ):
            raise ValueError(f"ranks must be distinct and lie from 0 to {NO_RANK - 1}")
        self.ranks = dict(ranks)
        self.splitter = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.merges = {
            ranks[token[:split]] * (NO_RANK + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self.merges), dtype=np.int64)
        self._merged = np.array([*self.merges.values(), NO_RANK])

    def pair_rank(self, left: int, right: int) -> int:
        return self.merges.get(left * (NO_RANK + 1) + right, NO_RANK)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left * (NO_RANK + 1) + right)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct piece in the batch is encoded only once."""
        splits = [
            self.splitter.findall(text.decode(errors="replace"))
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        pieces = pa.array(
            list(chain.from_iterable(splits)), pa.string()
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        return to_list_array(
            encoded.flatten(),
            get_list_offsets(encoded)[sizes_to_offsets([len(row) for row in splits])],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        data, token_offsets = flatten_binary_array(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        return to_binary_array(data, token_offsets[get_list_offsets(ids)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, storing each token id at its first byte. Pieces already in the vocabulary skip merging."""
        data, offsets = flatten_binary_array(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), NO_RANK, np.int32)
        ids[starts] = [
            self.ranks.get(piece, NO_RANK)
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        depths = np.where(ids[starts] == NO_RANK, np.frexp(sizes)[1], 0)
        for depth in np.unique(depths[depths > 0]).tolist():
            bucket = np.flatnonzero(depths == depth)
            for batch in (
                bucket[part]
                for part in slice_by_size(
                    np.full(len(bucket), 1 << depth), _LEAVES_PER_BATCH
                )
            ):
                positions = expand_ranges(starts[batch], offsets[batch + 1])
                in_piece = np.arange(1 << depth) < sizes[batch, None]
                padded_ids = np.full(in_piece.shape, NO_RANK)
                padded_ids[in_piece] = self.byte_ranks[data[positions]]
                _merge_rows(padded_ids, self)
                ids[positions] = padded_ids[in_piece]
        return to_list_array(
            ids[ids != NO_RANK], sizes_to_offsets(ids != NO_RANK)[offsets]
        )


def load_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file with a base64 token and its rank per line. Defaults to `DEFAULT_RANKS` in local $TOKENIZER_DIR."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
    )
    fields = StoragePath(spark, path).read_text().split()
    pairs = zip(fields[::2], fields[1::2], strict=True)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
    )


class _PairSegmentTrees:
    """Segment trees for multiple pieces, stored contiguously in flat arrays.

    Each piece has `width` positions (a power of two), of which at least the last is padding. Active positions form a
    circular doubly linked list through `after` and `before`. Each leaf stores rank * width + position for the pair
    starting there, so the minimum is the leftmost pair with the lowest rank.

    The methods accept either an array of piece indices (with NumPy functions) or one index (with scalar functions).
    """

    def __init__(
        self, width: int, arrays: list, rank: Callable, minimum: Callable
    ) -> None:
        self.width = width
        self.rank = rank
        self.minimum = minimum
        self.tree, self.ids, self.after, self.before = arrays

    def has_pair(self, piece):
        return self.tree[2 * self.width * piece + 1] < NO_RANK * self.width

    def merge_best(self, piece) -> None:
        base = self.width * piece
        merged_id, left = divmod(self.tree[2 * base + 1], self.width)
        right = self.after[base + left]
        prev_pos = self.before[base + left]
        next_pos = self.after[base + right]
        self.ids[base + left], self.ids[base + right] = merged_id, NO_RANK
        self.after[base + left], self.before[base + next_pos] = next_pos, left
        self._update(2 * base, right, NO_RANK)
        self._update(2 * base, left, self.rank(merged_id, self.ids[base + next_pos]))
        self._update(
            2 * base, prev_pos, self.rank(self.ids[base + prev_pos], merged_id)
        )

    def _update(self, tree_offset, position, rank) -> None:
        tree, minimum = self.tree, self.minimum
        node = self.width + position
        min_value = rank * self.width + position
        tree[tree_offset + node] = min_value
        for _ in range(self.width.bit_length() - 1):
            min_value = minimum(min_value, tree[tree_offset + (node ^ 1)])
            node = node >> 1
            tree[tree_offset + node] = min_value


def _merge_rows(padded_ids: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply BPE merges to each row in place: vectorized while many rows have pairs left, then sequentially."""
    num_pieces, width = padded_ids.shape
    ids = padded_ids.reshape(-1)
    positions = np.arange(width)
    tree = np.zeros((num_pieces, 2 * width), np.int64)
    tree[:, width:] = (
        vocabulary.pair_ranks(ids, np.roll(ids, -1)).reshape(padded_ids.shape) * width
        + positions
    )
    for level in (width >> height for height in range(1, width.bit_length())):
        children = tree[:, 2 * level : 4 * level]
        tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    arrays = [
        tree.reshape(-1),
        ids,
        np.tile(np.roll(positions, -1), num_pieces),
        np.tile(np.roll(positions, 1), num_pieces),
    ]

    vectorized = _PairSegmentTrees(width, arrays, vocabulary.pair_ranks, np.minimum)
    pieces = np.arange(num_pieces)
    while (
        len(pieces := pieces[vectorized.has_pair(pieces)]) > _SEQUENTIAL_MERGE_THRESHOLD
    ):
        vectorized.merge_best(pieces)
    sequential = _PairSegmentTrees(
        width, [memoryview(array) for array in arrays], vocabulary.pair_rank, min
    )
    for piece in pieces.tolist():
        while sequential.has_pair(piece):
            sequential.merge_best(piece)


class Tokenizer:
    """A DataFrame tokenizer backed by a broadcast vocabulary.

    Each row is processed whole and independently, so duplicate rows and null ids are preserved. See
    `tillhouse.llm.documents` for how other columns and empty tables are handled.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        limit_arrow_batch_size(spark)
        self._vocabulary = broadcast_with_code(spark, vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` and `n_tokens` for `text`. Null or empty text has no tokens; there are no special tokens."""
        vocabulary = self._vocabulary

        def encode_texts(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        ids = sliced_udf(encode_texts, "array<int>", _TEXT_BYTES_PER_BATCH)(
            text_of("text")
        )
        return unpack_columns(
            pack_columns(docs, ids=ids),
            token_ids=F.col("ids"),
            n_tokens=F.size("ids").cast("long"),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into `decoded`. A null list yields empty bytes, and a null or unknown id yields U+FFFD."""
        vocabulary = self._vocabulary

        def decode_ids(ids: pa.Array) -> pa.Array:
            return vocabulary.value.decode(ids)

        return unpack_columns(
            pack_columns(df, decoded=sliced_udf(decode_ids, "binary")("token_ids")),
            decoded=F.col("decoded"),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like `encode` followed by `decode`, but with one Python worker per task. Also adds `ids_sha256`.

        `ids_sha256` is the hex digest of the ids as little-endian uint32, the format that trainers store them in.
        """
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            flat_ids = ids.flatten().to_numpy().astype("<u4")
            offsets = get_list_offsets(ids)
            digests = pa.array(
                [
                    hashlib.sha256(flat_ids[a:b]).hexdigest()
                    for a, b in pairwise(offsets)
                ],
                pa.string(),
            )
            decoded = vocabulary.value.decode(ids)
            return to_struct_array(
                token_ids=ids,
                n_tokens=np.diff(offsets),
                ids_sha256=digests,
                decoded=decoded,
            )

        result = sliced_udf(
            encode_and_decode,
            f"struct<{to_ddl(_ROUND_TRIP_FIELDS)}>",
            _TEXT_BYTES_PER_BATCH,
        )(text_of("text"))
        return unpack_columns(
            pack_columns(docs, trip=result),
            **{name: F.col("trip")[name] for name in _ROUND_TRIP_FIELDS},
        )
