"""Detect and remove benchmark items from training text, in one pass over the corpus without a shuffle.

The normalised items are indexed in a generalised suffix automaton. Streaming a document's words through it gives the
longest match ending at each word. A match counts as a leak once it has `min_words` words or covers `item_coverage` of
an item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    limit_arrow_batch_size,
    expand_ranges,
    broadcast_with_code,
    sliced_udf,
    to_struct_array,
)
from tillhouse.llm.documents import pack_columns, text_of, unpack_columns
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.words import SPAN_REMOVAL_SCHEMA, SPANS_SCHEMA, Words
from tillhouse.sources.scratch import materialize

_MATCHES_SCHEMA = f"struct<{SPAN_REMOVAL_SCHEMA}, item_ids: array<string>>"
_UNKNOWN = -1
_BYTES_PER_ITEM = 16


@dataclass(frozen=True)
class ContaminationLimits:
    """Limits on a document's overlap with an item. By default, ten consecutive words or a whole item is a leak.

    An automaton uses about 100 times the size of its items in memory in each Python worker. A benchmark larger than
    `bytes_per_automaton` is sharded across several automata, which are applied sequentially with the same result.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    bytes_per_automaton: int = 4 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and item_coverage over 0 and at most 1"
            )

    def window(self, item_word_count: int) -> int:
        """Return the minimum number of consecutive words from an item that counts as a leak."""
        return min(
            self.min_words, math.ceil(round(self.item_coverage * item_word_count, 9))
        )


class BenchmarkIndex:
    """A suffix automaton over benchmark items that maps each state to the item windows (n-grams) ending there."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, limits: ContaminationLimits
    ) -> None:
        self.vocabulary: dict[bytes, int] = {}
        words = Words(texts)
        tokens = words.mapped(
            lambda word: self.vocabulary.setdefault(word, len(self.vocabulary)),
            np.int64,
        ).tolist()
        items = [
            (item_id, tokens[start:end])
            for item_id, (start, end) in zip(
                item_ids, pairwise(words.bounds), strict=True
            )
            if start < end
        ]
        self.automaton = SuffixAutomaton(item_tokens for _, item_tokens in items)

        # A (width, state) pair uniquely identifies an n-gram.
        self.items_of: dict[tuple[int, int], set[str | None]] = defaultdict(set)
        for item_id, item_tokens in items:
            width = limits.window(len(item_tokens))
            for state in self.automaton.windows(item_tokens, width):
                self.items_of[width, state].add(item_id)
        self.narrowest = min((width for width, _ in self.items_of), default=1)

        self.windows_at: list[tuple[tuple[int, int], ...]] = [()] * len(
            self.automaton.length
        )
        for window in self.items_of:
            self.windows_at[window[1]] += (window,)
        for state in self.automaton.shortest_first():
            self.windows_at[state] += self.windows_at[self.automaton.link[state]]

    def search(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set[str | None]]]:
        """Return the start and end offsets of all matching windows, and the matched item ids for each text."""
        tokens = np.append(
            words.mapped(lambda word: self.vocabulary.get(word, _UNKNOWN), np.int64),
            _UNKNOWN,
        )
        positions, candidate_tokens = self._worth_streaming(tokens, words.bounds)
        text_indices = words.text_of(positions).tolist()
        match_indices = []
        widths = []
        matched_windows = set()
        for i, (state, match_length) in enumerate(
            self.automaton.stream(candidate_tokens.tolist())
        ):
            for window in self.windows_at[state]:
                if match_length >= window[0]:
                    match_indices.append(i)
                    widths.append(window[0])
                    matched_windows.add((text_indices[i], window))
        item_ids_by_text = defaultdict(set)
        for text_index, window in matched_windows:
            item_ids_by_text[text_index] |= self.items_of[window]
        ends = positions[match_indices] + 1
        return ends - np.array(widths, np.int64), ends, item_ids_by_text

    def _worth_streaming(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and tokens of the runs that are long enough to contain a match.

        A match cannot cross an out-of-vocabulary word or a text boundary, so short runs between those are skipped.
        """
        in_vocabulary = tokens != _UNKNOWN
        continues_run = in_vocabulary & np.roll(in_vocabulary, 1)
        continues_run[offsets] = False
        starts = np.flatnonzero(in_vocabulary & ~continues_run)
        ends = np.flatnonzero(np.roll(in_vocabulary, 1) & ~continues_run)
        long_enough = ends - starts >= self.narrowest
        starts = starts[long_enough]
        ends = ends[long_enough] + 1
        positions = expand_ranges(starts, ends)
        candidate_tokens = tokens[positions]
        candidate_tokens[np.cumsum(ends - starts) - 1] = _UNKNOWN
        return positions, candidate_tokens


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Add `n_words`, `leaked_spans` (in words), `n_hit` (leaked word count), the matched `item_ids` and `clean_text`.

    `benchmark` has `item_id` and `text` columns. Matching ignores ASCII case, ASCII punctuation and whitespace. Item
    ids are returned as sorted, distinct strings. An item with a null id is removed but not listed, and an item with no
    words matches nothing. Each document is searched in full and independently, so duplicate rows and null ids are
    preserved. Null or empty text has no words and is left unchanged. An empty benchmark yields no matches. See
    `tillhouse.llm.documents` for the handling of other columns and empty tables.
    """
    matches_df = _search_indexes(
        pack_columns(docs, text=text_of("text")),
        list(_broadcast_indexes(benchmark, limits)),
    )
    return unpack_columns(
        matches_df,
        n_words=F.col("found.n_words"),
        n_hit=F.col("found.n_cut"),
        leaked_spans=F.col("found.spans"),
        item_ids=F.col("found.item_ids"),
        clean_text=F.coalesce("found.remainder", "row.text"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
    max_leaked_fraction: float = 0.5,
) -> DataFrame:
    """Remove the spans found by `with_leaks` from `text`. Rows without leaks, including edge cases, are unchanged.

    A document is dropped if more than `max_leaked_fraction` of its words are leaked, or if removing the spans joins
    the remaining words into a new leak.
    """
    indexes = list(_broadcast_indexes(benchmark, limits))
    matches_df = _search_indexes(pack_columns(docs, text=text_of("text")), indexes)
    within_limit_df = matches_df.filter(
        F.col("found.n_cut") <= F.col("found.n_words") * max_leaked_fraction
    )
    rescanned_df = _search_indexes(
        within_limit_df.select("row", F.col("found.remainder").alias("text")), indexes
    )
    return unpack_columns(
        rescanned_df.filter("found.n_cut = 0"), text=F.coalesce("text", "row.text")
    )


def _broadcast_indexes(
    benchmark: DataFrame, limits: ContaminationLimits
) -> Iterator[Broadcast[BenchmarkIndex]]:
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_of("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / limits.bytes_per_automaton)
    for shard_id in range(num_shards):
        shard = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).toArrow()
        yield broadcast_with_code(
            benchmark.sparkSession,
            BenchmarkIndex(
                shard["item_id"].to_pylist(), shard["text"].combine_chunks(), limits
            ),
        )


def _search_indexes(
    df: DataFrame, indexes: list[Broadcast[BenchmarkIndex]]
) -> DataFrame:
    """Search `text` with every index and add the combined matches as `found`.

    Materialising between passes keeps only one automaton in memory per worker.
    """
    limit_arrow_batch_size(df.sparkSession)
    first_index, *remaining_indexes = indexes
    df = df.withColumn(
        "found",
        _accumulate_matches(
            first_index, F.array().cast(SPANS_SCHEMA), F.array().cast("array<string>")
        ),
    )
    for index in remaining_indexes:
        materialized_df = materialize(
            df.select("row", "text", "found.spans", "found.item_ids")
        )
        df = materialized_df.withColumn(
            "found", _accumulate_matches(index, F.col("spans"), F.col("item_ids"))
        )
    return df


def _accumulate_matches(
    index: Broadcast[BenchmarkIndex], previous_spans: Column, previous_item_ids: Column
) -> Column:
    def search_items(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        words = Words(texts)
        starts, ends, item_ids_by_text = index.value.search(words)
        previous_starts, previous_ends = words.located(spans)
        merged_ids = [
            sorted({*previous_ids, *item_ids_by_text.get(i, ())} - {None})
            for i, previous_ids in enumerate(item_ids.to_pylist())
        ]
        removal_fields = words.cut(
            np.concatenate([starts, previous_starts]),
            np.concatenate([ends, previous_ends]),
        )
        return to_struct_array(
            **removal_fields, item_ids=pa.array(merged_ids, pa.list_(pa.string()))
        )

    return sliced_udf(search_items, _MATCHES_SCHEMA)(
        "text", previous_spans, previous_item_ids
    )
