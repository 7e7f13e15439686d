"""Document scoring with count-based language models of any size, plus a baseline word unigram model.

Models are stored as DataFrames. A size-limited set of the most frequent units is broadcast, which scores most of each
text map-side. The remaining rare units are joined against the full table, so scores reflect the entire model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    limit_arrow_batch_size,
    get_list_offsets,
    to_list_array,
    broadcast_with_code,
    sliced_udf,
    iter_array_slices,
    to_struct_array,
)
from tillhouse.llm.documents import (
    KEY,
    corpus_job,
    with_doc_key,
    text_of,
    unpack_columns,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.sources.scratch import materialize

# Size limit for the broadcast part of a model. Each unit is estimated as its byte length plus a fixed overhead.
HEAD_BYTES = 32 << 20

_OVERHEAD_BYTES = {"bigint": 24, "binary": 96}
_COUNTS_HELD = 1 << 20

# This byte never occurs in UTF-8, so it cannot collide with a real word.
END_MARKER = b"\xff"


@dataclass(frozen=True)
class LanguageModel:
    """A language model in which a text's log probability is the sum over its units.

    `units` tokenizes an Arrow array of texts into non-empty lists of units. `seen` contains every `unit` in the
    training corpus with its count `n` and its `log10p`. `unseen` adds `log10p` to rows with an out-of-vocabulary
    `unit`, and may split the value across multiple rows.
    """

    units: Callable[[pa.Array], pa.Array]
    seen: DataFrame
    unseen: Callable[[DataFrame], DataFrame]


def with_scores(docs: DataFrame, **models: LanguageModel) -> DataFrame:
    """Add one struct column per named model, with the text's `log10p`, `n_units` and `n_known` (in-vocabulary units).

    Texts are scored in full; a null or empty text consists of just the end marker. Every row is preserved and scored
    on its own text, even if its id is null or duplicated. See `tillhouse.llm.documents` for how other columns and
    empty tables are handled.
    """
    scored_df = with_doc_key(docs)
    for i, model in enumerate(models.values()):
        score = F.struct("log10p", "n_units", "n_known").alias(f"score{i}")
        scored_df = scored_df.join(
            _score_documents(docs, model).select(*KEY, score), KEY, "left"
        )
    return unpack_columns(
        scored_df, **{name: F.col(f"score{i}") for i, name in enumerate(models)}
    )


@corpus_job
def count_units(
    docs: DataFrame, units: Callable[[pa.Array], pa.Array], unit_type: str
) -> DataFrame:
    """Return each `unit` with its corpus count `n`, pre-aggregating in a bounded buffer before the shuffle."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> pa.StructArray:
        combined = pa.concat_arrays(partial_counts)
        encoded = combined.field("values").dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), combined.field("counts").to_numpy()
        )
        return to_struct_array(
            values=encoded.dictionary, counts=counts.astype(np.int64)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.StructArray] = []
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_array_slices(batch["text"])
        ):
            buffer.append(units(texts).flatten().value_counts())
            if sum(map(len, buffer[1:])) > _COUNTS_HELD:
                buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _COUNTS_HELD:
                yield pa.record_batch(buffer.pop(0).flatten(), ["unit", "n"])
        if buffer:
            yield pa.record_batch(merge_counts(buffer).flatten(), ["unit", "n"])

    limit_arrow_batch_size(docs.sparkSession)
    counts_df = docs.select(text_of("text").alias("text")).mapInArrow(
        count_partition, f"unit {unit_type}, n long"
    )
    return counts_df.groupBy("unit").agg(F.sum("n").alias("n"))


def to_lowercase_bytes(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts).cast(pa.binary())


def words_and_end(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z, split each text on ASCII whitespace and append `END_MARKER`."""
    terminated = pc.binary_join_element_wise(
        to_lowercase_bytes(texts), END_MARKER, b" "
    ).view(pa.string())
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return to_list_array(words.flatten().view(pa.binary()), get_list_offsets(words))


def train_unigram(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Train a word unigram model with additive smoothing. All unknown words share one extra vocabulary entry."""
    counts_df = count_units(docs, words_and_end, "binary")
    token_count, vocab_size = counts_df.agg(
        F.zeroifnull(F.sum("n")), F.count("*")
    ).first()
    smoothed_total = token_count + smoothing * (vocab_size + 1)
    vocab_df = counts_df.withColumn(
        "log10p", F.log10((F.col("n") + smoothing) / smoothed_total)
    )
    unknown_log10p = F.lit(math.log10(smoothing / smoothed_total))
    return LanguageModel(
        words_and_end, vocab_df, lambda df: df.withColumn("log10p", unknown_log10p)
    )


@corpus_job
def _score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    partial_scores_df = materialize(
        _score_frequent_units(docs, model).dropDuplicates(KEY)
    )
    rare_df = partial_scores_df.select(*KEY, F.explode("rare").alias("unit"))
    rare_scores_df = materialize(
        Lookup(model.seen.select("unit", "log10p"), "unit").join(rare_df, "left")
    )
    unseen_scores_df = model.unseen(
        rare_scores_df.where("log10p IS NULL").drop("log10p")
    )
    terms_df = (
        partial_scores_df.selectExpr(
            *KEY, "log10p", "n_units", "n_units - size(rare) AS n_known"
        )
        .union(
            rare_scores_df.where("log10p IS NOT NULL").selectExpr(
                *KEY, "log10p", "0", "1"
            )
        )
        .union(unseen_scores_df.selectExpr(*KEY, "log10p", "0", "0"))
    )
    # Sum in fixed point so the result does not depend on row order.
    exact_sum = F.sum(F.floor(F.col("log10p") * 2**30 + 0.5)) / 2**30
    return terms_df.groupBy(*KEY).agg(
        exact_sum.alias("log10p"), *(F.sum(c).alias(c) for c in ("n_units", "n_known"))
    )


def _score_frequent_units(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's partial `log10p` over the frequent units, along with its unscored `rare` units."""
    limit_arrow_batch_size(docs.sparkSession)
    units = model.units
    unit_type = model.seen.schema["unit"].dataType.simpleString()
    frequent = _select_most_frequent(model.seen, _OVERHEAD_BYTES[unit_type]).toArrow()
    vocab_bc = broadcast_with_code(
        docs.sparkSession,
        (
            pd.Index(frequent["unit"].to_numpy()),
            np.append(frequent["log10p"].to_numpy(), 0.0),
        ),
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        index, log10p = vocab_bc.value
        unit_lists = units(texts)
        flat_units = unit_lists.flatten()
        offsets = get_list_offsets(unit_lists)
        encoded = flat_units.dictionary_encode()
        unit_ids = index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))[
            encoded.indices.to_numpy()
        ]
        rare_indices = np.flatnonzero(unit_ids < 0)
        rare = to_list_array(
            flat_units.take(rare_indices), np.searchsorted(rare_indices, offsets)
        )
        return to_struct_array(
            log10p=np.add.reduceat(log10p[unit_ids], offsets[:-1]),
            n_units=np.diff(offsets),
            rare=rare,
        )

    score_udf = sliced_udf(
        score_batch, f"struct<log10p: double, n_units: long, rare: array<{unit_type}>>"
    )
    return (
        with_doc_key(docs)
        .select(*KEY, score_udf("text").alias("scored"))
        .select(*KEY, "scored.*")
    )


def _select_most_frequent(vocab_df: DataFrame, overhead_bytes: int) -> DataFrame:
    """Select the most frequent units that fit in `HEAD_BYTES`, in whole log-frequency levels (at most 256 exist)."""
    binned_df = vocab_df.withColumn("level", F.floor(4 * F.log2("n")))
    size = F.sum(F.octet_length(F.col("unit").cast("string")) + overhead_bytes)
    levels = sorted(binned_df.groupBy("level").agg(size).collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in levels)
    top_levels = [
        level
        for (level, _), total in zip(levels, cumulative_sizes, strict=True)
        if total <= HEAD_BYTES
    ]
    return binned_df.where(F.col("level").isin(top_levels)).select("unit", "log10p")
