"""Prediction by partial matching (Cleary and Witten, 1984) as a pretrained byte-level language model.

A byte is coded in the longest context in which it was observed. Each longer observed context costs an escape, and the
bytes it predicted are excluded from the next shorter context. Escape probabilities are estimated with method D
(Howard, 1993): for a context seen T times with D distinct successors, a byte seen n times has probability
(n - 1/2) / T, and the escape has probability D / 2T.

The trie is stored as a table with one row per node, so it need not fit on a single machine. A byte string is encoded
as an integer with a leading 1 followed by its bytes, so a node's context is `node >> 8`.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import flatten_binary_array, to_list_array
from tillhouse.llm.documents import corpus_job
from tillhouse.llm.scoring import (
    END_MARKER,
    LanguageModel,
    count_units,
    to_lowercase_bytes,
)
from tillhouse.operators.lookup import Lookup

DEFAULT_ORDER = 4

# The empty context backs off to a uniform distribution over the 256 byte values and the end marker.
_UNIFORM_PROBABILITY = 1 / 257


def train_ppm(docs: DataFrame, order: int = DEFAULT_ORDER) -> LanguageModel:
    """Train a PPM model on the UTF-8 bytes of each text, with A-Z lowercased and an end marker appended.

    Contexts have up to `order` bytes and are padded with end markers at the start of a text. Null and empty texts
    contribute only an end marker, duplicate rows are counted each time, and empty input yields a uniform model.
    """
    return ppm_model(build_trie(docs, order), order)


def ppm_model(trie: DataFrame, order: int = DEFAULT_ORDER) -> LanguageModel:
    """Create a language model from a `build_trie` table, which may have been saved and reloaded."""

    def score_unseen(df: DataFrame) -> DataFrame:
        suffixes = [
            _suffix_node(F.col("unit"), F.lit(length)) for length in range(1, order + 2)
        ]
        path_nodes = df.withColumn(
            "node",
            F.explode(
                F.array(*suffixes[:-1], *(-_context_node(node) for node in suffixes))
            ),
        )
        steps = Lookup(
            trie.filter(~_is_max_order(order)).select(
                "node", F.col("step").alias("log10p")
            ),
            "node",
        )
        return (
            steps.join(path_nodes)
            .drop("node")
            .unionByName(
                df.withColumn("log10p", F.lit(math.log10(_UNIFORM_PROBABILITY)))
            )
        )

    seen_ngrams = trie.filter(_is_max_order(order)).select(
        F.col("node").alias("unit"), "n", "log10p"
    )
    return LanguageModel(
        partial(bytes_in_context, order=order), seen_ngrams, score_unseen
    )


def bytes_in_context(texts: pa.Array, order: int) -> pa.Array:
    """Encode each byte and end marker of each text, together with its `order` preceding bytes, as a trie node."""
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(
            END_MARKER * order, to_lowercase_bytes(texts), END_MARKER, b""
        )
    )
    byte_windows = np.ndarray(len(data), ">u8", np.pad(data, (0, 7)), strides=(1,))
    nodes = (byte_windows >> np.uint64(8 * (7 - order))).view(np.int64) | 1 << 8 * (
        order + 1
    )
    in_bounds = np.ones(len(data), bool)
    in_bounds[(offsets[1:, None] - np.arange(1, order + 1)).ravel()] = False
    return to_list_array(nodes[in_bounds], offsets - order * np.arange(len(offsets)))


@corpus_job
def build_trie(docs: DataFrame, order: int = DEFAULT_ORDER) -> DataFrame:
    """Return one row per n-gram of up to `order` + 1 bytes, with its count `n` and the `log10p` of its last byte.

    Each context also has a backoff row, keyed by its negated node id. Summing `step` over the existing rows on a byte's
    path, from the empty context to the longest, gives its log probability minus the uniform log probability. This holds
    because a context only predicts bytes that its suffix also predicts, so exclusion reduces to one factor per context:
    its escape probability divided by the probability mass the shorter context leaves for other bytes.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    max_order_counts = count_units(
        docs, partial(bytes_in_context, order=order), "bigint"
    )
    suffixes = max_order_counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    )
    node = _suffix_node(F.col("unit"), F.col("length")).alias("node")
    counts = (
        suffixes.groupBy(node, "length")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", _context_node(F.col("node")))
    )

    # Skew is bounded: at most 256 rows share a context (the window key) or a next shorter suffix (the join key).
    context_window = Window.partitionBy("context")
    total = F.sum("n").over(context_window)
    probs = counts.withColumns(
        {
            "p": (F.col("n") - 0.5) / total,
            "escape": F.count("*").over(context_window) / 2 / total,
        }
    )
    lower_order_probs = probs.select(
        F.col("node").alias("shorter"), F.col("p").alias("shorter_p")
    )
    nodes = probs.withColumn(
        "shorter", _suffix_node(F.col("node"), F.col("length") - 1)
    )
    nodes = nodes.join(lower_order_probs, "shorter", "left").fillna(
        _UNIFORM_PROBABILITY, "shorter_p"
    )
    nodes = nodes.withColumn(
        "backoff",
        F.log10(F.col("escape") / (1 - F.sum("shorter_p").over(context_window))),
    )
    flagged_nodes = nodes.withColumn(
        "leads", F.col("node") == F.min("node").over(context_window)
    )
    stack_args = "node, n, log10(p), log10(p / shorter_p) - backoff, if(leads, -context, NULL), NULL, NULL, backoff"
    return flagged_nodes.selectExpr(
        f"stack(2, {stack_args}) AS (node, n, log10p, step)"
    ).filter("node IS NOT NULL")


def _suffix_node(node: Column, length: Column) -> Column:
    leading_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return node.bitwiseAND(leading_bit - 1) + leading_bit


def _context_node(node: Column) -> Column:
    return F.shiftright(node, 8)


def _is_max_order(order: int) -> Column:
    return F.col("node") >= 1 << 8 * (order + 1)
