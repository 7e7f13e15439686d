"""Synthetic test corpora and pure-Python reference implementations of steps shared by several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import xxhash
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.literal import create_literal_df


class Prose(random.Random):
    """Generate random words with a very low chance of accidental duplicates."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices("abcdefghiklmnoprstuéñ", k=self.randint(3, 8)))
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, insertions or deletions applied."""
        words = text.split(" ")
        for _ in range(num_edits):
            pos, (num_removed, num_added) = self.randrange(len(words)), self.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            words[pos : pos + num_removed] = self.words(num_added)
        return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], tasks: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_literal_df(
        spark, list(enumerate(texts)), {"doc_id": "bigint", "text": "string"}
    ).repartition(tasks)


def by_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by `doc_id`, as scalars for one column or tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def simhash(features: Sequence[str]) -> int:
    hashes = [xxhash.xxh64_intdigest(feature.encode(), 42) for feature in features]
    return sum(
        (2 * sum(feature_hash >> bit & 1 for feature_hash in hashes) > len(hashes))
        << bit
        for bit in range(64)
    )


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest ID in its connected component by checking every pair."""
    roots = list(range(num_nodes))
    for left, right in combinations(range(num_nodes), 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
