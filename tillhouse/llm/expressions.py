"""Column expressions for text and word arrays. Each runs in time linear in the length of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in a lambda or filter, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def word_shingles(words: Column, shingle_size: int) -> Column:
    """Return all space-joined shingles of `shingle_size` words, or an empty array if there are too few words.

    `words` must be bound with `let`.
    """
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (shingle_size - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + n] for n in range(1, shingle_size))
        ),
    )


def count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, condition))
