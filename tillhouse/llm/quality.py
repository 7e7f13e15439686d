"""Heuristic quality filtering. Threshold rules compile into a single projection with no Python UDFs.

The metrics follow Rae et al., "Scaling Language Models" (2021). Words are delimited by ASCII whitespace, and blank
lines are not counted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import pack_columns, text_of, unpack_columns
from tillhouse.llm.expressions import count_where, let, word_shingles, split_words

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at or from have not you we
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par au sur pas avec il ne
    de la que el en y a los se del las un por con no una su para es al lo como
    """.split())

REPEAT_WINDOW = 5

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator) columns. The ratio is null when the denominator is zero.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on one of `COUNT_METRICS` or `RATIO_METRICS`, for texts of at least `from_words` words."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in (*COUNT_METRICS, *RATIO_METRICS):
            raise ValueError(
                f"rule {self.name} names the unknown measure {self.measure}"
            )


DEFAULT_THRESHOLDS = (
    Threshold("too_short", "n_words", least=10),
    Threshold("repeated_phrases", "repeat_word_share", most=0.2),
    Threshold("odd_word_length", "mean_word_length", least=2, most=12),
    Threshold("symbols", "symbols_per_word", most=0.1),
    Threshold("shouting", "capital_share", most=0.4),
    # Short texts are exempt because a few sentences of good prose may contain no stop words.
    Threshold("no_stop_words", "stop_word_share", least=0.02, from_words=50),
    # Lenient enough to keep a short article whose header and footer are the same line.
    Threshold("repeated_lines", "dup_line_share", most=0.5),
    Threshold("bullet_list", "bullet_line_share", most=0.9),
    Threshold("teasers", "ellipsis_line_share", most=0.3),
)


def with_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add `COUNT_METRICS` and `RATIO_METRICS` for each `text`, plus `failed_rules` and `kept` (true if none failed).

    `n_dup_lines` counts duplicates of earlier lines, and `n_repeat_words` counts words covered by repeated 5-grams.
    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null and empty texts have zero
    counts and null ratios, and a null ratio never fails a rule. Thresholds are inclusive.
    See `tillhouse.llm.documents` for the handling of other columns and empty tables.
    """
    text = F.col("text")
    tokenized = F.struct(
        split_words(text).alias("words"), _non_blank_lines(text).alias("lines")
    )
    # A generator expression ensures the counts are computed only once, regardless of downstream filters.
    counts = F.inline(
        F.transform(
            F.array(tokenized),
            lambda doc: _count_metrics(text, doc["words"], doc["lines"], stop_words),
        )
    )
    docs_with_counts = pack_columns(docs, text=text_of("text")).select("row", counts)
    metrics = {name: F.col(name) for name in COUNT_METRICS} | {
        name: F.try_divide(*operands) for name, operands in RATIO_METRICS.items()
    }
    violations = [
        F.when(_violates_threshold(rule, metrics[rule.measure]), rule.name)
        for rule in thresholds
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return unpack_columns(
        docs_with_counts,
        **metrics,
        failed_rules=failed_rules,
        kept=F.size(failed_rules) == 0,
    )


def filter_by_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the rows that pass `with_quality`, unchanged. Null and empty texts fail the default `too_short` rule."""
    return unpack_columns(
        with_quality(pack_columns(docs, text=F.col("text")), thresholds).filter("kept")
    )


def _violates_threshold(rule: Threshold, value: Column) -> Column:
    below_min = F.lit(False) if rule.least is None else value < rule.least
    above_max = F.lit(False) if rule.most is None else value > rule.most
    return (F.col("n_words") >= rule.from_words) & (below_min | above_max)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_matching_chars(text, "[#*$%&|<>]"),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
        "n_stop_words": count_where(words, lambda word: word.isin(stop_word_variants)),
        "n_repeat_words": let(
            word_shingles(words, REPEAT_WINDOW), _count_words_in_repeats
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_where(
            lines, lambda line: F.left(F.ltrim(line), F.lit(2)).isin("- ", "* ", "• ")
        ),
        "n_ellipsis_lines": count_where(
            lines, lambda line: _ends_with_ellipsis(F.rtrim(line, F.lit(" \r")))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, character_class, ""))


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words covered by duplicate windows, found by sorting. Most texts have no duplicates and skip the sort."""
    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("words"), i.alias("at"))
    )
    n_covered = let(
        F.sort_array(
            let(F.sort_array(indexed_windows), _filter_repeated_windows)["at"]
        ),
        _count_covered_words,
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)


def _filter_repeated_windows(ordered: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
        )

    return F.filter(ordered, has_duplicate)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
