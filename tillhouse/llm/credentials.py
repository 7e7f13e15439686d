"""Detect secrets in text and link the components of a credential, using only DataFrame operations.

A credential consists of an identifier, a secret and an endpoint. Strong matches are reported on their own. Weak matches
(a user name, short password or address) are reported only if a complementary match is nearby in the same scope: the
same paragraph, config file section or YAML document. Only match offsets are shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import KEY, corpus_job, with_doc_key, unpack_columns
from tillhouse.llm.expressions import let
from tillhouse.operators.lookup import Lookup
from tillhouse.sources.scratch import materialize

# For each role, the roles that a weak match can be linked to in order to be reported.
COMPLEMENTARY_ROLES = {
    "identifier": ("secret",),
    "secret": ("identifier", "endpoint"),
    "endpoint": ("secret",),
}

# Maximum gap between two linked matches, in code points.
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A rule that finds the leftmost, non-overlapping matches of `lead` followed by `value`.

    Both are Java regexes without capturing groups. The reported span covers only the value, and matches whose value is
    shorter than `min_length` are dropped. `clue` is a cheaper prefilter regex that every match must contain; texts
    without it are skipped.
    """

    kind: str
    role: str
    value: str
    lead: str = ""
    min_length: int = 1
    weak: bool = False
    clue: str = ""


def _build_assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


_WORD_START = "(?<![A-Za-z])"
_ANY_VALUE = r"""[^\s"',;]+"""

DETECTORS = (
    Detector(
        "assign",
        "secret",
        "[A-Za-z0-9+/_.=-]+",
        _build_assignment_pattern("password|passwd|secret|token|api_?key"),
        min_length=12,
        clue="[:=]",
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]+", min_length=18),
    Detector("hex", "secret", "[0-9a-f]{16,}"),
    Detector(
        "user",
        "identifier",
        _ANY_VALUE,
        _WORD_START
        + _build_assignment_pattern(
            "user(?:_?name|_?id)?|uid|login|account|client_?id|key_?id"
        ),
        weak=True,
        clue="[:=]",
    ),
    Detector("url_user", "identifier", r"[^\s:/@]++(?=:[^\s/@]++@)", "://", weak=True),
    Detector(
        "password",
        "secret",
        _ANY_VALUE,
        _WORD_START
        + _build_assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret|token|(?:access|secret|private|api)_?key"
        ),
        min_length=4,
        weak=True,
        clue="[:=]",
    ),
    Detector("url_password", "secret", r"[^\s/@]++(?=@)", r"://[^\s:/@]*+:", weak=True),
    Detector(
        "bare_key",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=\S{0,39}[A-Z])(?=\S{0,39}[a-z])(?=\S{0,39}[0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
        weak=True,
        clue="[0-9+/]",
    ),
    Detector(
        "url_host",
        "endpoint",
        r"[\w.-]*\w(?::\d{1,5})?",
        r"://(?:[^\s/@]++@)?",
        weak=True,
    ),
    Detector(
        "host",
        "endpoint",
        _ANY_VALUE,
        _WORD_START + _build_assignment_pattern("host(?:name)?|server"),
        weak=True,
        clue="[:=]",
    ),
    Detector(
        "socket",
        "endpoint",
        r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}:\d{1,5}",
        weak=True,
        clue=r":\d",
    ),
)

# A blank line, a [section] header or a --- separator.
_SCOPE_BREAK = Detector(
    "", "break", r"\n(?=[ \t\r]*+\n|\[[^\]\n]{1,80}\][ \t\r]*+\n|---)"
)

_SPANS_SCHEMA = """array<struct<
    kind: string, role: string, start: long, end: long, weak: boolean, linked: boolean, match_start: long
>>"""


def with_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Scan each document's full text and add a `secrets` array, sorted by start offset and then by detector order.

    Each entry has a `kind`, a `role`, a `start` and exclusive `end` (zero-based code point offsets), a `weak` flag, and
    a `linked` flag that is set if it is linked to a non-overlapping complementary match. A weak match is dropped if it
    is unlinked or a strong match has the same span. Null or empty text yields an empty array. See
    `tillhouse.llm.documents` for the handling of null ids, duplicate rows, other columns and empty tables.

    `start` is the offset of the value. The full match, including a prefix such as `token=`, begins at `match_start`.
    """
    joined_df = _build_secrets_lookup(docs, detectors, reach).join(
        with_doc_key(docs), "left"
    )
    return unpack_columns(
        joined_df, secrets=F.coalesce("secrets", F.array().cast(_SPANS_SCHEMA))
    )


@corpus_job
def _build_secrets_lookup(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> Lookup:
    matches_df = _with_links(materialize(_find_scoped_matches(docs, detectors)), reach)
    span = F.struct(
        "kind", "role", "start", "end", "weak", "linked", "match_start"
    ).alias("span")
    sorted_matches = F.sort_array(F.collect_list(F.struct("start", "rank", span)))
    reported_df = matches_df.filter("NOT weak OR (linked AND NOT shadowed)")
    return Lookup(
        reported_df.groupBy(*KEY).agg(sorted_matches["span"].alias("secrets")), *KEY
    )


def _with_links(matches_df: DataFrame, reach: int) -> DataFrame:
    """Add `linked` by range-joining each match's boundaries to the intervals before and after complementary matches.

    Offsets are bucketed into bins as wide as an interval, so an interval covers the end of one bin and the start of the
    next. The intervals in a bin therefore merge into two, which bounds the join fan-out however dense the scope is.
    """
    bin_size = reach + 1
    join_keys = [*KEY, "scope", "role", "side", "cell"]
    linkable_roles = F.array(
        *(
            F.when(F.col("role").isin(*complements), role)
            for role, complements in COMPLEMENTARY_ROLES.items()
        )
    )
    intervals_expr = f"stack(2, 'after', end, end + {reach}, 'before', start - {reach}, start) AS (side, low, high)"
    bins_expr = f"posexplode(sequence(floor(low / {bin_size}), floor(high / {bin_size}))) AS (spills_over, cell)"
    intervals_df = (
        matches_df.withColumn("role", F.explode(F.array_compact(linkable_roles)))
        .selectExpr("*", intervals_expr)
        .selectExpr("*", bins_expr)
    )
    merged_df = intervals_df.groupBy(*join_keys, "spills_over").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )

    boundaries_df = matches_df.selectExpr(
        "*", "stack(2, 'after', start, 'before', end) AS (side, point)"
    )
    joined_df = boundaries_df.withColumn(
        "cell", F.floor(F.col("point") / bin_size)
    ).join(merged_df, join_keys, "left")
    return joined_df.groupBy(*matches_df.columns).agg(
        F.expr("count_if(point BETWEEN low AND high) > 0 AS linked")
    )


def _find_scoped_matches(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match, with its span and `scope` index."""
    text = F.col("text")
    candidates = F.concat(
        *(
            _extract_matches(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    with_breaks = let(
        candidates,
        lambda matches: F.when(
            F.size(matches) > 0,
            F.concat(matches, _extract_matches(text, _SCOPE_BREAK, -1)),
        ),
    )
    matched_docs_df = with_doc_key(docs).select(
        *KEY, F.explode(F.array_compact(F.array(with_breaks))).alias("matches")
    )
    matches_df = matched_docs_df.dropDuplicates(KEY).select(*KEY, F.inline("matches"))

    end = F.sum("advance").over(Window.partitionBy(*KEY, "rank").orderBy("number"))
    start_columns = {
        "start": F.expr("end - length"),
        "match_start": F.expr("end - match_length"),
    }
    spans_df = (
        matches_df.withColumn("end", end)
        .withColumns(start_columns)
        .filter("length >= min_length")
    )
    scope = F.count_if(F.col("role") == "break").over(
        Window.partitionBy(*KEY).orderBy("start")
    )
    has_strong_match = F.bool_or(~F.col("weak")).over(
        Window.partitionBy(*KEY, "start", "end")
    )
    scoped_df = spans_df.withColumns(
        {"scope": scope, "shadowed": has_strong_match}
    ).filter("role <> 'break'")
    return scoped_df.select(
        *KEY,
        "scope",
        "rank",
        "kind",
        "role",
        "weak",
        "shadowed",
        "match_start",
        "start",
        "end",
    )


def _extract_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Extract each match with the text since the previous one, so that a running sum of lengths gives the offsets."""
    pattern = F.lit(rf"\G(?s:.*?)({detector.lead}({detector.value}))")
    metadata = {"rank": rank} | {
        name: getattr(detector, name) for name in ("kind", "role", "weak", "min_length")
    }

    def build_match_struct(match: Column, index: Column) -> Column:
        lengths = (
            F.length(match[str(n)]).alias(name)
            for n, name in enumerate(["advance", "match_length", "length"])
        )
        return F.struct(
            index.alias("number"),
            *lengths,
            *(F.lit(value).alias(name) for name, value in metadata.items()),
        )

    def search(input_text: Column) -> Column:
        return F.transform(
            F.arrays_zip(
                *(F.regexp_extract_all(input_text, pattern, n) for n in range(3))
            ),
            build_match_struct,
        )

    has_match = text.rlike(detector.clue) & text.rlike(
        f"{detector.lead}(?:{detector.value})"
    )
    return let(F.when(has_match, text).otherwise(""), search)
