"""Contract tests that run every document operator and pipeline stage on edge-case input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import collect_row_counts, create_df
from tests.llm.corpora import Prose
from tillhouse.llm.credentials import with_secrets
from tillhouse.llm.decontamination import with_leaks
from tillhouse.llm.fuzzy_lines import dedup_lines
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.passages import dedup_passages
from tillhouse.llm.ppm import train_ppm
from tillhouse.llm.quality import with_quality
from tillhouse.llm.queries import round_trip
from tillhouse.llm.scoring import with_scores

ONE, TWO, THREE = (
    " the ".join(Prose(seed).text(4) for seed in range(start, start + 14))
    for start in (0, 20, 40)
)
# Append a dummy secret.
ONE += " token=made-up-for-the-test"

MAX_DOC_ID = 2**63 - 1
ROWS = [
    (-5, ONE),
    (-5, ONE),
    (-5, TWO),
    (None, ONE),
    (None, THREE),
    (MAX_DOC_ID, THREE),
    (7, None),
    (8, ""),
    (None, None),
]
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "found",
    "cut",
    "fingerprint",
    "spans",
    "ids",
    "numbers",
    "first",
    "a.b",
    "score0",
]


def leaks_of_one(docs):
    return with_leaks(
        docs, create_df(docs.sparkSession, "item_id long, text string", [(1, ONE)] * 2)
    )


# Name -> (operator, SQL metric on its output, one flag per input row: 1 if the metric should be positive).
OPERATORS = {
    "lines": (dedup_lines, "n_removed", "000110000"),
    "passages": (dedup_passages, "n_removed", "000110000"),
    "leaks": (leaks_of_one, "n_hit", "110100000"),
    "quality": (with_quality, "int(kept)", "111111000"),
    "secrets": (with_secrets, "size(secrets)", "110100000"),
    "scores": (
        lambda docs: with_scores(docs, score=train_ppm(docs)),
        "score.n_known - 1",
        "111111000",
    ),
    "tokens": (round_trip, "n_tokens", "111111000"),
}


@pytest.fixture
def docs(spark):
    df = create_df(
        spark,
        "doc_id long, text string, place int",
        [(*row, i) for i, row in enumerate(ROWS)],
    )
    overwritten_columns = {"N_Words": F.lit("old"), "n_chars": F.lit(None).cast("long")}
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")) | overwritten_columns
    ).repartition(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_unrelated_columns(docs, name):
    operator, metric_expr, expected = OPERATORS[name]
    result_df = operator(docs)
    rows = sorted(
        result_df.withColumn("measured", F.expr(metric_expr)).collect(),
        key=lambda row: row.place,
    )
    assert (
        "".join(str(int(row.measured > 0)) for row in rows) == expected
        and rows[0].measured == rows[1].measured
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    empty_df = operator(docs.filter("place < 0"))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_component_id_is_smallest_non_null_doc_id(spark, docs):
    assert collect_row_counts(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "is_first"
    ) == collect_row_counts(
        [
            (-5, -5, True),
            (-5, -5, True),
            (None, -5, False),
            (None, MAX_DOC_ID, False),
            (MAX_DOC_ID, MAX_DOC_ID, True),
        ]
        + [(7, 7, True), (8, 7, False), (None, 7, False)]
    )
    assert find_near_duplicate_groups(docs.filter("place < 0")).collect() == []


@pytest.mark.parametrize(("number", "kept"), list(enumerate([6, 7, 4, 9, 9])))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_archive, docs, number, kept
):
    _, stage = corpus_pipeline.STAGES[number]
    result_df, empty_df = (
        stage(spark, df, small_archive) for df in (docs, docs.filter("place < 0"))
    )
    assert len(result_df.collect()) == kept and empty_df.collect() == []
    assert (
        stage is corpus_pipeline.tokenize
        or result_df.dtypes == empty_df.dtypes == docs.dtypes
    )
