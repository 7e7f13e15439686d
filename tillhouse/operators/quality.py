"""Data quality rules: named SQL conditions that each row must satisfy. A condition that evaluates to null fails."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.settings import Rules

EVALUATED_COUNT = "_judged"
VALID_COUNT = "_kept"


def passes_rules(rules: Rules) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return F.expr(
        " AND ".join(f"({condition})" for condition in rules.values()) or "true"
    )


def failed_rules(rules: Rules) -> list[Column]:
    """Return one column per rule, holding the rule name if the row fails it and null otherwise."""
    return [
        F.when(F.expr(f"({condition}) IS NOT TRUE"), name)
        for name, condition in rules.items()
    ]


def rule_metrics(rules: Rules, among: str = "true") -> list[Column]:
    """Build aggregates for `agg` or `observe`: evaluated rows, valid rows, and a pass count named after each rule."""
    in_scope = F.expr(among)
    pass_counts = (
        F.count_if(in_scope & F.expr(condition)).alias(name)
        for name, condition in rules.items()
    )
    return [
        F.count_if(in_scope).alias(EVALUATED_COUNT),
        F.count_if(in_scope & passes_rules(rules)).alias(VALID_COUNT),
        *pass_counts,
    ]


def rule_results(metrics: Mapping[str, int], rules: Rules) -> list[dict]:
    """Convert observed `rule_metrics` into pass and fail counts per rule."""
    return [
        {
            "name": name,
            "passed_records": metrics[name],
            "failed_records": metrics[EVALUATED_COUNT] - metrics[name],
        }
        for name in rules
    ]


def count_rule_results(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with its `passed_records` and `failed_records`, computed in a single scan."""
    pass_counts = df.agg(*rule_metrics(rules)).unpivot(
        EVALUATED_COUNT, list(rules), "rule_name", "passed_records"
    )
    failed_count = F.col(EVALUATED_COUNT) - F.col("passed_records")
    return pass_counts.select(
        "rule_name", "passed_records", failed_count.alias("failed_records")
    )
