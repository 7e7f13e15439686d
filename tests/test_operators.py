from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.awkward import JSON_INJECTION_SUFFIXES
from tests.building import collect_row_counts, create_df, collect_rows
from tillhouse.operators.graphs import connected_components, shortest_paths
from tillhouse.operators.groups import with_group_minimum, with_group_size
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import BROADCAST_LIMIT_KEY, Lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.payloads import READABLE_COLUMN, with_json_fields
from tillhouse.operators.quality import failed_rules, count_rule_results, passes_rules

FIELDS = {
    "id": "string",
    "units": "int",
    "price": "double",
    "pack": "struct<size: int, tags: array<string>>",
}
RULES = {"positive": "n > 0", "named": "name IS NOT NULL"}


def parse_json_texts(spark, texts):
    return with_json_fields(
        create_df(spark, "text string", [(text,) for text in texts]), "text", FIELDS
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    texts = (
        '{"id": 17, "units": "2", "price": 3}',
        '{"units": {"id": "inner"}, "price": "3", "id": "x", "more": [1]}',
    )
    assert collect_rows(
        parse_json_texts(spark, texts), "id", "units", "price", READABLE_COLUMN
    ) == [
        ("17", None, 3.0, True),
        ("x", None, None, True),
    ]


def test_all_fields_are_null_unless_text_is_single_valid_json_object(spark):
    valid = '{"id": "a}", "units": 2, "pack": {"size": 6, "tags": ["x", "y"]}, "price": 1.5}'
    # Synthetic malformed input: the object truncated at every position, plus other nearly valid objects.
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [
        valid + "}",
        valid + " x",
        valid * 2,
        f"[{valid}]",
        valid.replace("6", "six"),
    ]
    malformed += ["{'id': 'a'}", "null", None, 'null,"_body":{"id":"a"}']
    malformed += [
        prefix + suffix
        for prefix in (valid, '{"id": "a"}')
        for suffix in JSON_INJECTION_SUFFIXES
    ]
    assert set(
        collect_rows(parse_json_texts(spark, malformed), *FIELDS, READABLE_COLUMN)
    ) == {(None, None, None, None, False)}
    assert collect_rows(
        parse_json_texts(spark, [f" {valid}\n"]), "id", READABLE_COLUMN
    ) == [("a}", True)]


def test_rule_evaluating_to_null_counts_as_failed(spark):
    df = create_df(spark, "n int, name string", [(1, "a"), (0, "b"), (None, None)])
    assert collect_rows(df.filter(passes_rules(RULES))) == [(1, "a")]
    assert collect_rows(df.select(failed_rules(RULES)).toDF(*RULES)) == [
        (None, None),
        ("positive", None),
        tuple(RULES),
    ]
    assert collect_row_counts(count_rule_results(df, RULES)) == collect_row_counts(
        [("positive", 1, 2), ("named", 2, 1)]
    )
    assert df.filter(passes_rules({})).count() == 3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", [10, 10_000])
def test_lookup_matches_plain_join_above_and_below_broadcast_limit(
    spark, configure, how, limit
):
    configure({BROADCAST_LIMIT_KEY: str(limit)})
    rows = [("hot", 1)] * 50 + [("twice", 2), (None, 3), ("unknown", 4)]
    df = create_df(spark, "key string, n int", rows).repartition(6)
    lookup_df = create_df(
        spark,
        "key string, value string",
        [("hot", "a"), ("twice", "b"), ("twice", None), (None, "c")],
    )
    lookup = Lookup(lookup_df, "key")
    assert lookup.fits_broadcast == (limit > 10)
    assert collect_row_counts(
        lookup.join(df, how, sample=lambda: df)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


def test_large_lookup_distributes_identical_rows_across_partitions(
    spark, configure, many_tasks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(0, 3200, numPartitions=32).select(
        (F.col("id") * 0).alias("id")
    )
    partition_counts = (
        Lookup(spark.range(5), "id")
        .join(skewed_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) <= 3200 / 3


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    versions = [("old", "a", 1), (None, "a", 2), ("x", "a", None), ("y", None, None)]
    df = create_df(spark, "v string, key string, t int", versions)
    assert collect_row_counts(latest_per_key(df, ["key"], ["t"])) == collect_row_counts(
        [(None, "a", 2), ("y", None, None)]
    )


def test_ordered_groups_match_sequential_reference(spark, many_tasks):
    rng = random.Random(1)
    keys = ["hot"] * 600 + [f"k{rng.randrange(40)}" for _ in range(200)]
    rows = sorted(
        (key, t, rng.randrange(-2, 5), t if rng.random() < 0.01 else None)
        for t, key in enumerate(keys)
    )
    expected = []
    for _, members in groupby(rows, lambda row: row[0]):
        group = list(members)
        for row_number, (row, running_total) in enumerate(
            zip(group, accumulate(row[2] for row in group)), 1
        ):
            next_value = next(
                (other[3] for other in group[row_number:] if other[3] is not None), None
            )
            expected.append((*row, running_total, row_number, next_value))

    groups = OrderedGroups.of(
        create_df(spark, "key string, t int, n int, rare int", rows[::-1]),
        ["key"],
        ["t"],
    )
    groups = (
        groups.with_running_total("running", F.col("n"))
        .with_row_number("place")
        .with_next("later", F.col("rare"))
    )
    assert collect_row_counts(groups.rows) == collect_row_counts(expected)
    assert groups.blocked.filter("key = 'hot'").select("_block").distinct().count() >= 5


def test_group_aggregates_are_added_to_every_row(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 4000, 'hot', string(id DIV 2)) AS key", "id"
    )
    result_df = with_group_size(
        with_group_minimum(df, ["key"], "id", "lowest"), ["key"], "id", "size"
    )
    expected = [(n, 0, 4000) if n < 4000 else (n, n // 2 * 2, 2) for n in range(5000)]
    assert collect_row_counts(result_df, "id", "lowest", "size") == collect_row_counts(
        expected
    )


def compute_hop_counts(start, edges) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, hops = {start: 0}, {start}, 0
    while (
        frontier := {target for node in frontier for target in adjacency[node]}
        - distances.keys()
    ):
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize(("links_per_task", "limit"), [(50, 10), (1000, 100_000)])
def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, monkeypatch, configure, links_per_task, limit
):
    monkeypatch.setattr("tillhouse.operators.graphs.LINKS_PER_TASK", links_per_task)
    configure({BROADCAST_LIMIT_KEY: str(limit)})
    rng = random.Random(2)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(200, 300)), (500, 500)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(compute_hop_counts(node, undirected_edges))
        for node, _ in undirected_edges
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert collect_row_counts(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == collect_row_counts(expected)


@pytest.mark.parametrize("length", [1, 8, 21])
def test_shortest_paths_on_chain_with_cycles_and_shortcuts(spark, length):
    edges = (
        [(n, n + 1) for n in range(length)]
        + [(0, 0), (0, 1)]
        + [(15, 12), (10, 14)] * (length > 8)
    )
    expected = [
        (a, b, hops)
        for a in range(length)
        for b, hops in compute_hop_counts(a, edges).items()
        if hops
    ]
    assert collect_row_counts(
        shortest_paths(create_df(spark, "a int, b int", [*edges, (None, 1)]))
    ) == collect_row_counts(expected)
