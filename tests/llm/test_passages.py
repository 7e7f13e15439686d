from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import Prose, by_id, create_documents_df, plain_words
from tillhouse.llm.batches import deduplicate_and_group, map_groups, sliced_udf
from tillhouse.llm.compact_windows import PassageMatch, Shingles
from tillhouse.llm.passage_cells import find_similar_spans
from tillhouse.llm.passages import (
    _match_first_occurrences,
    _find_later_occurrences,
    dedup_passages,
)
from tillhouse.operators.lookup import BROADCAST_LIMIT_KEY
from tillhouse.sources.scratch import temporary_steps


def brute_force_duplicate_words(texts: list[str], least: float) -> list[set[int]]:
    """For each text, its words in 50-word passages that are at least so similar to one of an earlier text."""
    holders, repeated = defaultdict(set), []
    for words in map(plain_words, texts):
        shingles = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        passages = [frozenset(shingles[at : at + 46]) for at in range(len(words) - 49)]
        repeated.append(set())
        for at, own in enumerate(passages):
            earlier = {other for shingle in own for other in holders[shingle]}
            if any(len(own & other) >= least * len(own | other) for other in earlier):
                repeated[-1].update(range(at, at + 50))
        for own in passages:
            for shingle in own:
                holders[shingle].add(own)
    return repeated


def collect_removed_words(result) -> list[set[int]]:
    return [
        {at for start, end in spans for at in range(start, end)}
        for spans in by_id(result, "removed_spans")
    ]


def test_compact_windows_give_every_passage_its_min_hash_once():
    texts = [
        Prose(1).text(400),
        "too short",
        " ".join(["same"] * 3000),
        Prose(2).text(50),
    ]
    shingles = Shingles(pa.array(texts), PassageMatch())
    for text, own in shingles.windows():
        keys = own["key"].view(np.uint64)
        at_centres = shingles.hashes[shingles.words.bounds[text] + own["centre"]]
        odd = np.flatnonzero(at_centres % 2)[0]
        factor = np.uint64(
            int(keys[odd]) * pow(int(at_centres[odd]), -1, 2**64) % 2**64
        )
        for number, (first, last) in enumerate(
            zip(shingles.words.bounds, shingles.words.bounds[1:])
        ):
            hashed = shingles.hashes[first:last] * factor
            mine = np.flatnonzero(text == number)
            found = sorted(
                (at, keys[n])
                for n in mine
                for at in range(own["start"][n], own["end"][n])
            )
            assert found == [
                (at, hashed[at : at + 46].min()) for at in range(last - first - 49)
            ]
            assert len(mine) <= (last - first) / 15


@pytest.mark.parametrize("limit", [1, 1 << 24])
def test_finds_all_verbatim_and_nearly_all_similar_passages_and_nothing_else(
    spark, configure, limit
):
    configure({BROADCAST_LIMIT_KEY: str(limit)})
    prose = Prose(3)
    passages = [prose.text(prose.randint(45, 170)) for _ in range(12)]
    pieces = (
        passages
        + [prose.edited(passage, prose.randint(0, 3)) for passage in passages * 2]
        + passages[:1] * 25
    )
    texts = [
        f"{prose.text(prose.randint(1, 30))} {piece} {prose.text(prose.randint(1, 9))}"
        for piece in pieces
    ]
    prose.shuffle(texts)
    found = collect_removed_words(dedup_passages(create_documents_df(spark, texts)))
    verbatim = brute_force_duplicate_words(texts, 1.0)
    similar = brute_force_duplicate_words(texts, 0.8)
    assert all(
        exact <= own <= near for exact, own, near in zip(verbatim, found, similar)
    )
    assert (
        sum(map(len, found)) >= 0.98 * sum(map(len, similar)) > sum(map(len, verbatim))
    )


def test_a_copy_is_found_when_all_its_shingles_first_occur_elsewhere(spark):
    prose = Prose(4)
    passage = prose.words(60)
    scraps = [
        f"{prose.text(60)} {' '.join(passage[at : at + 30])} {prose.text(60)}"
        for at in [*range(31)] * 4
    ]
    result = dedup_passages(
        create_documents_df(spark, [*scraps, " ".join(passage), " ".join(passage)])
    )
    assert by_id(result, "n_removed", "source_ids") == [(0, [])] * 125 + [(60, [124])]


@pytest.mark.parametrize("first_tries", [0, 8])
def test_a_near_copy_is_found_when_its_shingles_first_occur_elsewhere(
    spark, monkeypatch, first_tries
):
    monkeypatch.setattr("tillhouse.llm.passage_cells.FIRST_TRIES", first_tries)
    prose, texts = Prose(6), []

    def changed(words: list[str], *places: int) -> str:
        return " ".join(
            prose.text(1) if at in places else word for at, word in enumerate(words)
        )

    for number in range(30):
        passage = prose.words(55)
        halves = [
            f"{prose.text(40)} {' '.join(half)} {prose.text(40)}"
            for half in (passage[:30], passage[25:])
        ]
        texts += [
            *(halves if number % 2 else [changed(passage, 15, 38)]),
            " ".join(passage),
            changed(passage, 27),
        ]
    similar = brute_force_duplicate_words(texts, 0.8)
    assert sum(map(len, similar)) == 30 * 55
    assert (
        collect_removed_words(dedup_passages(create_documents_df(spark, texts)))
        == similar
    )


def test_cuts_keep_the_rest_of_the_text_as_it_was(spark):
    prose = Prose(5)
    shared = prose.text(50)
    own = prose.text(70)
    long = prose.text(120_000)
    restyled = shared.replace(" ", ", ").replace("a", "A")
    texts = [
        shared,
        f"Öne two three four five six: {restyled}",
        f"{own} {own}",
        None,
        "",
        long,
        f"({long})",
    ]
    assert by_id(
        dedup_passages(create_documents_df(spark, texts)),
        "text",
        "n_words",
        "n_removed",
        "source_ids",
    ) == [
        (shared, 50, 0, []),
        ("Öne two three four five six: ", 56, 50, [0]),
        (f"{own} {own}", 140, 0, []),
        (None, 0, 0, []),
        ("", 0, 0, []),
        (long, 120_000, 0, []),
        ("(", 120_000, 120_000, [5]),
    ]


def test_a_crowd_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)

    def counting_udf(function, returns):
        def counted(*arrays):
            compared.add(len(arrays[0]))
            return function(*arrays)

        return sliced_udf(
            counted if function.__name__ == "compare_cells" else function, returns
        )

    monkeypatch.setattr("tillhouse.llm.passage_cells.sliced_udf", counting_udf)
    monkeypatch.setattr("tillhouse.llm.passage_cells.FIRST_TRIES", 0)
    prose = Prose(7)
    passage = prose.words(50)

    def changed(*places: int) -> str:
        return " ".join(
            prose.text(1) + "0" if at in places else word
            for at, word in enumerate(passage)
        )

    # The only source comes after many looser variants, so the search has to go past the earliest holders.
    looser = [changed(*prose.sample(range(4, 46, 5), 3)) for _ in range(80)]
    copies = [changed(prose.randrange(4, 46)) for _ in range(1200)]
    result = by_id(
        dedup_passages(create_documents_df(spark, [*looser, changed(), *copies])),
        "n_removed",
        "source_ids",
    )
    assert result[:81] == [(0, [])] * 81
    assert result[81:].count((50, [80])) >= 0.98 * len(copies)
    assert 0 < compared.value <= 350 * len(copies)


def test_passages_without_a_source_meet_one_holder_of_each_kind(spark, monkeypatch):
    handled = spark.sparkContext.accumulator(0)

    def counting(function):
        def counted(*arrays):
            handled.add(len(arrays[0]))
            return function(*arrays)

        return counted if function.__name__.startswith("compare_") else function

    monkeypatch.setattr(
        "tillhouse.llm.passage_cells.sliced_udf",
        lambda own, kind: sliced_udf(counting(own), kind),
    )
    monkeypatch.setattr(
        "tillhouse.llm.passage_cells.map_groups",
        lambda rows, keys, own, kind: map_groups(rows, keys, counting(own), kind),
    )
    monkeypatch.setattr("tillhouse.llm.passage_cells.FIRST_TRIES", 0)
    monkeypatch.setattr("tillhouse.llm.passage_cells._FIRST_WAVE", 2)
    monkeypatch.setattr("tillhouse.llm.passage_cells._CELLS_PER_TILE", 4)

    def cell(doc: int, shingles: list[int], asks: bool) -> tuple:
        padded = np.array(
            [
                *shingles,
                *range(1000 * (doc + 1), 1000 * (doc + 1) + 46 - len(shingles)),
            ],
            np.int64,
        )
        return (
            doc,
            -1,
            0,
            int(asks),
            padded.tobytes(),
            np.full(46, 46, np.int32).tobytes(),
        )

    # Two crowds have half of an asking passage each. Only the last document has a source, the one just before it.
    crowds = [
        cell(doc, [*range(100 * (doc % 2) + 1, 100 * (doc % 2) + 44)], False)
        for doc in range(1000)
    ]
    halves = [
        [*range(1 + 3 * n, 22 + 3 * n), *range(101 + 3 * m, 122 + 3 * m)]
        for n in range(7)
        for m in range(7)
    ]
    asking = [
        cell(doc, shingles, True)
        for doc, shingles in enumerate([*halves, halves[-1]], 1000)
    ]
    schema = (
        "doc long, variant int, start int, open long, shingles binary, sizes binary"
    )
    spans = find_similar_spans(
        spark.createDataFrame(crowds + asking, schema), PassageMatch()
    )
    assert spans.select("doc", "start", "end", "source_id").collect() == [
        (1049, 0, 50, 1048)
    ]
    assert 0 < handled.value <= 100 * len(asking)


def test_occurrences_are_shuffled_in_parcels_and_all_find_their_first(
    spark, monkeypatch
):
    shuffled = []

    def counting(rows, *arguments):
        shuffled.append(rows.count())
        return map_groups(rows, *arguments)

    monkeypatch.setattr("tillhouse.llm.passages.map_groups", counting)
    key = "xxhash64(if(id % 2 = 0, 0, id % 40000)) AS key"
    rows = spark.range(60_000, numPartitions=3).selectExpr(
        "id - 9 AS doc", "-7 AS variant", key, "int(id) AS start"
    )
    later = _find_later_occurrences(rows, lambda batches: batches, "start").select(
        "start", "first.start", "first.doc"
    )
    firsts = {at: at % 40_000 if at % 2 else 0 for at in range(60_000)}
    assert sorted(later.collect()) == [
        (at, first, first - 9) for at, first in firsts.items() if first < at
    ]
    assert shuffled[0] < 600


def test_the_windows_leave_the_disk_before_the_wider_search(spark):
    with temporary_steps() as steps:
        first = _match_first_occurrences(
            create_documents_df(spark, [Prose(8).text(60)] * 2), PassageMatch()
        )
        assert first.collect() == [
            (1, first.first().variant, [(0, 60)], [0], None, None)
        ]
        assert len(steps) == 1


@pytest.mark.parametrize("rows_per_batch", [1, 7, 1000])
def test_groups_stay_whole_across_batches(spark, configure, rows_per_batch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})

    def sizes(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, bounds = deduplicate_and_group(batch, ["key"], ["id"])
        return pa.record_batch(
            {"key": rows["key"].take(bounds[:-1]), "size": np.diff(bounds)}
        )

    rows = spark.range(100).selectExpr("id", "floor(sqrt(id)) AS key")
    counted = map_groups(
        rows.union(rows), ["key"], sizes, "struct<key: long, size: int>"
    )
    assert sorted(counted.collect()) == [(key, 2 * key + 1) for key in range(10)]
