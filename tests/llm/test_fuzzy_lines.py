from __future__ import annotations

import pytest
import regex
import xxhash

from tests.llm.corpora import Prose, by_id, create_documents_df, brute_force_components
from tillhouse.llm.fuzzy_lines import (
    LineMatchConfig,
    _candidates,
    _build_prefix_index,
    _hash_lines,
    _find_singleton_shingles,
    dedup_lines,
)
from tillhouse.operators.lookup import BROADCAST_LIMIT_KEY
from tillhouse.sources.scratch import materialize, temporary_steps


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_removed_lines(
    texts: list[str], config: LineMatchConfig
) -> list[list[int]]:
    lines = [
        (doc_id, line_number, words)
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
        if (words := regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower()))
    ]

    def is_similar(a: int, b: int) -> bool:
        (*_, left), (*_, right) = lines[a], lines[b]
        return (
            1 - edit_distance(left, right) / max(len(left), len(right))
            >= config.min_similarity - 1e-9
        )

    duplicates = [
        line
        for i, (line, root) in enumerate(
            zip(lines, brute_force_components(len(lines), is_similar))
        )
        if root != i
    ]
    return [
        [
            line_number
            for line_doc_id, line_number, *_ in duplicates
            if line_doc_id == doc_id
        ]
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("match", "limit"),
    [(LineMatchConfig(), 1 << 20), (LineMatchConfig(min_similarity=0.95), 1)],
)
def test_dedup_lines_matches_brute_force(spark, monkeypatch, configure, match, limit):
    monkeypatch.setattr("tillhouse.llm.fuzzy_lines.LINES_PER_TILE", 8)
    configure({BROADCAST_LIMIT_KEY: str(limit)})
    text_gen = Prose(1)
    base_line, *other_lines = (text_gen.text(60) for _ in range(20))
    # Shuffled lines share the base line's words but are not similar to it, so they put false candidates between true matches.
    shuffled = [" ".join(text_gen.sample(base_line.split(), 60)) for _ in range(12)]
    lines = (
        [text_gen.edited(base_line, text_gen.randint(0, 4)) for _ in range(90)]
        + shuffled
        + other_lines
    )
    lines += [text_gen.edited(line, 1) for line in shuffled + other_lines]
    text_gen.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    expected = brute_force_removed_lines(texts, match)
    assert sum(map(len, expected)) > len(lines) - len(set(lines)) + 15
    assert (
        by_id(dedup_lines(create_documents_df(spark, texts), match), "removed_lines")
        == expected
    )


def test_keeps_first_occurrence_and_preserves_layout(spark):
    long_line = Prose(2).text(6000)
    texts = [
        "All rights reserved.\n\n---\nFirst story\nfirst  STORY!",
        "Second story\n\n---\nALL RIGHTS, reserved\r\n",
        None,
        "",
        long_line,
        f"{long_line} again\nThird story",
        "\n".join(["x"] * 50_000),
    ]
    assert by_id(
        dedup_lines(create_documents_df(spark, texts)), "text", "n_lines", "n_removed"
    ) == [
        ("All rights reserved.\n\n---\nFirst story", 5, 1),
        ("Second story\n\n---\n", 5, 1),
        (None, 1, 0),
        ("", 1, 0),
        (long_line, 1, 0),
        ("Third story", 2, 1),
        ("x", 50_000, 49_999),
    ]


@pytest.mark.parametrize("least", [0.8, 0.6, 0.45])
def test_matching_depends_only_on_edit_similarity_at_all_line_lengths(spark, least):
    text_gen = Prose(3)
    config = LineMatchConfig(min_similarity=least)
    lines = [
        " ".join(text_gen.choices(["ab", "cd", "ef", "gh"], k=text_gen.randint(1, 9)))
        for _ in range(60)
    ]
    for length in range(2, 42):
        words = text_gen.words(length)
        # Evenly spaced edits are the worst case because they change the most shingles.
        with_substitutions = [
            text_gen.text(1) if i % 5 == 2 else word for i, word in enumerate(words)
        ]
        with_insertions = [
            f"{word} {text_gen.text(1)}" if i % 4 == 1 else word
            for i, word in enumerate(words)
        ]
        lines += [
            *map(" ".join, [words, with_substitutions, with_insertions]),
            text_gen.edited(" ".join(words), length // 2),
        ]
    text_gen.shuffle(lines)
    assert by_id(
        dedup_lines(create_documents_df(spark, lines), config), "removed_lines"
    ) == brute_force_removed_lines(lines, config)


def test_distinguishes_words_with_partial_hash_collision(spark):
    words_by_hash = {}
    for word in Prose(4).words(10_000):
        if (
            colliding_word := words_by_hash.setdefault(
                xxhash.xxh64_intdigest(word.encode(), 42) & 0xFFFFF, word
            )
        ) != word:
            break
    texts = [
        f"{word} one two three four {colliding_word}",
        f"{colliding_word} one two three four {word}",
    ]
    assert by_id(dedup_lines(create_documents_df(spark, texts)), "n_removed") == [0, 0]


def test_near_duplicate_pair_shares_exactly_one_bucket(spark):
    text_gen = Prose(5)
    originals = [text_gen.text(100) for _ in range(10)]
    lines_df = _hash_lines(
        create_documents_df(
            spark, [*originals, *(text_gen.edited(line, 10) for line in originals)]
        )
    )
    assert _candidates(lines_df, LineMatchConfig()).count() == 2 * len(originals)


def test_build_prefix_index_cleans_up_intermediate_results(spark):
    text_gen = Prose(6)
    line = text_gen.text(50)
    lines_df = materialize(
        _hash_lines(create_documents_df(spark, [line, text_gen.edited(line, 2)]))
    )
    with temporary_steps() as steps:
        assert _build_prefix_index(lines_df, LineMatchConfig()).count() == 2
        assert len(steps) == 1


def test_finds_singleton_shingles_with_a_single_aggregate(spark):
    lines_df = spark.range(64).selectExpr("shiftleft(id DIV 16, 50) + id % 16 AS line")
    pairs_df = lines_df.toDF("one").crossJoin(lines_df.toDF("other"))
    singletons_df = _find_singleton_shingles(
        pairs_df.selectExpr(
            "xxhash64(one, other) AS shingle", "explode(array(one, other)) AS line"
        )
    )
    assert sorted(singletons_df.collect()) == sorted(lines_df.collect())
    assert (
        singletons_df._jdf.queryExecution().sparkPlan().toString().count("partial_")
        == 1
    )


def test_buckets_only_lines_that_may_have_more_matches(spark, monkeypatch):
    bucketed_counts = []

    def spy_candidates(lines, match):
        bucketed_counts.append(lines.count())
        return _candidates(lines, match)

    monkeypatch.setattr("tillhouse.llm.fuzzy_lines._candidates", spy_candidates)
    text_gen = Prose(7)
    originals = [text_gen.text(60) for _ in range(30)]
    near_duplicates = [text_gen.edited(line, 5) for line in originals[:10]]
    extended_lines = [f"{line} {text_gen.text(60)}" for line in originals[10:20]]
    near_miss = " ".join(originals[-1].split()[:45] + text_gen.words(15))
    texts = [
        *originals,
        *near_duplicates,
        *originals[20:25],
        *extended_lines,
        near_miss,
    ]
    assert (
        by_id(dedup_lines(create_documents_df(spark, texts)), "n_removed")
        == [0] * 30 + [1] * 15 + [0] * 11
    )
    assert bucketed_counts == [2]


def test_common_and_repeated_shingles_cause_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.line_overlaps.sampled", lambda df: df)
    monkeypatch.setattr("tillhouse.llm.line_overlaps.COMMON_FROM", 4000)
    text_gen = Prose(8)
    base_line = text_gen.text(20)
    # Synthetic lines of repeated words, which have few distinct shingles.
    repetitive_lines = [
        " ".join(word for word in text_gen.words(2) for _ in range(length))
        for length in range(4, 16)
    ]
    lines = [
        text_gen.edited(base_line, text_gen.randint(0, 7)) for _ in range(150)
    ] + repetitive_lines
    lines += [
        text_gen.edited(line, text_gen.randint(1, 5)) for line in repetitive_lines
    ]
    text_gen.shuffle(lines)
    assert by_id(
        dedup_lines(create_documents_df(spark, lines)), "removed_lines"
    ) == brute_force_removed_lines(lines, LineMatchConfig())
