from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import create_df
from tests.llm.corpora import Prose, by_id, create_documents_df, plain_words
from tillhouse.llm.decontamination import ContaminationLimits, decontaminate, with_leaks
from tillhouse.llm.suffix_automaton import SuffixAutomaton

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=14)


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", list(items))


@given(st.lists(TOKEN_LISTS, max_size=4), TOKEN_LISTS)
def test_suffix_automaton_tracks_longest_match(sequences, stream):
    substrings = {
        tuple(seq[start:end])
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    } | {()}
    end_offsets = range(1, len(stream) + 1)
    expected_lengths = [
        max(n for n in range(end + 1) if tuple(stream[end - n : end]) in substrings)
        for end in end_offsets
    ]
    automaton = SuffixAutomaton(sequences)
    assert [length for _, length in automaton.stream(stream)] == expected_lengths
    assert len(automaton.length) <= 2 * sum(map(len, sequences)) + 1


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationLimits(),
        ContaminationLimits(8, 0.6),
        ContaminationLimits(bytes_per_automaton=400),
    ],
)
def test_leaks_match_brute_force_ngram_search(spark, limits):
    rng = random.Random(1)

    def generate_text(min_words: int, max_words: int, *rare_words: str) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "é", "A"] * 9 + list(rare_words),
                k=rng.randint(min_words, max_words),
            )
        )

    items = [(item_id, generate_text(5, 30)) for item_id in range(20)] + [
        (20, None),
        (21, "?!"),
        (3, "solo"),
    ]
    texts = [generate_text(0, 200, "other", "solo", "É") for _ in range(60)] + [
        None,
        "",
        items[0][1],
    ]
    expected = []
    for words in map(plain_words, texts):
        hit_positions, item_ids = set(), set()
        for item_id, item_words in (
            (item_id, plain_words(text)) for item_id, text in items
        ):
            ngram_size = limits.window(len(item_words))
            ngrams = (
                {
                    tuple(item_words[pos : pos + ngram_size])
                    for pos in range(len(item_words) - ngram_size + 1)
                }
                if item_words
                else ()
            )
            for pos in (
                pos
                for pos in range(len(words))
                if tuple(words[pos : pos + ngram_size]) in ngrams
            ):
                hit_positions.update(range(pos, pos + ngram_size))
                item_ids.add(str(item_id))
        expected.append(
            (
                len(words),
                len(hit_positions),
                sorted(item_ids),
                [word for pos, word in enumerate(words) if pos not in hit_positions],
            )
        )
    leaks_df = with_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, items), limits
    )
    actual = by_id(leaks_df, "n_words", "n_hit", "item_ids", "clean_text")
    assert [(*stats, plain_words(text)) for *stats, text in actual] == expected


def test_matches_do_not_cross_document_boundaries(spark):
    leaks_df = with_leaks(
        create_documents_df(spark, ["one two", "three four"], tasks=1),
        create_benchmark_df(spark, [(1, "two three")]),
    )
    assert by_id(leaks_df, "n_hit") == [0, 0]


def test_removes_leaks_and_drops_mostly_contaminated_documents(spark):
    generator = Prose(2)
    clean_text = generator.text(30)
    item_text = generator.text(12)
    long_text = generator.text(200_000)
    # Removing the benchmark item from the last text would create a new match for the item "left right".
    texts = [
        clean_text,
        f"{clean_text}. {item_text}!\n{clean_text}",
        f"Answer: {item_text}",
        None,
        f"{long_text} {item_text}",
        f"{clean_text} left {item_text} right",
    ]
    decontaminated_df = decontaminate(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [(None, item_text), (2, "left right")]),
    )
    assert dict(decontaminated_df.collect()) == {
        0: clean_text,
        1: f"{clean_text}. {clean_text}",
        3: None,
        4: f"{long_text} ",
    }


def test_empty_benchmark_yields_no_matches(spark):
    assert by_id(
        with_leaks(create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
