from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    Prose,
    by_id,
    create_documents_df,
    uses_python_udf,
    split_on_whitespace,
)
from tillhouse.llm.documents import read_table
from tillhouse.llm.quality import (
    COUNT_METRICS,
    Threshold,
    filter_by_quality,
    with_quality,
)


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentence(text_gen: Prose, num_words: int) -> str:
    return " the ".join(text_gen.text(4) for _ in range(num_words // 5))


def test_count_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "😀 ",
        "<#>",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\N{NO-BREAK SPACE}",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a a",
        "a b c d e",
        f"{Prose(1).text(100_000)}\n" * 2,
        "x" * 1_000_000,
    ]
    assert by_id(with_quality(create_documents_df(spark, texts)), *COUNT_METRICS) == [
        compute_expected_counts(text) for text in texts
    ]


def test_each_rule_rejects_text_that_violates_it(spark):
    text_gen = Prose(2)
    valid_text = generate_sentence(text_gen, 100)
    lines = [generate_sentence(text_gen, 10) for _ in range(10)]
    # Synthetic low-quality texts, each violating exactly one rule.
    invalid_texts = {
        "too_short": "Just the one line.",
        "repeated_phrases": f"{valid_text} {valid_text}",
        "odd_word_length": " ".join(word * 6 for word in text_gen.words(20)),
        "symbols": valid_text.replace(" the", "# the"),
        "shouting": valid_text.upper().replace("THE", "the"),
        "no_stop_words": text_gen.text(50),
        "repeated_lines": valid_text + "\nmenu" * 4,
        "bullet_list": "".join(f"  - {line}\n" for line in lines),
        "teasers": "… \r\n".join(lines),
    }
    results = by_id(
        with_quality(
            create_documents_df(
                spark, [valid_text, text_gen.text(49), *invalid_texts.values()]
            )
        ),
        "kept",
        "failed_rules",
    )
    assert results == [
        (True, []),
        (True, []),
        *((False, [rule_name]) for rule_name in invalid_texts),
    ]


def test_thresholds_are_inclusive_and_null_ratios_pass(spark):
    thresholds = [
        Threshold("length", "n_words", most=2),
        Threshold("symbols", "symbols_per_word", least=0.5),
    ]
    docs = create_documents_df(spark, ["a# b", "a# b# c", "a b", None])
    assert by_id(with_quality(docs, thresholds), "failed_rules") == [
        [],
        ["length"],
        ["symbols"],
        [],
    ]
    assert by_id(with_quality(docs, []), "kept") == [True] * 4
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("typo", "n_wrods")


def test_filter_avoids_python_udfs_and_shuffles_and_splits_text_once(
    spark, small_archive
):
    filtered_df = filter_by_quality(read_table(spark, small_archive, "documents"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not uses_python_udf(filtered_df)
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_quality_flags_match_labels(spark, medium_archive):
    docs, labels = (
        read_table(spark, medium_archive, name) for name in ("documents", "labels")
    )
    labeled_df = with_quality(docs).join(labels, "doc_id").filter("n_words >= 10")
    pass_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[0] < 0.03 and pass_rates[1] > 0.98
