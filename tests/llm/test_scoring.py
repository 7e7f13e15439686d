from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    by_id,
    create_documents_df,
    split_on_whitespace,
)
from tillhouse.llm.documents import read_table
from tillhouse.llm.ppm import train_ppm
from tillhouse.llm.scoring import train_unigram, with_scores
from tillhouse.operators.lookup import BROADCAST_LIMIT_KEY

END_SYMBOL = 256


class ReferencePpm:
    """Reference PPM model (escape method D) that backs off to shorter contexts with an explicit exclusion set."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.counts[context[start:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[tuple[int, ...], int]]:
        symbols = [*[END_SYMBOL] * self.order, *ascii_lower(text).encode(), END_SYMBOL]
        return [
            (tuple(symbols[i - self.order : i]), symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context: tuple[int, ...], symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (self.counts[context[start:]] for start in range(self.order + 1))
        ):
            total = (
                sum(
                    count - 0.5
                    for other, count in symbol_counts.items()
                    if other not in excluded
                )
                + len(symbol_counts) / 2
            )
            if symbol in symbol_counts:
                return escape_prob * (symbol_counts[symbol] - 0.5) / total
            escape_prob *= len(symbol_counts) / 2 / total
            excluded.update(symbol_counts)
        return escape_prob / (257 - len(excluded))

    def log10p(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.probability(*step))
            for step, count in Counter(self.steps(text)).items()
        )


def generate_random_texts(seed: int, alphabet: str, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(count)]


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(generate_random_texts(1, "aab c", 20), 3)
    for context, _ in model.steps("abc xab"):
        assert sum(
            model.probability(context, symbol) for symbol in range(257)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "head_bytes"), [(4, 1 << 25), (2, 2000), (6, 0), (0, 1 << 25)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, monkeypatch, configure, order, head_bytes
):
    monkeypatch.setattr("tillhouse.llm.scoring.HEAD_BYTES", head_bytes)
    monkeypatch.setattr("tillhouse.llm.scoring._COUNTS_HELD", 60)
    configure(
        {
            BROADCAST_LIMIT_KEY: str(head_bytes),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    train_texts = [*generate_random_texts(1, "aaAb é\n\t", 60), None, "a b", "a b"]
    texts = [
        *train_texts,
        *generate_random_texts(2, "ab éÉ😀\x00\x1c\x0b", 20),
        "",
        " \n",
        "ab é " * 300_000,
    ]
    train_df = create_documents_df(spark, train_texts)
    scored_df = with_scores(
        create_documents_df(spark, texts),
        ppm=train_ppm(train_df, order),
        words=train_unigram(train_df),
    )
    ppm_scores, unigram_scores = zip(*by_id(scored_df, "ppm", "words"))

    reference = ReferencePpm(train_texts, order)
    assert [score.log10p for score in ppm_scores] == pytest.approx(
        [reference.log10p(text) for text in texts]
    )
    tokenized = [
        [*split_on_whitespace(ascii_lower(text)), END_SYMBOL] for text in texts
    ]
    counts = Counter(
        token for tokens in tokenized[: len(train_texts)] for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for tokens in tokenized
    ]
    assert [score.log10p for score in unigram_scores] == pytest.approx(expected)
    assert [score[1:] for score in unigram_scores] == [
        (len(tokens), sum(token in counts for token in tokens)) for tokens in tokenized
    ]


def test_untrained_ppm_assigns_uniform_probabilities(spark):
    docs = create_documents_df(spark, ["abc"])
    assert by_id(
        with_scores(docs, ppm=train_ppm(docs.limit(0))), "ppm.log10p"
    ) == pytest.approx([-4 * math.log10(257)])


def test_held_out_cross_entropy_beats_reversed_text_and_order_zero_model(
    spark, small_archive
):
    docs = read_table(spark, small_archive, "documents")
    train_df = docs.filter("doc_id % 5 > 0")
    held_out_df = docs.filter("doc_id % 5 = 0")
    eval_df = held_out_df.selectExpr(
        "doc_id", "stack(2, 'prose', text, 'reversed', reverse(text)) AS (kind, text)"
    )
    scored_df = with_scores(
        eval_df, deep=train_ppm(train_df), flat=train_ppm(train_df, 0)
    )
    entropy_exprs = (
        F.expr(f"-sum({name}.log10p) / log10(2) / sum({name}.n_units)")
        for name in ("deep", "flat")
    )
    (_, entropy, order_zero_entropy), (_, reversed_entropy, _) = sorted(
        scored_df.groupBy("kind").agg(*entropy_exprs).collect()
    )
    assert entropy < 0.65 * order_zero_entropy and reversed_entropy > 2 * entropy
