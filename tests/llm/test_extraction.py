"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import time
from itertools import product

import numpy as np
import pytest

from tests.building import collect_row_counts, create_df
from tests.llm.corpora import Prose
from tillhouse.llm.crf import Crf, compute_pair_marginals
from tillhouse.llm.extraction import extract_text, extract_main_text, train_extractor
from tillhouse.llm.html_blocks import Page, features

PAGE_TEMPLATES = [
    "<nav>{menu}</nav><article>{body}</article><aside><p>{aside}</p></aside><footer>{foot}</footer>",
    '<div id="top">{menu}</div><div class="post">{body}</div><div class="comments"><p>{aside}</p></div><p>© {foot}',
    '<div class="cookie"><p>{aside}</div><main>{body}<div class="ad">{foot}</div></main><ul><li>{menu}</ul>',
    "<table><tr><td>{menu}<td>{body}</table><form><p>{aside}</p></form>{foot}",
]


def generate_pages(seed: int, count: int) -> list[tuple[str, str]]:
    text_gen, pages = Prose(seed), []
    for _ in range(count):
        lines = [
            text_gen.text(5),
            *(
                text_gen.text(text_gen.randint(2, 60))
                for _ in range(text_gen.randint(1, 6))
            ),
        ]
        body = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
        menu = " ".join(f'<a href="/">{word}</a>' for word in text_gen.words(4))
        page = text_gen.choice(PAGE_TEMPLATES).format(
            menu=menu, body=body, aside=text_gen.text(40), foot=text_gen.text(9)
        )
        pages.append((page, "\n".join(lines)))
    return pages


@pytest.fixture(scope="module")
def model(spark) -> Crf:
    return train_extractor(
        create_df(
            spark, "html string, text string", [*generate_pages(1, 200), (None, None)]
        ),
        max_pages=120,
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>Fish &amp;\n\tchips&#33; &lt;b&gt;&nbsp;&amp;amp;</p>",
            ["Fish & chips! <b> &amp;"],
        ),
        (
            "<p>un<b>bro</b>ken<br>line<p><i>next<li>item",
            ["unbroken line", "next", "item"],
        ),
        (
            '<script>x="</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><a title="a>b">yes</a>',
            ["yes"],
        ),
        (
            "<div>before<p>inside</p>after</div></span></div>1 < 2",
            ["before", "inside", "after", "1 < 2"],
        ),
        (
            "<title>T</title><svg/><p>kept<svg><text>no</text></svg><p>cut <a hre",
            ["kept", "cut"],
        ),
        ("<p>shown<!-- never closed <p>hidden", ["shown"]),
    ],
)
def test_parses_blocks_from_edge_case_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_features_ignore_ancestors_wrapping_the_article():
    page = Page(
        "<form><div class=has-sidebar><table><td><h1>Rain</h1><p>Today.<aside><p>More</aside><ul><li>Wet"
    )
    assert [
        "set_apart:True" in block_features for block_features in features(page)
    ] == [False, False, True, False]
    assert not any("in:table" in block_features for block_features in features(page))


def test_missing_end_tag_does_not_leak_ancestors():
    page = Page('<nav><ul><li><a href="/">x<li>y</nav><p class="ad"><b>z<p>text')
    assert [(block.element.region, block.link_share) for block in page.blocks] == [
        ("menu", 1),
        ("menu", 0),
        ("advert", 0),
        ("", 0),
    ]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    for length in [*range(1, 8)] * 5:
        emissions, steps, transitions = (
            rng.normal(size=length),
            rng.integers(0, 2, length),
            rng.normal(size=(2, 2, 2)),
        )
        scores, positions = transitions[steps] + emissions[:, None, None] * [
            0,
            1,
        ], np.arange(length)
        path_scores = {
            path: scores[positions, (0, *path[:-1]), path].sum()
            for path in product((0, 1), repeat=length)
        }
        crf = Crf(
            {str(i): weight for i, weight in enumerate(emissions.tolist())},
            transitions.tolist(),
        )
        assert tuple(crf.decode([[str(i)] for i in positions], steps)) == max(
            path_scores, key=path_scores.get
        )
        expected = np.zeros((length, 2, 2))
        for path, path_score in path_scores.items():
            expected[positions, (0, *path[:-1]), path] += (
                np.exp(path_score) / np.exp(list(path_scores.values())).sum()
            )
        marginals = compute_pair_marginals(
            np.concatenate([scores, scores]), np.array([0, length, 2 * length])
        )
        assert marginals == pytest.approx(np.concatenate([expected, expected]))


def test_extracts_exact_text_from_held_out_pages(spark, model):
    extracted_df = extract_text(
        create_df(spark, "html string, wanted string", generate_pages(2, 200)), model
    )
    assert (
        extracted_df.filter("text = wanted AND n_chars = length(wanted)").count() >= 196
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    ((html, text),) = generate_pages(3, 1)
    rows = [(None, None, "x", 1), (1, "", None, None), *[(2, html, "old", 7)] * 2]
    pages_df = create_df(spark, "page_id long, html string, Text string, row int", rows)
    expected = [
        (None, None, "", 1, 0),
        (1, "", "", None, 0),
        *[(2, html, text, 7, len(text))] * 2,
    ]
    assert collect_row_counts(extract_text(pages_df, model)) == collect_row_counts(
        expected
    )
    assert extract_text(pages_df.limit(0), model).count() == 0
    assert extract_main_text(html, train_extractor(pages_df.limit(0))) == ""


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b><p></b>x",
        "<a b='",
        "<",
        "<p>a b c</p>",
        "<h1>x</h1>",
        "<!--",
        "&#",
    ],
)
def test_pathological_html_is_processed_within_time_limit(model, piece):
    start_time = time.process_time()
    extract_main_text(piece * 40_000, model)
    assert time.process_time() - start_time < 20


def test_long_article_is_not_truncated(model):
    lines = [
        f"Paragraph {i} of a very long article about nothing." for i in range(20_000)
    ]
    assert extract_main_text(
        f"<article><h1>Long</h1><p>{'<p>'.join(lines)}</article>", model
    ).split("\n") == ["Long", *lines]
