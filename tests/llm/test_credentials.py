"""Tests for secret detection. All credentials, names and addresses are synthetic."""

from __future__ import annotations

import random
import re

from tests.llm.corpora import by_id, create_documents_df
from tillhouse.llm.credentials import COMPLEMENTARY_ROLES, DETECTORS, with_secrets

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
ACCESS_ID = "AKIA" + "MADEUP0" * 2 + "00"
BARE_KEY = "MadeUp/Key" * 4


def collect_secrets(spark, *texts: str) -> list[list[tuple[str, str]]]:
    secrets = by_id(with_secrets(create_documents_df(spark, texts)), "secrets")
    return [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, secrets)
    ]


def brute_force_linked_secrets(text: str, max_distance: int) -> list[tuple]:
    candidates = [
        (
            match.start(1),
            rank,
            match.end(1),
            detector,
            len(re.findall(r"\n(?=\s*\n)", text[: match.start(1)])),
        )
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(f"{detector.lead}({detector.value})", text, re.ASCII)
        if len(match[1]) >= detector.min_length
    ]
    findings = []
    for start, _, end, detector, scope in sorted(candidates):
        is_linked = any(
            other.role in COMPLEMENTARY_ROLES[detector.role]
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            for other_start, _, other_end, other, other_scope in candidates
            if other_scope == scope
        )
        has_strong_match = any(
            (other_start, other_end, other.weak) == (start, end, False)
            for other_start, _, other_end, other, _ in candidates
        )
        if not detector.weak or (is_linked and not has_strong_match):
            findings.append((detector.kind, start, end, is_linked))
    return findings


def test_spans_and_links_match_brute_force_reference(spark):
    rng = random.Random(1)
    fragments = [
        "TOKEN",
        "secret",
        "api_key",
        "user",
        "pwd",
        "host",
        " = ",
        "=",
        ":'",
        "AKIA",
        "0123456",
        "abcdef0",
        "Z",
    ]
    fragments += [
        " ",
        " ",
        "\n",
        "\n",
        "😀",
        "ſecret=",
        " ftp://me:pw@box.example ",
        " 192.0.2.1:22 ",
        f" {BARE_KEY} ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts.append(f"token=secret= ABCDEFGHIJKLMN {ACCESS_ID}")
    secrets = by_id(
        with_secrets(create_documents_df(spark, texts), reach=12), "secrets"
    )
    for text, spans in zip(texts, secrets, strict=True):
        assert [
            (span.kind, span.start, span.end, span.linked) for span in spans
        ] == brute_force_linked_secrets(text, 12)
        for kind, (pattern, min_length) in STRONG_PATTERNS.items():
            expected = [
                match.span(1)
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            assert [
                (span.start, span.end) for span in spans if span.kind == kind
            ] == expected
    assert {span.kind for spans in secrets for span in spans} == {
        detector.kind for detector in DETECTORS
    }


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    assert collect_secrets(
        spark,
        "user=ann\npwd=tiger\nhost=db.example",
        "user=ann\nhost=db.example",
        "user=ann\n\npwd=tiger",
        "[one]\nuser=ann\n[two]\npwd=tiger",
        f"user=ann {'so ' * 70} pwd=tiger",
        f"{ACCESS_ID} and {BARE_KEY}",
        f"only {BARE_KEY}",
        "postgres://ann:tiger@db.example:5432/shop, not https://docs.example",
    ) == [
        [("user", "ann"), ("password", "tiger"), ("host", "db.example")],
        [],
        [],
        [],
        [],
        [("access", ACCESS_ID), ("bare_key", BARE_KEY)],
        [],
        [
            ("url_user", "ann"),
            ("url_password", "tiger"),
            ("url_host", "db.example:5432"),
            ("url_host", "docs.example"),
        ],
    ]


def test_detects_url_credentials_of_any_length(spark):
    credentials = [
        ("aws", "Z" * 129),
        ("aws", "Made.Up-" * 500),
        ("ann" * 100, "tiger"),
    ]
    urls = [
        f"https://{user}:{password}@registry.example/v2"
        for user, password in credentials
    ]
    *url_secrets, incomplete_url_secrets = collect_secrets(
        spark, *urls, f"https://ann:{'Z:' * 200_000}"
    )
    host = ("url_host", "registry.example")
    assert url_secrets == [
        [("url_user", user), ("url_password", password), host]
        for user, password in credentials
    ]
    assert incomplete_url_secrets == []


def test_handles_null_empty_long_and_secret_dense_texts(spark):
    null_result, empty_result, long_result, dense_result = collect_secrets(
        spark, None, "", "0" * 1_000_000, "user=ann pwd=tiger " * 20_000
    )
    assert (null_result, empty_result, long_result) == (
        [],
        [],
        [("hex", "0" * 1_000_000)],
    )
    assert dense_result == [("user", "ann"), ("password", "tiger")] * 20_000
