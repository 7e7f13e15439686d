from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import create_df, collect_rows
from tests.llm.corpora import Prose, by_id, create_documents_df
from tillhouse.llm.bpe import SPLIT_PATTERN, Tokenizer, Vocabulary, load_vocabulary
from tillhouse.llm.documents import read_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def encode_with_tiktoken(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return load_vocabulary(spark)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc ", max_size=70), min_size=1),
)
def test_encode_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    custom_vocab = Vocabulary(
        BYTE_RANKS | {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    )
    assert custom_vocab.encode(pa.array(texts)).to_pylist() == encode_with_tiktoken(
        custom_vocab, texts
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, small_archive, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"aZ9 \n\t\r'sé日本語😀\x00\x1c\x85\xa0 ​́½",
        "'ll",
        "  ",
        "<|endoftext|>",
        "привет",
    ]
    texts = [
        row.text for row in read_table(spark, small_archive, "documents").collect()
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        None,
        "",
        "a" * 50_001,
        "".join(Prose(2).words(8000)),
        " " * 3000,
        Prose(3).text(150_000),
    ]
    tokenizer = Tokenizer(spark, vocabulary)
    docs = create_documents_df(spark, texts)
    columns = ("token_ids", "n_tokens", "decoded")
    expected = [
        (
            ids,
            len(ids),
            (text or "").encode(),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
        )
        for text, ids in zip(texts, encode_with_tiktoken(vocabulary, texts))
    ]
    assert by_id(tokenizer.round_trip(docs), *columns, "ids_sha256") == expected
    assert by_id(tokenizer.decode(tokenizer.encode(docs)), *columns) == [
        row[:3] for row in expected
    ]


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    tokens_df = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([104, None, -1, 9999, 195],)]
    )
    decoded_df = Tokenizer(spark, Vocabulary(BYTE_RANKS)).decode(tokens_df)
    assert collect_rows(decoded_df, "decoded") == [
        (b"",),
        (b"",),
        ("h���".encode() + b"\xc3",),
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": 1 << 21}]
)
def test_vocabulary_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError, match="rank"):
        Vocabulary(ranks)
