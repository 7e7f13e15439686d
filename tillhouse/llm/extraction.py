"""Extract the main text of web pages by labelling each page's leaf blocks with a conditional random field."""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    ddl_to_arrow_type,
    limit_arrow_batch_size,
    broadcast_with_code,
    sliced_udf,
)
from tillhouse.llm.crf import TrainingSequence, Crf, fit
from tillhouse.llm.documents import pack_columns, text_of, unpack_columns
from tillhouse.llm.html_blocks import (
    NUM_SEPARATION_LEVELS,
    Page,
    features,
    get_separation_level,
)

# The model has only a few hundred weights, so training on more pages has little effect.
MAX_TRAINING_PAGES = 1000

_SEQUENCE_SCHEMA = (
    "struct<features: array<array<string>>, steps: array<int>, kept: array<boolean>>"
)


def train_extractor(labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Crf:
    """Train a model on pages with `html` and ground-truth `text` (one block per line).

    At most `max_pages` pages are sampled, by content hash so that training is deterministic. Pages are parsed on the
    executors, and only their features are collected to the driver. Nulls are treated as empty strings. A model trained
    on no pages drops every block.
    """

    def label_blocks(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _build_training_sequence, _decode_strings(htmls), _decode_strings(texts)
            ),
            sequence_type,
        )

    limit_arrow_batch_size(labelled_df.sparkSession)
    pages_df = labelled_df.select(
        text_of("html").alias("html"), text_of("text").alias("text")
    )
    sample_df = pages_df.orderBy(F.xxhash64("html", "text")).limit(max_pages)
    sequence_type = ddl_to_arrow_type(_SEQUENCE_SCHEMA)
    label_blocks_udf = sliced_udf(label_blocks, _SEQUENCE_SCHEMA)
    sequences = (
        sample_df.select(label_blocks_udf("html", "text").alias("chain"))
        .toArrow()["chain"]
        .to_pylist()
    )
    return fit([TrainingSequence(**seq) for seq in sequences], NUM_SEPARATION_LEVELS)


def extract_text(pages_df: DataFrame, model: Crf) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its length `n_chars`.

    The blocks that the model keeps are joined with newlines, in page order. Within a block, character references are
    decoded and all whitespace, including <br>, is collapsed to single spaces. Null or empty HTML, or a page without an
    article, yields empty text; malformed markup is parsed on a best-effort basis. Rows are processed independently, so
    duplicate rows and null ids are preserved. See `tillhouse.llm.documents` for the handling of other columns and
    empty tables.
    """
    limit_arrow_batch_size(pages_df.sparkSession)
    broadcast_model = broadcast_with_code(pages_df.sparkSession, model)

    def extract_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html, broadcast_model.value)
                for html in _decode_strings(htmls)
            ],
            pa.string(),
        )

    extracted_df = pack_columns(
        pages_df, text=sliced_udf(extract_pages, "string")(text_of("html"))
    )
    return unpack_columns(
        extracted_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def extract_main_text(html: str, model: Crf) -> str:
    page = Page(html)
    labels = model.decode(features(page), _get_transition_types(page))
    return "\n".join(
        block.text
        for block, is_content in zip(page.blocks, labels, strict=True)
        if is_content
    )


def _build_training_sequence(html: str, text: str) -> TrainingSequence:
    """Label a page's blocks by aligning them with the lines of the ground-truth text.

    A line that matches several blocks, such as a headline repeated in a menu, is disambiguated by its neighbours.
    """
    page = Page(html)
    labels = [False] * len(page.blocks)
    alignment = SequenceMatcher(
        None, [block.text for block in page.blocks], text.split("\n"), autojunk=False
    )
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return TrainingSequence(list(features(page)), _get_transition_types(page), labels)


def _get_transition_types(page: Page) -> list[int]:
    return [NUM_SEPARATION_LEVELS - 1][: len(page.blocks)] + [
        get_separation_level(*block_pair) for block_pair in pairwise(page.blocks)
    ]


def _decode_strings(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace") for value in values.cast(pa.binary()).to_pylist()
    ]
