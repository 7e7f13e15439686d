"""Training corpus pipeline: quality filtering, line and document deduplication, decontamination, and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage except
the last preserves its input columns and updates `n_chars` when `text` changes. See `tillhouse.llm.documents` for how
null IDs, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.documents import pack_columns, read_table, text_of, unpack_columns
from tillhouse.llm.fuzzy_lines import dedup_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import round_trip
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence and drop documents left blank. Null and empty texts pass through unchanged."""
    deduplicated_df = dedup_lines(_pack_documents(docs))
    return _unpack_with_updated_text(
        deduplicated_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null and empty texts pass through unchanged."""
    return _unpack_with_updated_text(
        decontaminate(_pack_documents(docs), read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` and whether they decode back to the text (`round_trip`). Null or empty text has no tokens."""
    round_trip_ok = (F.col("decoded") == text_of("text").cast("binary")).alias(
        "round_trip"
    )
    return round_trip(docs).select("doc_id", "n_tokens", "token_ids", round_trip_ok)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    return pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def _unpack_with_updated_text(packed_df: DataFrame) -> DataFrame:
    text, column_updates = F.col("text"), {}
    if "n_chars" in packed_df.schema["row"].dataType.names:
        column_updates["n_chars"] = F.when(
            text != F.col("row.text"), F.length(text)
        ).otherwise(F.col("row.n_chars"))
    return unpack_columns(packed_df, text=text, **column_updates)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
