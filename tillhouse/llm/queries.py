"""Run the operators with production settings on the `documents` and `benchmark` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import Tokenizer, load_vocabulary
from tillhouse.llm.credentials import DETECTORS, with_secrets
from tillhouse.llm.decontamination import with_leaks
from tillhouse.llm.documents import read_table
from tillhouse.llm.expressions import count_where
from tillhouse.llm.fuzzy_lines import dedup_lines
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.passages import dedup_passages
from tillhouse.llm.ppm import train_ppm
from tillhouse.llm.quality import RATIO_METRICS, with_quality
from tillhouse.llm.scoring import train_unigram, with_scores


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", "removed_lines", "text"
    )


def run_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    deduplicated = dedup_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", "removed_spans", "source_ids", "text"
    )


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with a count and digest of the matching benchmark items."""
    contamination = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results. `base_failed` flags too-short or repetitive texts."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    )
    return with_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        *RATIO_METRICS,
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of its standalone (non-weak) secrets.

    Standalone spans cover the full match, including the name in an assignment. Weak spans cover only the value.
    """
    kinds = F.lit([detector.kind for detector in DETECTORS])

    def to_sortable_label(secret: Column) -> Column:
        start = F.when(secret["weak"], secret["start"]).otherwise(secret["match_start"])
        label = F.concat_ws(":", secret["kind"], start, secret["end"])
        return F.struct(
            start.alias("start"),
            F.array_position(kinds, secret["kind"]).alias("rank"),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",", F.sort_array(F.transform(spans, to_sortable_label))["label"]
        )

    def count_secrets(kind: str) -> Column:
        return (
            count_where(F.col("secrets"), lambda secret: secret["kind"] == kind)
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(detector.kind) for detector in DETECTORS if not detector.weak),
        F.sha2(
            format_spans(F.filter("secrets", lambda secret: ~secret["weak"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_where(F.col("secrets"), lambda secret: secret["linked"])
        .cast("long")
        .alias("n_linked"),
    )


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word unigram and PPM models, both trained on an 80% split."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    train_docs = docs.filter("NOT held_out")
    unigram = train_unigram(train_docs)
    train_tokens = unigram.seen.agg(F.zeroifnull(F.sum("n"))).first()[0]
    return with_scores(docs, words=unigram, ppm=train_ppm(train_docs)).select(
        "doc_id",
        "held_out",
        F.col("words.n_units").alias("n_tokens"),
        F.col("words.n_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10p").alias("base_score"),
        F.col("ppm.log10p").alias("score"),
        F.expr("-ppm.log10p / log10(2) / ppm.n_units AS bits_per_byte"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def round_trip(docs: DataFrame) -> DataFrame:
    """Run `Tokenizer.round_trip` with the default vocabulary."""
    return Tokenizer(docs.sparkSession, load_vocabulary(docs.sparkSession)).round_trip(
        docs
    )


def run_tokenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenized = round_trip(read_table(spark, data_dir, "documents"))
    return tokenized.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
