"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, toxic)
and ``pages.parquet`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit

from tillhouse.llm.exact_dedup import find_exact_duplicate_groups
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_blocks
from tillhouse.llm.mixing import Mix, cycling_weights, mix_sources
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import remove_frequent_lines, text_statistics
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.style_tree import extract_main_text
from tillhouse.llm.tokenization import tokenize_into_pieces
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.operators.sizing import repartition_if_small

TOXIC_FROM = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a Parquet table. A single small file is repartitioned by ``key`` to avoid processing it in one task."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df, key) if len(df.inputFiles()) == 1 else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id")


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_toxicity_scores(documents: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of five folds, and score the documents."""
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~is_in_fold(5, 0)))
    )


def build_production_mix(documents: DataFrame) -> Mix:
    return mix_sources(
        documents,
        cycling_weights(*MIX_WEIGHTS),
        budget=MIX_BUDGET,
        max_epochs=MIX_EPOCHS,
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence, replacing its token ids with a checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents,
        tokenizer_file,
        end_id=END_ID,
        max_tokens=SEQUENCE_TOKENS,
        by_word=True,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and highest-weighted clause."""
    return with_toxicity_scores(read_documents(spark, data_dir), data_dir).select(
        "doc_id",
        is_in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "matched_clauses",
        "worst_clause",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the length, repetition and per-source boilerplate filters."""
    with_stats = read_documents(spark, data_dir).select(
        "doc_id", "text", "source", text_statistics(text_or_empty()).alias("counts")
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return (
        remove_frequent_lines(with_stats)
        .select(
            "doc_id",
            "counts.*",
            lit(None).alias("base_failed"),
            "kept",
            "removed_lines",
            "remaining_share",
        )
        .withColumns({"base_failed": base_failed, "kept": col("kept") & ~base_failed})
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    documents = read_documents(spark, data_dir)
    return remove_repeated_blocks(documents).select(
        "doc_id", "text", "removed_lines", "repeats_ids"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    groups = find_exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    usage = build_production_mix(read_documents(spark, data_dir)).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses and notices that match all or part of each document."""
    findings = scan_licenses(read_documents(spark, data_dir))
    return findings.select("doc_id", "licenses", "is_license_text", "canonical_digest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages", "page_id")
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "removed_blocks",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on six of seven corpus folds."""
    documents = read_documents(spark, data_dir)
    held_out = is_in_fold(7, 2)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packing_plan(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_documents(spark, data_dir)
    groups = find_near_duplicate_groups(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
