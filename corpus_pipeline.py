"""Five-stage pipeline from raw documents to packed training sequences. Part of ``tillhouse.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve
the input columns. Each result is materialized as Parquet on shared storage, so losing an executor never
triggers recomputation of an earlier stage. All stages accept null or duplicate ids and return empty output
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tillhouse.llm import queries
from tillhouse.llm.expressions import WORD_PATTERN
from tillhouse.llm.line_dedup import remove_repeated_blocks
from tillhouse.llm.mixing import materialize_mix
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored as toxic. Null and empty texts are kept, and duplicate rows are all kept or all dropped."""
    scored_df = queries.with_toxicity_scores(
        docs.select("doc_id", "text", struct("*").alias("row")), sf_dir
    )
    return scored_df.filter(col("score") < queries.TOXIC_FROM).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines found in an earlier document, and recompute ``n_chars`` where the text changed.

    Documents that lose all their words are dropped. Documents that had no words and duplicate rows are kept.
    """
    passthrough = struct("*").withField("text", lit(""))
    deduped_df = remove_repeated_blocks(
        docs.select("doc_id", "text", passthrough.alias("row"))
    )
    is_unchanged = size("removed_lines") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the source mix, preserving ids. Texts without words are dropped."""
    return materialize_mix(docs, queries.build_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's pieces into sequences, twice if the mix repeats it. A null text becomes one end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
