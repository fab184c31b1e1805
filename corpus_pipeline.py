"""Pipeline from raw documents to packed training sequences: clean, deduplicate, mask, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
but the last preserve the input columns, including extra ones, and all accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from txscore.llm import jobs
from txscore.llm.curriculum import (
    assign_positions,
    assign_schedules_round_robin,
    to_training_order,
)
from txscore.llm.expressions import write_order_key, word_count
from txscore.llm.packing import renumber_sequences
from txscore.llm.pii import mask_pii
from txscore.llm.quality_rules import filter_and_clean_documents
from txscore.llm.simhash import drop_near_duplicates
from txscore.runtime import scratch_scope
from txscore.sources.outputs import Outputs


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, empty or fail the quality rules."""
    return _refresh_char_counts(filter_and_clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, jobs.SIMHASH_CONFIG)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and text without PII is unchanged."""
    return _refresh_char_counts(mask_pii(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source and sort them into training order. Repeats keep the same ID."""
    schedules = assign_schedules_round_robin(docs, jobs.SCHEDULES)
    return to_training_order(
        assign_positions(docs, word_count("text"), schedules, jobs.MIX_CONFIG)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences. Upsampled documents are packed once per occurrence.

    Sequences are numbered from 0 in the order the mixing stage wrote their first documents.
    """
    keyed_df = docs.select("doc_id", "text", write_order_key().alias("place"))
    packed_df = jobs.build_packing_plan(keyed_df, keep=["place"])
    return renumber_sequences(packed_df, ["place", "piece"]).drop("place")


PIPELINE_STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("pii", mask),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage's name.

    If ``output_dir`` is omitted, results go to a new path in the cluster's shared directory.
    """
    outputs = Outputs(spark, output_dir)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = outputs.write_table(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, since the text may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
