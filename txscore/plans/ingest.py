"""Jobs that process the inbox of raw CSV files.

They read the ``csv_lines`` table if it exists, otherwise the files in the data directory itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from txscore.operators.enrich import MasterList, enrich
from txscore.operators.ranking import with_running_totals
from txscore.plans.saved_models import saved_tree
from txscore.runtime import run_in_parallel, scratch_scope
from txscore.schema import (
    AMOUNTS,
    JOIN_KEYS,
    LABEL,
    LABELLED_PAYMENT_SCHEMA,
    MASTER_KEYS,
    TEST,
    TRAIN,
)
from txscore.sources.data_folder import DataFolder
from txscore.sources.outputs import Outputs
from txscore.sources.raw_tables import RawTables

TRANSACTION_FILES = "transactions_"

# Required columns, keyed by (job, file prefix).
REQUIRED_COLUMNS = {
    ("tree", TRAIN): (*JOIN_KEYS, *AMOUNTS, LABEL),
    ("tree", TEST): ("tx_id", *JOIN_KEYS, *AMOUNTS),
    ("perceptron", TRAIN): tuple(
        name for name in LABELLED_PAYMENT_SCHEMA if name != "tx_id"
    ),
}


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw transaction files into one typed table, parsing each with its own header.

    Writes the accepted records as ``transactions`` and the rejected lines as ``quarantine``.
    """
    records = (
        DataFolder(spark, data_dir)
        .inbox(TRANSACTION_FILES)
        .read(LABELLED_PAYMENT_SCHEMA)
        .stored()
    )
    outputs = Outputs(spark, output_dir)
    accepted_df, _ = run_in_parallel(
        spark,
        lambda: outputs.write_table(records.accepted, "transactions"),
        lambda: outputs.write_table(records.rejected, "quarantine"),
    )
    return accepted_df


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected raw lines and their rejection reasons, so they can be fixed upstream."""
    return (
        DataFolder(spark, data_dir)
        .inbox(TRANSACTION_FILES)
        .read(LABELLED_PAYMENT_SCHEMA)
        .rejected
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types from all its values, to reveal schema differences."""
    return DataFolder(spark, data_dir).inbox(TRANSACTION_FILES).infer_types()


def csv_inferred_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each raw file to the master tables using an inferred schema, and profile every column.

    Any numeric column can then be used as a tree feature. Writes the rows with their inferred types
    as ``joined``, their locations as ``joined_files`` and the excluded lines as ``left_out``.
    Skipped files are reported as ``set_aside``.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    data.open("csv_lines", *MASTER_KEYS)
    masters = [
        MasterList(name, key, data.as_held(name, key))
        for name, key in MASTER_KEYS.items()
    ]
    with scratch_scope():
        tables = RawTables(data.inbox(TRANSACTION_FILES), masters)
        profile_df, *_ = run_in_parallel(
            spark,
            lambda: outputs.write_table(tables.profile(), "column_profile"),
            lambda: tables.write(outputs, "joined"),
            lambda: outputs.write_table(tables.left_out, "left_out"),
            lambda: outputs.write_report(tables.set_aside, "set_aside"),
        )
    return profile_df


def prefix_scan(
    spark: SparkSession, data_dir: str, *, prefix: str = TRAIN
) -> DataFrame:
    """Return a batch number and total, loadable and fraud counts per file matching ``prefix``."""
    files = DataFolder(spark, data_dir).inbox(prefix)
    flags_df = files.read(LABELLED_PAYMENT_SCHEMA).rows.selectExpr(
        "file_name",
        "1 AS n_records",
        "int(reason IS NULL) AS n_loaded",
        f"int(reason IS NULL AND {LABEL} <=> 1) AS n_fraud",
    )
    count_cols = flags_df.columns[1:]
    file_counts_df = (
        flags_df.union(files.headers.selectExpr("file_name", "0", "0", "0"))
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    numbered_df = with_running_totals(
        file_counts_df, {"batch_no": lit(1)}, order_by=["file_name"]
    )
    return numbered_df.select("file_name", col("batch_no").cast("int"), *count_cols)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header for the columns required by the jobs that read it."""
    files = DataFolder(spark, data_dir).inbox(TRANSACTION_FILES)
    checks = (
        files.missing_columns(required_cols)
        .filter(col("file_name").startswith(prefix))
        .select("file_name", lit(job).alias("job"), "missing_columns")
        for (job, prefix), required_cols in REQUIRED_COLUMNS.items()
    )
    return reduce(DataFrame.union, checks).withColumn(
        "usable", size("missing_columns") == 0
    )


def csv_inbox_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw test files, score them with the saved tree and write the score file.

    Files missing a required column are skipped and reported as ``unusable_files``. Rejected lines
    from the remaining files are written to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    data.open("csv_lines", "saved_tree", *MASTER_KEYS)
    files, tree = run_in_parallel(
        spark, lambda: data.inbox(TEST), lambda: saved_tree(data)
    )

    required_cols = REQUIRED_COLUMNS["tree", TEST]
    unusable_df = files.missing_columns(required_cols).filter(
        "size(missing_columns) > 0"
    )
    records = files.having(required_cols).read(LABELLED_PAYMENT_SCHEMA).stored()
    transactions_df = records.accepted.select("file_name", "line_no", *required_cols)
    scored_df = tree.transform(
        enrich(transactions_df, data.masters(tree.features))
    ).select("file_name", "line_no", "tx_id", col("p1").alias(LABEL))
    written_df, *_ = run_in_parallel(
        spark,
        lambda: outputs.write_table(scored_df, "scored_records"),
        lambda: outputs.write_table(records.rejected, "quarantine"),
        lambda: outputs.write_report(unusable_df, "unusable_files"),
    )
    outputs.write_scores(written_df, LABEL)
    return written_df
