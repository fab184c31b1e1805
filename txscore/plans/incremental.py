"""Jobs that take in only what is new since their last run on the same output folder.

The ``stream_*`` jobs read a table's Parquet files as a stream, catch up with them, and return their
current result. They commit after every ``files_per_batch`` files, by default one for each core, or
more if they are joined to master lists and either those or the backlog are large. To keep one
running, build it from `txscore.streaming` and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txscore.operators.enrich import lookup_join
from txscore.operators.ranking import with_running_totals
from txscore.perceptron.inputs import INPUT_COLUMNS, InputLayout
from txscore.perceptron.model import Perceptron
from txscore.perceptron.shards import RUN_ROWS
from txscore.perceptron.training import RATE, Schedule
from txscore.plans.saved_models import load_saved_perceptron, saved_tree, saved_weights
from txscore.runtime import scratch_scope, materialize_summary
from txscore.schema import (
    AMOUNTS,
    JOIN_KEYS,
    LABEL,
    MASTER_KEYS,
    TEST,
    TRAIN,
    TREE_FEATURES,
)
from txscore.sources.data_folder import DataFolder
from txscore.sources.outputs import Outputs
from txscore.streaming import monitoring
from txscore.streaming.ingest import ingest_lines, watch_inbox
from txscore.streaming.learning import train_on_stream
from txscore.streaming.score_table import ScoreTable
from txscore.streaming.scoring import alert_stream, score_stream


def score_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 2,
) -> DataFrame:
    """Merge the training files that are new into a table of current scores by payment id.

    The files are merged in name order in that many ``deliveries``, each committed on its own, so
    that a stop costs at most one of them.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    data.open("saved_tree", TRAIN, *MASTER_KEYS)
    tree = saved_tree(data)
    masters = data.masters(tree.features)
    rows = data.train("tx_id", "row_no", "source_file", LABEL, *JOIN_KEYS, *AMOUNTS)

    with scratch_scope():
        files = rows.select("source_file").distinct()
        numbered = with_running_totals(
            files, {"file_no": lit(1)}, order_by=["source_file"]
        )
        delivery_no = f"(file_no - 1) * {deliveries} DIV file_no_total AS delivery_no"
        assigned = materialize_summary(numbered.selectExpr("source_file", delivery_no))
    rows = lookup_join(rows, assigned, "source_file")

    table = ScoreTable(spark, outputs.child("score_table"))
    for number in range(deliveries):
        table.merge(
            rows.filter(col("delivery_no") == number).drop("delivery_no"), masters, tree
        )
    return table.read()


def stream_tree_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich and score test transactions with the saved tree as they arrive."""
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    tree = saved_tree(data)
    arriving = data.enriched_stream(TEST, "tx_id", *tree.features)
    return score_stream(
        arriving, tree, Outputs(spark, output_dir).child("tree_scores")
    ).catch_up()


def stream_perceptron_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep one alert per test payment that the saved perceptron flags, however often it is sent."""
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    folder = Outputs(spark, output_dir).child("alerts")
    arriving = data.stream(TEST, "tx_id", *INPUT_COLUMNS)
    return alert_stream(arriving, load_saved_perceptron(data), folder).catch_up()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load each new training file of the inbox once, and quarantine its bad lines.

    The inbox is the data folder's ``csv_lines`` table or, if it has none, the folder itself.
    """
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    folder = Outputs(spark, output_dir).child("ingested")
    if not data.has("csv_lines"):
        return watch_inbox(spark, data_dir, TRAIN, folder, files_per_batch).catch_up()
    arriving = data.stream("csv_lines").filter(col("file_name").startswith(TRAIN))

    def all_lines() -> DataFrame:
        return DataFolder(spark, data_dir).table("csv_lines")

    return ingest_lines(arriving, all_lines, folder).catch_up()


def stream_class_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep class counts and balanced class weights current as labelled transactions arrive."""
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    arriving = data.stream(TRAIN, LABEL)
    folder = Outputs(spark, output_dir).child("class_weights")
    return monitoring.track_class_weights(arriving, folder).catch_up()


def stream_feature_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep running statistics of the features of arriving test transactions."""
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    arriving = data.enriched_stream(TEST, *TREE_FEATURES)
    folder = Outputs(spark, output_dir).child("feature_profile")
    return monitoring.track_feature_profile(arriving, TREE_FEATURES, folder).catch_up()


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the saved tree's accuracy and ROC area per day, correcting past days for late rows."""
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    folder = Outputs(spark, output_dir).child("daily_metrics")
    tree = saved_tree(data)
    arriving = data.enriched_stream(TRAIN, "tx_ts", LABEL, *tree.features)
    return monitoring.track_daily_metrics(arriving, tree, folder).catch_up()


def stream_leaf_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Re-estimate the saved tree's leaf probabilities from arriving labels, keeping its rules."""
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    folder = Outputs(spark, output_dir).child("leaves")
    tree = saved_tree(data)
    arriving = data.enriched_stream(TRAIN, LABEL, *tree.features)
    return monitoring.track_leaves(arriving, tree, folder).catch_up()


def stream_perceptron_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rate: float = RATE,
    epochs_per_batch: int = 5,
    run_rows: int = RUN_ROWS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep training the saved perceptron on arriving labels, and return its current weights."""
    data = DataFolder(spark, data_dir, files_per_batch=files_per_batch)
    folder = Outputs(spark, output_dir).child("perceptron")
    known = saved_weights(data)
    start = Perceptron.by_name(InputLayout.from_names(known), known)
    arriving = data.stream(TRAIN, "row_no", *INPUT_COLUMNS, LABEL)
    per_batch = Schedule(rate, epochs_per_batch)
    return train_on_stream(arriving, start, per_batch, folder, run_rows).catch_up()
