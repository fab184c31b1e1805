"""Incremental jobs produce the same result regardless of batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import naive_perceptron as naive
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    collect_tuples,
)
from tests.support.stops import Stopped, crash_at_step
from tests.support.tables import (
    make_edge_case_tables,
    read_table,
    write_table,
    write_tables,
)
from txscore.plans import incremental, incremental_sql, ingest_sql
from txscore.schema import LABEL, TEST, TRAIN
from txscore.sources.data_folder import DataFolder
from txscore.streaming.ingest import quarantine_table, watch_inbox
from txscore.streaming.monitoring import track_class_weights
from txscore.streaming.score_table import ScoreTable


class StreamingInput:
    """The edge-case tables, one of which arrives in three batches of complete source files."""

    def __init__(self, directory, table):
        tables = make_edge_case_tables()
        self._rows, self._table = tables.pop(table), table
        self.data_dir = write_tables(directory, tables)

    def rows(self, batch_id):
        def get_batch_id(index, row):
            file_name = row.get("file_name") or row.get("source_file")
            return (sum(file_name.encode()) if file_name else index) % 3

        return [
            row
            for index, row in enumerate(self._rows)
            if get_batch_id(index, row) == batch_id
        ]

    def deliver(self, batch_id):
        path = f"{self.data_dir}/{self._table}.parquet/{batch_id}.parquet"
        write_table(path, self._table, self.rows(batch_id))


def delete_last_commit(output_dir):
    """Simulate a crash after a batch writes its output but before its checkpoint commit."""
    last_commit = max(output_dir.glob("*/checkpoint/commits/[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


STREAM_CASES = [
    (incremental.stream_tree_scoring, TEST, incremental_sql.TREE_SCORES),
    (incremental.stream_perceptron_alerts, TEST, incremental_sql.PERCEPTRON_ALERTS),
    (incremental.stream_feature_profile, TEST, incremental_sql.TEST_FEATURE_PROFILE),
    (incremental.stream_class_weights, TRAIN, incremental_sql.CLASS_WEIGHTS),
    (incremental.stream_daily_metrics, TRAIN, incremental_sql.DAILY_METRICS),
    (incremental.stream_leaf_refresh, TRAIN, incremental_sql.REFRESHED_LEAVES),
    (incremental.stream_csv_ingest, "csv_lines", incremental_sql.INGESTED_RECORDS),
]


@pytest.mark.parametrize(
    "job, table, sql", STREAM_CASES, ids=[job.__name__ for job, *_ in STREAM_CASES]
)
def test_output_is_exactly_once_across_restarts_and_replay(
    spark, tmp_path, job, table, sql
):
    source = StreamingInput(tmp_path / "data", table)
    output_dir = tmp_path / "output"
    for batch_id in (2, 0):
        source.deliver(batch_id)
        job(spark, source.data_dir, output_dir)
    delete_last_commit(output_dir)
    source.deliver(1)
    result = job(spark, source.data_dir, output_dir)
    assert_same_table(result.toArrow(), run_sql(source.data_dir, sql))


@pytest.mark.parametrize(
    "job, table, sql", STREAM_CASES, ids=[job.__name__ for job, *_ in STREAM_CASES]
)
def test_backlog_is_committed_in_batches_with_same_result(
    spark, tmp_path, job, table, sql
):
    tables = make_edge_case_tables()
    rows = tables.pop(table)
    data_dir = write_tables(tmp_path / "data", tables)
    for part in range(3):
        write_table(f"{data_dir}/{table}.parquet/{part}.parquet", table, rows[part::3])
    result = job(spark, data_dir, tmp_path / "output", files_per_batch=2)
    assert len(list(tmp_path.glob("output/*/checkpoint/commits/[0-9]"))) == 2
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def test_ingest_quarantines_bad_lines(spark, odd_dir, tmp_path):
    incremental.stream_csv_ingest(spark, odd_dir, tmp_path)
    rejected_sql = (
        f"FROM ({ingest_sql.REJECTED_LINES}) WHERE starts_with(file_name, '{TRAIN}')"
    )
    quarantined_df = quarantine_table(spark, tmp_path / "ingested").read().drop("step")
    assert_same_table(quarantined_df.toArrow(), run_sql(odd_dir, rejected_sql))


def test_watch_inbox_loads_each_matching_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "notes.csv").write_text("TX_ID\nignored\n")
    (inbox / "new 1.csv").write_text("TX_ID,TX_FRAUD\nA,0\n")
    watch_inbox(spark, inbox, "new", tmp_path / "job").catch_up()
    (inbox / "new 2.csv").write_text("TX_FRAUD,TX_ID\n1,B\n")
    loaded_df = watch_inbox(spark, inbox, "new", tmp_path / "job").catch_up()
    expected = [("new 1.csv", "A", 0), ("new 2.csv", "B", 1)]
    assert_same_rows(loaded_df.select("file_name", "tx_id", LABEL), expected)


def test_job_publishes_results_while_query_is_active(spark, tmp_path):
    source = StreamingInput(tmp_path / "data", TRAIN)
    source.deliver(0)
    job = track_class_weights(
        DataFolder(spark, source.data_dir).stream(TRAIN), tmp_path / "job"
    )
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        snapshot = job.result().toArrow()
        assert_same_table(
            snapshot, run_sql(source.data_dir, incremental_sql.CLASS_WEIGHTS)
        )
        assert query.isActive
    finally:
        query.stop()


def test_score_table_upserts_each_file_once_across_crashes_and_reruns(spark, tmp_path):
    source = StreamingInput(tmp_path / "data", TRAIN)
    output_dir = tmp_path / "output"

    def upsert():
        return incremental.score_table_upsert(
            spark, source.data_dir, output_dir, deliveries=1
        )

    source.deliver(2)
    upsert()
    source.deliver(0)
    with crash_at_step(2), pytest.raises(Stopped):
        upsert()
    source.deliver(1)
    upsert()
    assert_same_table(
        upsert().toArrow(), run_sql(source.data_dir, incremental_sql.CURRENT_SCORES)
    )

    file_counts_sql = (
        f"SELECT source_file, count(*), count(*) - count(tx_id) FROM {TRAIN} GROUP BY 1"
    )
    null_id_sql = f"SELECT source_file, row_no FROM {TRAIN} WHERE tx_id IS NULL"
    table = ScoreTable(spark, output_dir / "score_table")
    for df, sql in [
        (table.merged_files(), file_counts_sql),
        (table.rows_without_id(), null_id_sql),
    ]:
        assert_same_rows(df.drop("step"), collect_tuples(run_sql(source.data_dir, sql)))


def test_streaming_training_processes_each_batch_once_and_learns_new_categories(
    spark, tmp_path
):
    rows = naive.filter_labelled(make_edge_case_tables()[TRAIN])
    # One row per batch makes the row order, and therefore the weights, deterministic.
    batches = [{**rows[n], LABEL: n % 2} for n in range(4)]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def train():
        job = incremental.stream_perceptron_training
        return job(spark, data_dir, output_dir, epochs_per_batch=1)

    for batch_id, row in enumerate(batches):
        write_table(data_dir / f"{TRAIN}.parquet" / f"{batch_id}.parquet", TRAIN, [row])
        if batch_id == 1:
            with crash_at_step(batch_id), pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                train()
        if batch_id == 2:
            delete_last_commit(output_dir)
        model = train()

    names = [name for _, name, _ in collect_tuples(model)]
    assert {
        f"card_brand_{naive.get_category(row, 'card_brand')}" for row in batches
    } <= set(names)
    expected = naive.train(batches, names, [0] * len(names), epochs=1)
    assert_same_rows(model, naive.to_weight_rows(names, expected))


def test_streaming_training_does_not_degrade_initial_model(spark, medium_dir):
    rows = naive.filter_labelled(read_table(medium_dir, TRAIN))
    fraud_rows = [row for row in rows if row[LABEL] == 1]
    saved_weights = {
        row["feature"]: row["weight"] for row in read_table(medium_dir, "saved_weights")
    }
    _, names, trained = zip(
        *collect_tuples(incremental.stream_perceptron_training(spark, medium_dir))
    )
    initial = [saved_weights.get(name) or 0.0 for name in names]
    assert naive.count_correct(trained, rows, names) >= naive.count_correct(
        initial, rows, names
    )
    assert naive.count_correct(trained, fraud_rows, names) >= len(fraud_rows) / 10
