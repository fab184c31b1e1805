"""Per-batch data sent to the driver does not grow with lookup table size or partition count."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import assert_same_table, run_sql
from tests.support.tables import make_edge_case_tables, write_table, write_tables
from txscore.operators import enrich as joins
from txscore.plans import incremental, incremental_sql
from txscore.schema import TEST, TRAIN
from txscore.streaming import job


def test_large_lookup_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    n_files = 16 * spark.sparkContext.defaultParallelism
    rows = tables.pop(TRAIN)
    data_dir = write_tables(tmp_path / "data", tables)
    for part in range(n_files):
        write_table(
            f"{data_dir}/{TRAIN}.parquet/{part}.parquet", TRAIN, rows[part::n_files]
        )
    path = tmp_path / "data" / "customers.parquet"
    inactive = pa.table({"customer_id": [f"idle{n:06}" for n in range(200_000)]})
    customers = pa.concat_tables(
        [pq.read_table(path), inactive], promote_options="default"
    )
    pq.write_table(customers, path, compression="zstd", use_dictionary=False)
    assert path.stat().st_size < 2**19
    is_broadcast, original_join = {}, joins._join

    def spy_join(df, lookup, keys, hot_keys, *args):
        if df.isStreaming:
            is_broadcast[keys[0]] = hot_keys is None
        return original_join(df, lookup, keys, hot_keys, *args)

    monkeypatch.setattr(joins, "_join", spy_join)
    result = incremental.stream_leaf_refresh(spark, data_dir, tmp_path / "output")
    assert is_broadcast == {
        "customer_id": False,
        "merchant_id": True,
        "terminal_id": True,
    }
    assert len(list(tmp_path.glob("output/*/checkpoint/commits/[0-9]*"))) == 1
    assert_same_table(
        result.toArrow(), run_sql(data_dir, incremental_sql.REFRESHED_LEAVES)
    )


def test_running_statistics_use_at_most_one_task_per_core(
    spark, tmp_path, session_setting, monkeypatch
):
    sc = spark.sparkContext
    task_counts = []
    original_evaluated = job.evaluated
    session_setting("spark.sql.shuffle.partitions", str(5 * sc.defaultParallelism))

    def spy_evaluated(batch_df):
        tracker = sc.statusTracker()
        job_group = sc.getLocalProperty("spark.jobGroup.id")
        previous_job_ids = set(tracker.getJobIdsForGroup(job_group))
        evaluated_df = original_evaluated(batch_df)
        for job_id in set(tracker.getJobIdsForGroup(job_group)) - previous_job_ids:
            stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
            task_counts.extend(stage.numTasks for stage in stages if stage)
        return evaluated_df

    monkeypatch.setattr(job, "evaluated", spy_evaluated)
    tables = make_edge_case_tables()
    rows = tables.pop(TEST)
    data_dir = write_tables(tmp_path / "data", tables)
    for part in range(2):
        write_table(f"{data_dir}/{TEST}.parquet/{part}.parquet", TEST, rows[part::2])
        result = incremental.stream_feature_profile(
            spark, data_dir, tmp_path / "output"
        )
    assert max(task_counts) <= sc.defaultParallelism
    assert_same_table(
        result.toArrow(), run_sql(data_dir, incremental_sql.TEST_FEATURE_PROFILE)
    )
