"""Test that master table overhead in stream-static joins does not scale with the backlog size."""

import pytest

from tests.support.compare import assert_same_rows, assert_same_table, run_sql
from tests.support.tables import make_edge_case_tables, write_table, write_tables
from txscore.operators import enrich as joins
from txscore.plans import incremental, incremental_sql
from txscore.schema import TEST, TRAIN

JOBS = [
    (incremental.stream_tree_scoring, TEST, incremental_sql.TREE_SCORES),
    (incremental.stream_daily_metrics, TRAIN, incremental_sql.DAILY_METRICS),
    (incremental.stream_leaf_refresh, TRAIN, incremental_sql.REFRESHED_LEAVES),
    (incremental.stream_feature_profile, TEST, incremental_sql.TEST_FEATURE_PROFILE),
]


def test_mid_sized_lookup_is_broadcast_in_batch_but_not_streaming(
    spark, tmp_path, capsys
):
    lookup_df = spark.range(200_000).selectExpr("id", "id * 2 AS v")
    assert joins.can_broadcast(lookup_df)
    spark.range(3).write.parquet(str(tmp_path / "rows"))
    stream_df = spark.readStream.schema("id long").parquet(str(tmp_path / "rows"))
    writer = joins.enrich(
        stream_df, [joins.MasterList("list", "id", lookup_df)]
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        str(tmp_path / "wide"), checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "wide")), [(0, 0), (1, 2), (2, 4)]
    )


@pytest.mark.parametrize(
    "job, table, sql", JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_lookups_larger_than_backlog_are_joined_in_one_micro_batch(
    spark, tmp_path, session_setting, job, table, sql
):
    session_setting(joins.BROADCAST_BYTES_KEY, "1000")
    tables = make_edge_case_tables()
    n_files = spark.sparkContext.defaultParallelism + 1
    padding = [
        {"customer_id": f"idle{n}", "x_customer_id": n / 7}
        for n in range(2000 * n_files)
    ]
    tables["customers"] = [*tables["customers"], *padding]
    rows = tables.pop(table)
    data_dir = write_tables(tmp_path / "data", tables)
    for part in range(n_files):
        write_table(
            f"{data_dir}/{table}.parquet/{part}.parquet", table, rows[part::n_files]
        )
    result_df = job(spark, data_dir, tmp_path / "output")
    assert len(list(tmp_path.glob("output/*/checkpoint/commits/[0-9]"))) == 1
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))


@pytest.mark.parametrize(
    "job, table, sql", JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_large_backlog_with_small_lookups_uses_few_micro_batches(
    spark, tmp_path, job, table, sql
):
    tables = make_edge_case_tables()
    n_files = 16 * spark.sparkContext.defaultParallelism
    rows = tables.pop(table)
    data_dir = write_tables(tmp_path / "data", tables)
    for part in range(n_files):
        write_table(
            f"{data_dir}/{table}.parquet/{part}.parquet", table, rows[part::n_files]
        )
    result_df = job(spark, data_dir, tmp_path / "output")
    assert 1 < len(list(tmp_path.glob("output/*/checkpoint/commits/[0-9]*"))) <= 8
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))
