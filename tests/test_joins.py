"""Tests for lookup join semantics, large lookup tables and skewed join keys."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support.compare import assert_same_rows, assert_same_table, run_sql
from tests.support.plans import get_physical_plan
from txscore.errors import MissingColumnsError
from txscore.operators.enrich import (
    BROADCAST_BYTES_KEY,
    MasterList,
    enrich,
    lookup_join,
)
from txscore.plans import (
    enrichment,
    enrichment_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
)
from txscore.runtime import create_local_df


@pytest.fixture
def sides(spark):
    left_rows = [(1, "a", 10), (2, "b", 20), (3, "z", 30), (4, None, 40)]
    lookup_rows = [("a", 1), ("b", 2), ("b", 3), (None, 9)]
    return (
        create_local_df(spark, left_rows, "id int, k string, v int"),
        create_local_df(spark, lookup_rows, "k string, v int"),
    )


def test_join_fans_out_duplicate_keys_matches_nulls_and_suffixes_conflicting_columns(
    sides,
):
    joined_df = lookup_join(*sides, "k")
    assert joined_df.columns == ["id", "k", "v_x", "v_y"]
    expected = [(1, 10, 1), (2, 20, 2), (2, 20, 3), (3, 30, None), (4, 40, 9)]
    assert_same_rows(joined_df.drop("k"), expected)


def test_null_keys_can_be_left_unmatched(sides):
    joined_df = lookup_join(*sides, "k", match_null_keys=False, matched="found")
    assert_same_rows(joined_df.filter("NOT found").select("id"), [(3,), (4,)])


def test_missing_join_key_raises_clear_error(sides):
    with pytest.raises(
        MissingColumnsError, match="the lookup table lacks needed columns: id"
    ):
        lookup_join(*sides, "id")


def test_lookup_above_broadcast_threshold_is_shuffled_without_skew(
    spark, session_setting
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "1")
    session_setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS k")
    lookup_df = spark.range(90_000).selectExpr("id AS k", "id * 2 AS v")
    assert "Broadcast" in get_physical_plan(lookup_join(df, lookup_df, "k"))

    session_setting(BROADCAST_BYTES_KEY, "1000")
    joined_df = lookup_join(df, lookup_df, "k")
    assert "Broadcast" not in get_physical_plan(joined_df)
    sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(expr("count_if(v = 2 * k)"))
        .collect()
    )
    assert sum(size for _, size in sizes) == 90_000
    assert max(size for _, size in sizes) < 90_000 / 5


def test_duplicate_transactions_are_spread_across_partitions(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 90_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k"
    )
    master = MasterList(
        "list", "k", spark.range(90_000).selectExpr("id AS k", "id * 2 AS v")
    )
    sizes = enrich(df, [master]).groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in sizes) < 90_000 / 5


def test_large_key_only_lookup_avoids_shuffle(spark, session_setting):
    session_setting(BROADCAST_BYTES_KEY, "1000")
    keys_df = spark.range(9000).selectExpr("IF(id < 3, NULL, least(id, 8998)) AS k")
    df = create_local_df(spark, zip([None, 5, 8998, -1]), "k long")
    enriched_df = enrich(df, [MasterList("list", "k", keys_df)])
    assert "hashpartitioning" not in get_physical_plan(enriched_df)
    assert_same_rows(enriched_df, zip([None, None, None, 5, 8998, 8998, -1]))


@pytest.mark.parametrize(
    "job, sql",
    [
        (enrichment.star_enrich, enrichment_sql.WIDE_TRAINING_TABLE),
        (ingest.csv_inbox_scoring, ingest_sql.INBOX_SCORES),
        (incremental.stream_daily_metrics, incremental_sql.DAILY_METRICS),
        (incremental.score_table_upsert, incremental_sql.CURRENT_SCORES),
        (profiling.class_counts, profiling_sql.CLASS_COUNTS),
    ],
    ids=["batch", "inbox", "stream", "upsert", "keys only"],
)
def test_salted_shuffle_joins_match_reference_sql(
    spark, small_dir, session_setting, job, sql
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_table(job(spark, small_dir).toArrow(), run_sql(small_dir, sql))
