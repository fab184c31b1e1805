"""Test that fold assignment on a large joined table does not recompute the joins."""

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from tests.support.plans import get_physical_plan
from txscore.operators import ranking
from txscore.operators.enrich import BROADCAST_BYTES_KEY, MasterList, enrich
from txscore.operators.folds import assign_stratified_folds
from txscore.runtime import estimate_input_bytes
from txscore.schema import LABEL


@pytest.fixture(params=["1000000", "1"], ids=["broadcast", "shuffled"])
def joined(request, spark, tmp_path, session_setting):
    session_setting(BROADCAST_BYTES_KEY, request.param)
    spark.range(6000).selectExpr(
        "IF(id % 1000 = 7, NULL, id) AS id",
        "id % 50 AS shop",
        "id % 3 AS till",
        f"int(id % 11 = 0) AS {LABEL}",
    ).write.parquet(str(tmp_path / "rows"))
    shops = MasterList(
        "shops", "shop", spark.range(45).selectExpr("id % 40 AS shop", "id AS x")
    )
    tills = MasterList(
        "tills", "till", spark.range(2).selectExpr("id AS till", "id AS y")
    )
    return enrich(spark.read.parquet(str(tmp_path / "rows")), [shops, tills])


def test_large_join_is_evaluated_once_and_yields_same_folds(spark, joined, monkeypatch):
    def collect_folds(df):
        folds_df = assign_stratified_folds(
            df.select("id", LABEL, "x", "y"), "id", ties=["x", "y"]
        )
        return sorted(map(repr, folds_df.collect()))

    n_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda x: n_calls.add(1) or x, "bigint")
    expected = collect_folds(joined)
    monkeypatch.setattr(ranking, "SLICE_BYTES", estimate_input_bytes(joined) // 10)
    assert collect_folds(joined.withColumn("x", counting_udf("x"))) == expected
    assert n_calls.value == len(expected)


def test_partitions_are_balanced_and_boundary_sampling_skips_joins(joined):
    sample_df = ranking._sample_distinct_keys(joined, [LABEL, "id"], 500)
    assert "Join" not in get_physical_plan(sample_df)
    assert 250 < sample_df.count() < 750
    partitioned_df = ranking._partition_by_sampled_bounds(joined, [LABEL, "id"], 6)
    sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(sizes), sum(sizes)) == (6, 6600)
    assert max(sizes) < 1400
