"""Tests for row positions, running totals and folds, especially in groups spanning partitions."""

from collections import Counter
from itertools import accumulate, pairwise
from statistics import mean

import pytest
from pyspark.sql.functions import col, desc

from tests.support.compare import assert_same_rows, read_csv_folder, collect_tuples
from txscore import runtime
from txscore.errors import InputError
from txscore.operators import ranking
from txscore.operators.folds import (
    exclude_fold,
    assign_random_folds,
    assign_stratified_folds,
)
from txscore.plans import features
from txscore.runtime import create_local_df
from txscore.schema import LABEL


@pytest.fixture(autouse=True)
def many_slices(session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr("id", "IF(id % 2 = 0, NULL, id % 7) AS g")


def ids_by_group(df):
    groups = {}
    for row_id, group in sorted(collect_tuples(df), reverse=True):
        groups.setdefault(group, []).append(row_id)
    return groups


@pytest.mark.parametrize("small_table_rows", [2, 1000], ids=["many spans", "few spans"])
def test_positions_are_consecutive_across_partitions(
    skewed, monkeypatch, small_table_rows
):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", small_table_rows)
    expected = [
        (row_id, group, len(ids), position)
        for group, ids in ids_by_group(skewed).items()
        for position, row_id in enumerate(ids)
    ]
    assert_same_rows(
        ranking.with_position(skewed, [desc("id")], within=["g"]), expected
    )


@pytest.mark.parametrize("window_rows", [10, 1000], ids=["in slices", "in one window"])
def test_running_totals(skewed, monkeypatch, window_rows):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", window_rows)
    expected = [
        (row_id, group, running_total, sum(ids))
        for group, ids in ids_by_group(skewed).items()
        for row_id, running_total in zip(ids, accumulate(ids))
    ]
    totals_df = ranking.with_running_totals(
        skewed, {"sum": col("id")}, [desc("id")], ["g"]
    )
    assert_same_rows(totals_df, expected)


def test_random_folds_assign_remainder_to_last_fold(spark):
    df = spark.range(13).selectExpr("id", "id < 11 AS large")
    folds_df = assign_random_folds(df, "id", folds=3, within=["large"])
    sizes = Counter(collect_tuples(folds_df.select("large", "fold")))
    assert sizes == {(True, 0): 3, (True, 1): 3, (True, 2): 5, (False, None): 2}


def test_random_folds_depend_only_on_seed_and_rows_in_group(spark):
    df = spark.range(3000).selectExpr("id", "id < 2000 AS first")

    def get_first_group_folds(input_df, seed):
        folds_df = assign_random_folds(input_df, "id", seed=seed, within=["first"])
        return [
            fold
            for _, fold in sorted(
                collect_tuples(folds_df.filter("first").select("id", "fold"))
            )
        ]

    folds = get_first_group_folds(df, seed=1)
    assert folds == get_first_group_folds(df.filter("first").repartition(3), seed=1)
    assert folds != get_first_group_folds(df, seed=2)
    assert 0.45 < mean(folds[:1000]) < 0.55
    assert (
        0.45 < mean(previous == current for previous, current in pairwise(folds)) < 0.55
    )


def test_random_kfold_splits_each_file_in_half_and_reports_small_files(
    spark, odd_dir, tmp_path
):
    folds_df = features.random_kfold(spark, odd_dir, tmp_path)
    sizes = Counter(name for (name,) in collect_tuples(folds_df.select("source_file")))
    expected = [
        (name, fold, (n + fold) // 2)
        for name, n in sizes.items()
        for fold in (0, 1)
        if n > 1
    ]
    expected.append(("transactions_train_single.csv", None, 1))
    assert_same_rows(folds_df.groupBy("source_file", "fold").count(), expected)
    assert read_csv_folder(tmp_path / "reports" / "files_too_small") == [
        {"source_file": "transactions_train_single.csv", "n_rows": "1"}
    ]


@pytest.mark.parametrize("first", [0, 1])
def test_stratified_fold_sizes_continue_round_robin_across_classes(spark, first):
    labels = [first] * 7 + [1 - first] * 5
    df = create_local_df(spark, enumerate(labels), f"id int, {LABEL} int")
    folds_df = assign_stratified_folds(df, "id", folds=3)
    assert [row[-1] for row in sorted(collect_tuples(folds_df))] == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        0,
        1,
        1,
        2,
        2,
    ]
    assert exclude_fold(folds_df, 1).count() == 8


def test_single_fold_raises_input_error(spark):
    with pytest.raises(InputError, match="at least 2 folds"):
        assign_random_folds(spark.range(5), "id", folds=1)


def test_partition_count_scales_with_input_size_regardless_of_joins(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "100% of the rows"
    spark.range(40_000).selectExpr("id", "xxhash64(id) AS x").write.parquet(
        str(input_dir)
    )
    n_bytes = sum(file.stat().st_size for file in input_dir.glob("*.parquet"))
    monkeypatch.setattr(ranking, "SLICE_BYTES", n_bytes // 20)
    df = spark.read.parquet(str(input_dir)).join(spark.range(1000), "id", "left")
    sizes = ranking.range_partition_and_sort(df, ["x"]).rdd.glom().map(len).collect()
    assert (len(sizes), sum(sizes)) == (20, 40_000)
    assert max(sizes) < 4000
