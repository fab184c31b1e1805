"""Tests for scratch directories, physical plans, Spark ML integration and the CLI."""

import pickletools
import re
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import get_physical_plan
from txscore import cli
from txscore.errors import InputError
from txscore.estimators import BalancedTreeClassifier
from txscore.perceptron.kernel import ShardTrainer
from txscore.perceptron.shards import Shards
from txscore.plans import (
    enrichment,
    evaluation,
    features,
    ingest,
    perceptrons,
    profiling,
    scoring,
    trees,
)
from txscore.runtime import (
    run_in_parallel,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from txscore.schema import LABEL
from txscore.tree import blocks
from txscore.tree.growth import TreeSettings
from txscore.tree.search import SplitSearch


def make_mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:/shared"
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_cluster_session({}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_table():
        return Path(urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path)

    with scratch_scope():
        outer_path = write_scratch_table()
        with scratch_scope():
            inner_paths = run_in_parallel(
                spark, write_scratch_table, write_scratch_table
            )
            assert all(path.exists() for path in inner_paths)
        assert outer_path.exists() and not any(path.exists() for path in inner_paths)


@pytest.mark.parametrize(
    "job, owner, scan",
    [
        (partial(trees.tree_fit, max_leaves=4), SplitSearch, "best_splits"),
        (partial(perceptrons.perceptron_fit, epochs=3), Shards, "train"),
    ],
    ids=["tree", "perceptron"],
)
def test_training_recovers_from_cache_eviction(
    spark, odd_dir, monkeypatch, job, owner, scan
):
    expected, original, n_evicted = (
        collect_tuples(job(spark, odd_dir)),
        getattr(owner, scan),
        0,
    )

    def evict_cache_and_scan(*args):
        nonlocal n_evicted
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            n_evicted += 1
        return original(*args)

    monkeypatch.setattr(owner, scan, evict_cache_and_scan)
    assert collect_tuples(job(spark, odd_dir)) == expected
    assert n_evicted and not spark._jsc.getPersistentRDDs()


@pytest.mark.parametrize(
    "task_code", [blocks.tally_bins, ShardTrainer([], [], [], 1, [0])]
)
def test_executors_do_not_need_package_installed(task_code):
    operations = list(
        pickletools.genops(pickletools.optimize(cloudpickle.dumps(task_code, 2)))
    )
    imports = [name for opcode, name, _ in operations if opcode.name == "GLOBAL"]
    assert imports and not any(name.startswith("txscore") for name in imports)


@pytest.mark.parametrize(
    "job",
    [
        scoring.tree_predict,
        scoring.perceptron_predict,
        scoring.model_disagreements,
        scoring.tree_decision_paths,
        features.one_hot_drop_first,
        enrichment.star_enrich,
        ingest.csv_rejects,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search(r"\bExchange\b|Python|Arrow|Cartesian|NestedLoop", plan)


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(evaluation.hard_label_auc(spark, small_dir))
    assert "PushedFilters: [In(tx_fraud, [0,1])]" in plan
    assert "failure_code" not in plan
    assert "StringStartsWith(file_name" in get_physical_plan(
        ingest.csv_rejects(spark, small_dir)
    )


def test_tree_classifier_works_as_spark_ml_pipeline_stage(spark):
    df = spark.range(40).selectExpr("id", f"int(id % 10 >= 7) AS {LABEL}")
    stages = [
        SQLTransformer(statement="SELECT *, id % 10 AS digit FROM __THIS__"),
        BalancedTreeClassifier(TreeSettings(2, ("id", "digit"))),
    ]
    scored_df = Pipeline(stages=stages).fit(df).transform(df)
    assert scored_df.filter(f"predicted != {LABEL}").isEmpty()


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path):
    args = ["file_class_balance", "--data-dir", odd_dir, "--output-dir", str(tmp_path)]
    assert cli.main([*args, "--folds", "50"]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "file_class_balance.parquet")),
        collect_tuples(profiling.file_class_balance(spark, odd_dir, folds=50)),
    )


@pytest.mark.usefixtures("spark")
def test_cli_reports_missing_input(tmp_path, caplog):
    assert cli.main(["class_counts", "--data-dir", str(tmp_path)]) == 2
    assert "neither transactions_train.parquet nor" in caplog.text
