"""Test that training jobs handle empty and single-class training data."""

import pytest

from tests.support.compare import assert_same_table, run_sql, collect_tuples
from tests.support.tables import make_edge_case_tables, write_tables
from txscore.plans import evaluation, evaluation_sql, perceptrons, trees, trees_sql
from txscore.schema import LABEL, TRAIN


@pytest.fixture(scope="module")
def all_fraud_dir(tmp_path_factory):
    tables = make_edge_case_tables()
    tables[TRAIN] = [{**row, LABEL: 1} for row in tables[TRAIN]]
    return write_tables(tmp_path_factory.mktemp("all_fraud"), tables)


@pytest.mark.parametrize(
    "job, n_rows",
    [
        (trees.fraud_scoring_job, 0),
        (trees.tree_per_file_evaluation, 0),
        (perceptrons.per_file_evaluation, 0),
        (perceptrons.perceptron_carry_over, 0),
        (perceptrons.model_comparison, 10),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, n_rows):
    assert len(collect_tuples(job(spark, empty_dir))) == n_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (trees.best_gini_split, trees_sql.BEST_SPLIT_PER_FEATURE),
        (trees.single_rule_scoring, trees_sql.SINGLE_RULE_SCORES),
        (evaluation.tree_node_report, evaluation_sql.TREE_NODE_REPORT),
    ],
    ids=["splits", "single rule", "node report"],
)
def test_missing_class_has_zero_proportion(spark, all_fraud_dir, job, sql):
    assert_same_table(job(spark, all_fraud_dir).toArrow(), run_sql(all_fraud_dir, sql))
