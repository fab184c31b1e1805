"""Check jobs against their reference SQL queries on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_table, run_sql
from txscore.plans import (
    enrichment,
    enrichment_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    perceptrons,
    perceptrons_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    trees,
    trees_sql,
)
from txscore.runtime import scratch_scope

EXPECTED_SQL_BY_JOB = {
    trees.single_rule_scoring: trees_sql.SINGLE_RULE_SCORES,
    trees.best_gini_split: trees_sql.BEST_SPLIT_PER_FEATURE,
    perceptrons.model_table_refresh: perceptrons_sql.REFRESHED_MODEL_TABLE,
    scoring.tree_predict: scoring_sql.TREE_PREDICTIONS,
    scoring.scores_csv_sink: scoring_sql.SCORE_FILE,
    scoring.tree_decision_paths: scoring_sql.DECISION_PATHS,
    scoring.top_risk_transactions: scoring_sql.REVIEW_QUEUE,
    scoring.merchant_risk_summary: scoring_sql.MERCHANT_RISK,
    scoring.perceptron_predict: scoring_sql.PERCEPTRON_PREDICTIONS,
    scoring.perceptron_contributions: scoring_sql.PERCEPTRON_TERMS,
    scoring.model_disagreements: scoring_sql.MODEL_DISAGREEMENTS,
    evaluation.accuracy_pct: evaluation_sql.PERCEPTRON_ACCURACY,
    evaluation.hard_label_auc: evaluation_sql.TREE_LABEL_AUC,
    evaluation.ranking_auc: evaluation_sql.RANKING_AUC,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVES,
    evaluation.tree_node_report: evaluation_sql.TREE_NODE_REPORT,
    ingest.csv_scan: ingest_sql.ACCEPTED_RECORDS,
    ingest.csv_rejects: ingest_sql.REJECTED_LINES,
    ingest.csv_type_inference: ingest_sql.INFERRED_TYPES,
    ingest.prefix_scan: ingest_sql.TRAINING_FILE_BATCHES,
    ingest.required_columns_check: ingest_sql.MISSING_COLUMNS,
    ingest.csv_inbox_scoring: ingest_sql.INBOX_SCORES,
    enrichment.left_lookup_join: enrichment_sql.TERMINAL_LOOKUP,
    enrichment.star_enrich: enrichment_sql.WIDE_TRAINING_TABLE,
    enrichment.join_coverage_audit: enrichment_sql.JOIN_COVERAGE,
    enrichment.repeated_master_keys: enrichment_sql.REPEATED_KEYS,
    profiling.class_counts: profiling_sql.CLASS_COUNTS,
    profiling.file_class_balance: profiling_sql.FILE_CLASS_BALANCE,
    profiling.balanced_class_weights: profiling_sql.BALANCED_ROW_WEIGHTS,
    profiling.describe_numeric: profiling_sql.TEST_FEATURE_SUMMARY,
    profiling.feature_profile_by_class: profiling_sql.FEATURE_PROFILE_BY_CLASS,
    profiling.train_test_shift: profiling_sql.TRAIN_TEST_SHIFT,
    profiling.missing_values_per_file: profiling_sql.MISSING_VALUES_PER_FILE,
    profiling.fraud_rate_by_category: profiling_sql.FRAUD_RATE_BY_CATEGORY,
    profiling.timestamp_quality_per_file: profiling_sql.TIMESTAMP_QUALITY,
    profiling.conflicting_labels: profiling_sql.CONFLICTING_LABELS,
    features.feature_label_split: features_sql.FEATURES_AND_LABEL,
    features.parse_timestamp: features_sql.PARSED_TIMES,
    features.numeric_casts: features_sql.NUMERIC_CASTS,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.vocabulary_gaps_per_file: features_sql.VOCABULARY_GAPS,
    features.unseen_categories: features_sql.UNSEEN_CATEGORIES,
    features.one_hot_drop_first: features_sql.ONE_HOT_TEST_ROWS,
    features.perceptron_feature_table: features_sql.PERCEPTRON_INPUTS,
    features.stratified_kfold: features_sql.STRATIFIED_FOLDS,
    features.holdout_splits: features_sql.HOLDOUT_SPLITS,
    features.fold_leakage_audit: features_sql.FOLD_LEAKAGE,
    incremental.score_table_upsert: incremental_sql.CURRENT_SCORES,
    incremental.stream_tree_scoring: incremental_sql.TREE_SCORES,
    incremental.stream_perceptron_alerts: incremental_sql.PERCEPTRON_ALERTS,
    incremental.stream_csv_ingest: incremental_sql.INGESTED_RECORDS,
    incremental.stream_class_weights: incremental_sql.CLASS_WEIGHTS,
    incremental.stream_feature_profile: incremental_sql.TEST_FEATURE_PROFILE,
    incremental.stream_daily_metrics: incremental_sql.DAILY_METRICS,
    incremental.stream_leaf_refresh: incremental_sql.REFRESHED_LEAVES,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Small jobs are mostly idle, so run concurrently."""

    def run_job(job, data_dir):
        with scratch_scope():
            return job(spark, data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
            for job, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(results, request, tables, job):
    expected = run_sql(request.getfixturevalue(tables), EXPECTED_SQL_BY_JOB[job])
    assert_same_table(results[job, tables].result(), expected)
