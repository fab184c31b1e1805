"""Jobs that grow, validate and tune decision trees, up to the whole fraud scoring job.

Those whose name ends in ``_approx`` split at a bin edge where that provably loses at most a share
``tolerance`` of the best gain, which spares the search for an exact threshold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from txscore.functions.metrics import Scorer, hard_label_auc, leaf_ranking_auc, log_loss
from txscore.functions.timestamps import to_utc_date, parse_utc_timestamp
from txscore.operators.enrich import enrich
from txscore.operators.profile import describe
from txscore.plans.saved_models import saved_tree
from txscore.runtime import run_in_parallel, create_local_df, materialize, scratch_scope
from txscore.schema import (
    LABEL,
    LABELLED_PAYMENT_SCHEMA,
    MASTER_KEYS,
    TEST,
    TRAIN,
    TREE_FEATURES,
)
from txscore.sources.data_folder import DataFolder
from txscore.sources.outputs import Outputs, select_submission_columns
from txscore.sources.stored_table import VersionedTable
from txscore.tree.backtest import compute_confusion_matrices, backtest_periods
from txscore.tree.growth import (
    APPROX_TOLERANCE,
    TreeSettings,
    best_split_per_feature,
    fit_tree,
)
from txscore.tree.model import ROOT, as_float
from txscore.tree.reports import feature_split_table, node_table, split_table
from txscore.tree.validation import (
    DEFAULT_LEAF_BUDGET,
    FOLDS,
    Tuning,
    cross_validate,
    cross_validate_per_group,
    score_probabilities,
    tree_folds,
    tune_leaf_budget,
    with_out_of_fold_scores,
)


def fraud_scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Choose a leaf budget by cross-validation, refit, and score every test transaction.

    Writes the ``scores`` file and the ``saved_tree`` table, and reports ``class_counts``,
    ``leaf_budgets``, ``tree_nodes`` and ``test_summary``. Returns the scores.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    train = data.training_rows("row_no", *TREE_FEATURES)
    joined = data.enriched(TEST, "tx_id", *TREE_FEATURES)

    def store_and_describe() -> DataFrame:
        stored = materialize(joined, "test")
        outputs.write_report(describe(stored).coalesce(1), "test_summary")
        return stored

    tuning, test = run_in_parallel(
        spark, lambda: _tune(train, TreeSettings()), store_and_describe
    )
    return select_submission_columns(_publish(tuning, test, outputs), "p1")


def fraud_scoring_job_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = APPROX_TOLERANCE,
) -> DataFrame:
    """Tune, refit and score with approximate thresholds; return training and test rows' leaves.

    Writes what `fraud_scoring_job` does, except for the summary of the test rows.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    train = data.enriched(TRAIN, "row_no", "tx_id", *TREE_FEATURES, LABEL)
    test = materialize(data.enriched(TEST, "tx_id", *TREE_FEATURES), "test")
    tuning = _tune(train.drop("tx_id"), TreeSettings(tolerance=tolerance))
    scored_test = _publish(tuning, test, outputs)

    def of_side(scored: DataFrame, side: str, label: str) -> DataFrame:
        return scored.selectExpr(
            f"'{side}' AS side",
            "tx_id",
            f"int({label}) AS label",
            f"{tuning.max_leaves} AS max_leaves",
            "node_path",
            "p1 AS score",
        )

    known_label = f"IF({LABEL} IN (0, 1), {LABEL}, NULL)"
    scored_train = tuning.tree.transform(train)
    return of_side(scored_train, "train", known_label).union(
        of_side(scored_test, "test", "NULL")
    )


def single_rule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test transactions by the one rule that separates fraud best, as a baseline."""
    data = DataFolder(spark, data_dir)
    stump = fit_tree(data.training_rows(*TREE_FEATURES), TreeSettings(max_leaves=2))
    rule = stump.nodes[ROOT].rule
    return stump.transform(data.enriched(TEST, "tx_id", *stump.features)).select(
        "tx_id",
        lit(rule and rule.feature).cast("string").alias("feature"),
        lit(rule and rule.threshold).cast("double").alias("threshold"),
        col("p1").alias(LABEL),
    )


def best_gini_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best class-balanced threshold over all training rows."""
    rows = DataFolder(spark, data_dir).training_rows(*TREE_FEATURES)
    return feature_split_table(spark, best_split_per_feature(rows))


def best_gini_split_approx(
    spark: SparkSession, data_dir: str, *, tolerance: float = APPROX_TOLERANCE
) -> DataFrame:
    """Find for each feature a threshold whose gain is provably within a tolerance of the best."""
    rows = DataFolder(spark, data_dir).training_rows(*TREE_FEATURES)
    splits = best_split_per_feature(rows, TreeSettings(tolerance=tolerance))
    return feature_split_table(spark, splits)


def tree_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    max_leaves: int = 15,
    features: tuple[str, ...] = TREE_FEATURES,
) -> DataFrame:
    """Grow a class-balanced tree best-first up to a leaf budget, and list its nodes."""
    rows = DataFolder(spark, data_dir).training_rows(*features)
    return node_table(spark, fit_tree(rows, TreeSettings(max_leaves, tuple(features))))


def tree_fit_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    max_leaves: int = 15,
    tolerance: float = APPROX_TOLERANCE,
) -> DataFrame:
    """Grow the tree with approximate thresholds, and list its splits with exact row counts."""
    rows = DataFolder(spark, data_dir).training_rows(*TREE_FEATURES)
    return split_table(
        spark, fit_tree(rows, TreeSettings(max_leaves, tolerance=tolerance))
    )


def cross_validate_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_leaves: int = DEFAULT_LEAF_BUDGET,
    scorer: Scorer = hard_label_auc,
) -> DataFrame:
    """Cross-validate one leaf budget, and give every fold's training and validation score."""
    rows = DataFolder(spark, data_dir).training_rows("row_no", *TREE_FEATURES)
    with scratch_scope():
        return cross_validate(tree_folds(rows), FOLDS, TreeSettings(max_leaves), scorer)


def cross_validate_probabilities(
    spark: SparkSession, data_dir: str, *, scorers: Mapping[str, Scorer] | None = None
) -> DataFrame:
    """Cross-validate every leaf budget on its probabilities, which are what the score file holds.

    ``scorers`` names the result's score columns, by default the ranking ``auc`` and ``log_loss``.
    Each is given the label, the probability and how many rows have both.
    """
    rows = DataFolder(spark, data_dir).training_rows("row_no", *TREE_FEATURES)
    scorers = scorers or {"auc": leaf_ranking_auc, "log_loss": log_loss}
    with scratch_scope():
        return score_probabilities(tree_folds(rows), FOLDS, TreeSettings(), scorers)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, *, max_leaves: int = DEFAULT_LEAF_BUDGET
) -> DataFrame:
    """Score every training row with a tree that never saw it, for honest error analysis."""
    rows = DataFolder(spark, data_dir).training_rows("row_no", *TREE_FEATURES)
    folded = tree_folds(rows, copy_no="copy_no")
    scored = with_out_of_fold_scores(folded, FOLDS, TreeSettings(max_leaves))
    return scored.select("row_no", "copy_no", LABEL, "fold", "p1", "predicted")


def leaf_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate budgets of 2 to 15 leaves, and mark the one that overfits least."""
    rows = DataFolder(spark, data_dir).training_rows("row_no", *TREE_FEATURES)
    return _tune(rows, TreeSettings(), refit=False).sweep


def leaf_budget_sweep_approx(
    spark: SparkSession, data_dir: str, *, tolerance: float = APPROX_TOLERANCE
) -> DataFrame:
    """Cross-validate the leaf budgets with approximate thresholds from each fold's own rows."""
    rows = DataFolder(spark, data_dir).training_rows("row_no", *TREE_FEATURES)
    return _tune(rows, TreeSettings(tolerance=tolerance), refit=False).sweep


def tree_per_file_evaluation(
    spark: SparkSession, data_dir: str, *, max_leaves: int = DEFAULT_LEAF_BUDGET
) -> DataFrame:
    """Cross-validate a separate tree within each training file, to compare months and senders."""
    rows = DataFolder(spark, data_dir).training_rows(
        "source_file", "row_no", *TREE_FEATURES
    )
    return cross_validate_per_group(
        rows, "source_file", FOLDS, TreeSettings(max_leaves)
    )


def tree_monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_leaves: int = DEFAULT_LEAF_BUDGET,
) -> DataFrame:
    """Replay monthly retraining: test each UTC month with the tree of all earlier months.

    Rows without a readable time take no part, and their number is reported as ``untimed_rows``.
    """
    outputs = Outputs(spark, output_dir)
    rows = DataFolder(spark, data_dir, outputs).training_rows("tx_ts", *TREE_FEATURES)
    month = substring_index(
        to_utc_date(parse_utc_timestamp("tx_ts")).cast("string"), "-", 2
    )
    with scratch_scope():
        dated = materialize(rows.withColumn("period", month).drop("tx_ts"), "dated")
        replayed, _ = run_in_parallel(
            spark,
            lambda: backtest_periods(
                dated.filter("period IS NOT NULL"), TreeSettings(max_leaves)
            ),
            lambda: outputs.write_report(
                dated.selectExpr("count_if(period IS NULL) AS n_rows"), "untimed_rows"
            ),
        )
    return replayed.withColumnRenamed("period", "tx_month")


def tree_retrain_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the whole history, and publish the new tree if it beats the saved one.

    Both are tested on the labelled payments in the inbox's training files, which neither has seen.
    Rejected lines go to ``quarantine``. The winner is committed to ``published_trees`` before it
    replaces ``saved_tree`` as a single file, so a stop at any moment leaves a whole model.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    data.open("saved_tree", "csv_lines", TRAIN, *MASTER_KEYS)
    history = data.training_rows("row_no", *TREE_FEATURES)
    saved = saved_tree(data)
    tuning, records = run_in_parallel(
        spark,
        lambda: _tune(history, TreeSettings()),
        lambda: data.inbox(TRAIN).read(LABELLED_PAYMENT_SCHEMA).stored(),
    )
    outputs.write_table(records.rejected, "quarantine")

    rivals = {"saved": saved, "retrained": tuning.tree}
    masters = data.masters([*saved.features, *tuning.tree.features])
    results = compute_confusion_matrices(enrich(records.accepted, masters), rivals)
    winner = max(rivals, key=lambda model: results[model].auc or 0)
    published = rivals[winner].to_table(spark)
    versions = VersionedTable(spark, outputs.child("published_trees"), published.schema)
    versions.replace(published, (versions.last_step() or 0) + 1)
    outputs.write_table(published, "saved_tree")
    report = [
        (
            model,
            len(rivals[model].leaves),
            *result,
            as_float(result.auc),
            model == winner,
        )
        for model, result in results.items()
    ]
    cells = "tp bigint, fp bigint, tn bigint, fn bigint"
    schema = f"model string, n_leaves int, {cells}, auc double, published boolean"
    return create_local_df(spark, report, schema)


def _tune(rows: DataFrame, settings: TreeSettings, refit: bool = True) -> Tuning:
    with scratch_scope():
        return tune_leaf_budget(
            tree_folds(rows, settings), FOLDS, settings, refit=refit
        )


def _publish(tuning: Tuning, test: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the tuned tree, its reports and its scores; return the stored ``test`` rows' leaves."""
    spark, tree = test.sparkSession, tuning.tree
    class_counts = create_local_df(
        spark, enumerate(tree.totals), f"{LABEL} int, n_rows bigint"
    )
    scored = tree.transform(test).select("tx_id", "node_path", "p1")
    run_in_parallel(
        spark,
        lambda: outputs.write_scores(scored, "p1"),
        lambda: outputs.write_table(tree.to_table(spark), "saved_tree"),
        lambda: outputs.write_report(class_counts, "class_counts"),
        lambda: outputs.write_report(tuning.sweep, "leaf_budgets"),
        lambda: outputs.write_report(node_table(spark, tree), "tree_nodes"),
    )
    return scored
