"""Test tree training and validation jobs against naive reference implementations."""

import math
from collections import defaultdict
from functools import cache
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from tests.support import naive_tree
from tests.support.compare import (
    assert_same_rows,
    read_csv_folder,
    read_scores,
    run_sql,
    collect_tuples,
)
from tests.support.tables import (
    csv_line,
    make_edge_case_tables,
    read_table,
    write_tables,
)
from txscore.plans import features, features_sql, trees, trees_sql
from txscore.plans.shared_sql import ENRICHED_TEST
from txscore.schema import LABEL, TRAIN, TREE_FEATURES
from txscore.tree.model import DecisionTree

LEAF_BUDGETS = range(2, 16)

training_rows = cache(naive_tree.training_rows)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@cache
def whole_tree(data_dir):
    return naive_tree.fit(training_rows(data_dir), max(LEAF_BUDGETS))


@cache
def fold_fits(data_dir):
    return naive_tree.fit_folds(training_rows(data_dir), max(LEAF_BUDGETS))


@cache
def sweep(data_dir):
    scores = {
        budget: naive_tree.mean_scores(fold_fits(data_dir), budget)
        for budget in LEAF_BUDGETS
    }
    return scores, min(LEAF_BUDGETS, key=lambda budget: scores[budget][2])


def test_tree_fit(spark, data_dir):
    assert_same_rows(
        trees.tree_fit(spark, data_dir), naive_tree.to_node_rows(whole_tree(data_dir))
    )


def test_tree_fit_accepts_max_leaves_and_features(spark, odd_dir):
    selected_features = ("mcc_code", "tx_amount")
    assert_same_rows(
        trees.tree_fit(spark, odd_dir, max_leaves=3, features=selected_features),
        naive_tree.to_node_rows(
            naive_tree.fit(training_rows(odd_dir), 3, selected_features)
        ),
    )


def test_leaf_budget_sweep(spark, data_dir):
    scores, best_budget = sweep(data_dir)
    expected = [
        (budget, *map(float, scores[budget]), budget == best_budget)
        for budget in LEAF_BUDGETS
    ]
    assert_same_rows(trees.leaf_budget_sweep(spark, data_dir), expected)


def test_sweep_selects_default_budget_when_all_auc_gaps_are_null(spark, empty_dir):
    expected = [(budget, None, None, None, budget == 8) for budget in LEAF_BUDGETS]
    assert_same_rows(trees.leaf_budget_sweep(spark, empty_dir), expected)


def test_cross_validate_scores(spark, odd_dir):
    expected = [
        (fold, subset, len(rows), float(naive_tree.label_auc(rows, predictions)))
        for fold, (tree, subsets) in enumerate(fold_fits(odd_dir))
        for subset, rows in subsets.items()
        for predictions in [naive_tree.predict(tree, rows, 8)]
    ]
    assert_same_rows(trees.cross_validate_scores(spark, odd_dir), expected)


def test_probabilities_are_scored_by_roc_auc_and_log_loss(spark, odd_dir):
    def compute_metrics(tree, rows, budget):
        negatives, positives = (
            [
                float(naive_tree.p1(tree, row, budget))
                for row in rows
                if row[LABEL] == label
            ]
            for label in (0, 1)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        loss = mean(
            -math.log(max(q, 1e-15)) for q in [*positives, *(1 - p for p in negatives)]
        )
        return (
            len(negatives),
            len(positives),
            u_statistic / len(positives) / len(negatives),
            loss,
        )

    expected = [
        (budget, fold, subset, *compute_metrics(tree, rows, budget))
        for fold, (tree, subsets) in enumerate(fold_fits(odd_dir))
        for subset, rows in subsets.items()
        for budget in LEAF_BUDGETS
    ]
    assert_same_rows(trees.cross_validate_probabilities(spark, odd_dir), expected)


def test_custom_probability_scorer_handles_empty_input(spark, empty_dir):
    scorers = {
        "brier": lambda label, p1, n: try_divide(F.sum((label - p1) ** 2 * n), F.sum(n))
    }
    scores_df = trees.cross_validate_probabilities(spark, empty_dir, scorers=scorers)
    assert collect_tuples(scores_df.select("n0", "n1", "brier")) == [(0, 0, None)] * 140


def compute_confusion_metrics(rows, predictions):
    pairs = [(row[LABEL], prediction) for row, prediction in zip(rows, predictions)]
    auc = naive_tree.label_auc(rows, predictions)
    return *map(pairs.count, [(1, 1), (0, 1), (0, 0), (1, 0)]), (
        auc if auc is None else float(auc)
    )


def test_monthly_backtest_trains_on_prior_months(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("txscore.tree.backtest.GROUPS_AT_ONCE", 8)
    parsed = run_sql(data_dir, features_sql.PARSED_TIMES).to_pylist()
    month_by_row = {
        row["row_no"]: row["tx_time"] and f"{row['tx_time']:%Y-%m}" for row in parsed
    }
    rows_by_month = defaultdict(list)
    for row in training_rows(data_dir):
        rows_by_month[month_by_row[row["row_no"]]].append(row)
    null_time_rows = rows_by_month.pop(None)
    train_rows = []
    expected = []
    for month, rows in sorted(rows_by_month.items()):
        if train_rows:
            predictions = naive_tree.predict(naive_tree.fit(train_rows, 8), rows)
            expected.append(
                (month, len(train_rows), *compute_confusion_metrics(rows, predictions))
            )
        train_rows += rows
    assert_same_rows(trees.tree_monthly_backtest(spark, data_dir, tmp_path), expected)
    assert read_csv_folder(tmp_path / "reports" / "untimed_rows") == [
        {"n_rows": str(len(null_time_rows))}
    ]


@pytest.mark.parametrize(
    "inbox, saved, retrained",
    [
        ([(1, 1), (1, 1), (9, 0)], (0, 0, 1, 2, 0.5, False), (2, 0, 1, 0, 1.0, True)),
        ([(9, 1), (9, 0)], (0, 0, 1, 1, 0.5, True), (0, 0, 1, 1, 0.5, False)),
        ([(1, 1)], (0, 0, 0, 1, None, True), (1, 0, 0, 0, None, False)),
    ],
    ids=["better", "equal", "one class"],
)
def test_retrained_tree_is_published_only_if_better(
    spark, tmp_path, inbox, saved, retrained
):
    # In this synthetic history small amounts are fraud, a pattern the saved tree has not learned.
    history = [
        {"row_no": n, "tx_amount": 9.0 - 8 * (n % 2), LABEL: n % 2} for n in range(20)
    ]
    lines = ["TX_AMOUNT,TX_FRAUD", *map(csv_line, inbox), "1,", "1,maybe"]
    tables = dict.fromkeys(make_edge_case_tables(), []) | {
        TRAIN: history,
        "saved_tree": make_edge_case_tables()["saved_tree"],
        "csv_lines": [
            {"file_name": f"{TRAIN}_new.csv", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, start=1)
        ],
    }
    report_df = trees.tree_retrain_job(
        spark, write_tables(tmp_path / "data", tables), tmp_path
    )
    assert_same_rows(report_df, [("saved", 5, *saved), ("retrained", 2, *retrained)])
    assert len(read_table(tmp_path, "saved_tree")) == (3 if retrained[-1] else 9)
    assert [row["line_text"] for row in read_table(tmp_path, "quarantine")] == [
        "1,maybe"
    ]


def test_out_of_fold_scores(spark, odd_dir):
    expected = [
        (
            row["row_no"],
            row["copy_no"],
            row[LABEL],
            row["fold"],
            float(p1),
            int(p1 > 0.5),
        )
        for tree, subsets in fold_fits(odd_dir)
        for row in subsets["valid"]
        for p1 in [naive_tree.p1(tree, row, 8)]
    ]
    assert_same_rows(trees.out_of_fold_scores(spark, odd_dir), expected)


def test_fraud_scoring_job_writes_scores_and_reports(spark, odd_dir, tmp_path):
    _, best_budget = sweep(odd_dir)
    test_rows = run_sql(odd_dir, f"SELECT * FROM {ENRICHED_TEST}").to_pylist()
    expected = [
        (r["tx_id"], float(naive_tree.p1(whole_tree(odd_dir), r, best_budget)))
        for r in test_rows
    ]
    assert_same_rows(trees.fraud_scoring_job(spark, odd_dir, tmp_path), expected)

    assert read_scores(tmp_path) == sorted(
        (tx_id or "", score) for tx_id, score in expected
    )
    reports = {
        path.name: read_csv_folder(path) for path in (tmp_path / "reports").iterdir()
    }
    class_counts = tuple(int(row["n_rows"]) for row in reports["class_counts"])
    assert class_counts == naive_tree.counts(training_rows(odd_dir))
    selected = [
        row["max_leaves"] for row in reports["leaf_budgets"] if row["chosen"] == "true"
    ]
    assert selected == [str(best_budget)]
    assert len(reports["tree_nodes"]) == 2 * best_budget - 1
    assert {row["feature"] for row in reports["test_summary"]} == set(TREE_FEATURES)


def test_approximate_splits_have_exact_counts_and_near_optimal_gain(spark, medium_dir):
    rows = training_rows(medium_dir)
    best_splits = run_sql(medium_dir, trees_sql.BEST_SPLIT_PER_FEATURE).to_pylist()
    best_gains = {split["feature"]: split["gain"] for split in best_splits}
    approx_splits = (
        trees.best_gini_split_approx(spark, medium_dir).toArrow().to_pylist()
    )
    assert [split["feature"] for split in approx_splits] == list(TREE_FEATURES)
    for split in approx_splits:
        assert_exact_split_counts(split, rows, naive_tree.counts(rows))
        assert split["gain"] >= best_gains[split["feature"]] - 0.005


def assert_exact_split_counts(split, rows, totals):
    left = [row for row in rows if naive_tree.goes_left(row, split)]
    right = [row for row in rows if not naive_tree.goes_left(row, split)]
    counts = naive_tree.counts(left), naive_tree.counts(right)
    assert (
        (split["left_n0"], split["left_n1"]),
        (split["right_n0"], split["right_n1"]),
    ) == counts
    assert split["gain"] == pytest.approx(naive_tree.gain(*counts, totals))
    return left, right


def test_approximate_tree_gain_is_close_to_exact(spark, data_dir):
    splits = (
        trees.tree_fit_approx(spark, data_dir).sort("split_order").toArrow().to_pylist()
    )
    assert [split["split_order"] for split in splits] == list(range(1, 15))
    rows_by_leaf = {"T": training_rows(data_dir)}
    totals = naive_tree.counts(rows_by_leaf["T"])
    for split in splits:
        path = split["node_path"]
        left, right = assert_exact_split_counts(split, rows_by_leaf.pop(path), totals)
        rows_by_leaf |= {path + "L": left, path + "R": right}
    exact_total_gain = sum(
        node.get("gain", 0) for node in whole_tree(data_dir).values()
    )
    assert sum(split["gain"] for split in splits) >= 0.95 * exact_total_gain


def test_approximate_sweep_is_close_to_exact(spark, data_dir):
    scores, _ = sweep(data_dir)
    rows = trees.leaf_budget_sweep_approx(spark, data_dir).sort("max_leaves").collect()
    assert [row.max_leaves for row in rows] == list(LEAF_BUDGETS)
    for row in rows:
        assert row.train_auc == pytest.approx(scores[row.max_leaves][0], abs=0.02)
        assert row.valid_auc == pytest.approx(scores[row.max_leaves][1], abs=0.05)
    assert [row for row in rows if row.chosen] == [min(rows, key=lambda row: row.gap)]


def test_approximate_job_saves_tree_used_for_scoring(spark, small_dir, tmp_path):
    scored_df = trees.fraud_scoring_job_approx(spark, small_dir, tmp_path)
    tree = DecisionTree.from_table(
        spark.read.parquet(str(tmp_path / "saved_tree.parquet"))
    )
    leaf_counts_df = scored_df.groupBy("node_path", "score", "max_leaves").agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    )
    budget = len(tree.leaves)
    expected = [
        (leaf.path, float(tree.p1(leaf)), budget, *leaf.counts) for leaf in tree.leaves
    ]
    assert_same_rows(leaf_counts_df, expected)
    assert (
        len(read_csv_folder(tmp_path / "scores"))
        == scored_df.filter("side = 'test'").count()
    )

    rows = training_rows(small_dir)
    exact_auc = naive_tree.label_auc(
        rows, naive_tree.predict(whole_tree(small_dir), rows, budget)
    )
    assert (
        sum(max(leaf.counts.shares(tree.totals)) for leaf in tree.leaves) / 2
        >= exact_auc - 0.02
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_quantile_bins_are_bounded_and_disjoint_with_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = training_rows(data_dir)
    feature_bins = collect_tuples(features.feature_quantile_bins(spark, data_dir))
    assert sorted(row[0] for row in feature_bins) == sorted(TREE_FEATURES)
    for feature, n_values, n_missing, lows, highs, counts0, counts1 in feature_bins:
        values = sorted(
            (row[feature], row[LABEL]) for row in rows if row[feature] is not None
        )
        assert (n_values, n_missing) == (len(values), len(rows) - len(values))
        assert len(lows) <= 256 and sum(counts0 + counts1) == n_values
        assert all(high < low for high, low in zip(highs, lows[1:]))
        if len({value for value, _ in values}) <= 256:
            assert lows == highs
        for low, high, n0, n1 in zip(lows, highs, counts0, counts1, strict=True):
            bin_values, values = values[: n0 + n1], values[n0 + n1 :]
            assert (bin_values[0][0], bin_values[-1][0]) == (low, high)
            assert sum(label for _, label in bin_values) == n1
            assert (
                sum(low < value < high for value, _ in bin_values) <= n_values / 128 + 2
            )
