"""Test jobs on a few synthetic payments against hand-computed results.

The tree scores 0.25 for amounts up to 100 and 0.75 above. The perceptron's activation is the
truncated amount minus 160, plus 145 for a Blue card. Merchant M2 is a duplicate join key, which
doubles its joined rows.
"""

from datetime import datetime
from functools import partial

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables
from txscore.plans import enrichment, evaluation, features, profiling, scoring
from txscore.schema import LABEL, TABLE_SCHEMAS, TEST, TRAIN

PAYMENT_COLUMNS = ("tx_id", "merchant_id", "tx_amount", "card_brand")
INPUT_ROWS = {
    (TRAIN, (*PAYMENT_COLUMNS, LABEL, "row_no", "source_file", "tx_ts")): [
        ("A", "M1", 10.0, "Red", 0, 1, "a", "2024-01-31 23:30:00-01:00"),
        ("B", "M1", 200.0, "Red", 1, 2, "a", "2024-01-05"),
        ("C", "M2", 150.0, "Blue", 0, 3, "a", "soon"),
        ("A", "M1", 10.0, "Red", 1, 4, "b", None),
        ("D", "M9", 20.0, "Blue", 0, 5, "b", "2024-02-10"),
        ("E", None, 300.0, "Red", None, 6, "b", "2024-02-11"),
    ],
    (TEST, PAYMENT_COLUMNS): [
        ("T1", "M1", 170.9, "Red"),
        ("T2", "M2", 15.0, "Blue"),
        ("T3", "M1", 120.0, "Green"),
    ],
    ("customers", ()): [],
    ("merchants", ("merchant_id", "mcc_code")): [
        ("M1", 1),
        ("M2", 2),
        ("M2", 3),
        ("M3", 4),
    ],
    ("terminals", ()): [],
    ("saved_tree", tuple(TABLE_SCHEMAS["saved_tree"])): [
        ("T", False, "tx_amount", 100.0, True, 8, 4),
        ("TL", True, "", 0.0, False, 6, 1),
        ("TR", True, "", 0.0, False, 2, 3),
    ],
    ("saved_weights", ("feature", "weight")): [
        ("bias", -160.0),
        ("tx_amount", 1.0),
        ("card_brand_Blue", 145.0),
    ],
}

EXPECTED = {
    profiling.class_counts: [(0, 4), (1, 2)],
    profiling.file_class_balance: [
        ("a", 3, 2, 1, 0, 1 / 3, "ok"),
        ("b", 3, 1, 1, 1, 0.5, "ok"),
    ],
    profiling.conflicting_labels: [("A", 1, 1, 1)],
    profiling.timestamp_quality_per_file: [
        ("a", 2, 0, 1, datetime(2024, 1, 5), datetime(2024, 2, 1, 0, 30)),
        ("b", 2, 1, 0, datetime(2024, 2, 10), datetime(2024, 2, 11)),
    ],
    partial(features.fold_leakage_audit, folds=2): [(0, 3, 2, 0), (1, 3, 2, 1)],
    features.unseen_categories: [("card_brand", "Green", 1, 1 / 3)],
    enrichment.repeated_master_keys: [("merchants", "M2", 2, 2, 1, 1)],
    enrichment.join_coverage_audit: [
        ("train", "merchants", 6, 1, 2, 1, 7, 1),
        ("test", "merchants", 3, 0, 0, 1, 4, 1),
        *(("train", name, 6, 6, 6, 0, 6, 0) for name in ("customers", "terminals")),
        *(("test", name, 3, 3, 3, 0, 3, 0) for name in ("customers", "terminals")),
    ],
    scoring.tree_predict: [
        ("T1", "TR", 0.25, 0.75, 1),
        *[("T2", "TL", 0.75, 0.25, 0)] * 2,
        ("T3", "TR", 0.25, 0.75, 1),
    ],
    scoring.perceptron_predict: [
        ("T1", 10.0, 1.0),
        ("T2", 0.0, 1.0),
        ("T3", -40.0, 0.0),
    ],
    scoring.perceptron_contributions: [
        ("T1", 10.0, "bias", 1.0, -160.0, -160.0),
        ("T1", 10.0, "tx_amount", 170.0, 1.0, 170.0),
        ("T2", 0.0, "bias", 1.0, -160.0, -160.0),
        ("T2", 0.0, "tx_amount", 15.0, 1.0, 15.0),
        ("T2", 0.0, "card_brand_Blue", 1.0, 145.0, 145.0),
    ],
    scoring.model_disagreements: [
        *[("T2", 0.25, 0.0, "perceptron")] * 2,
        ("T3", 0.75, -40.0, "tree"),
    ],
    scoring.top_risk_transactions: [
        (1, "T1", 0.75, 170.9),
        (2, "T3", 0.75, 120.0),
        (3, "T2", 0.25, 15.0),
    ],
    scoring.merchant_risk_summary: [
        ("M1", 3, 0, 1.25 / 3, 1, 2, 1, 0),
        ("M2", 2, 0, 0.75, 2, 0, 0, 2),
        ("M9", 1, 0, 0.25, 0, 0, 0, 0),
        (None, 1, 0, 0.75, 1, 0, 0, 0),
    ],
    evaluation.accuracy_pct: [
        ("a", 3, 2, 200 / 3),
        ("b", 2, 0, 0.0),
        (None, 5, 2, 40.0),
    ],
    evaluation.hard_label_auc: [
        ("a", 1, 2, 1, 0, 2 / 3),
        ("b", 0, 0, 1, 1, 0.5),
        (None, 1, 2, 2, 1, 0.5),
    ],
    evaluation.ranking_auc: [("tree", 4, 2, 4 / 8), ("perceptron", 4, 2, 2.5 / 8)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    tables = {
        table: [dict(zip(columns, row, strict=True)) for row in rows]
        for (table, columns), rows in INPUT_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: getattr(job, "func", job).__name__
)
def test_job_matches_hand_computed_result(spark, worked_dir, job):
    assert_same_rows(job(spark, worked_dir), EXPECTED[job])
