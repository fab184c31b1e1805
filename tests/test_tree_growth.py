"""Tree training tests: worked examples and agreement with an exhaustive threshold search."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tests.support.compare import collect_tuples
from txscore.errors import InputError, MissingColumnsError
from txscore.runtime import create_local_df
from txscore.schema import LABEL
from txscore.tree import search
from txscore.tree.binning import BinGrid
from txscore.tree.gini import (
    STRENGTH_TOLERANCE,
    ClassCounts,
    exact_gain,
    split_strengths,
)
from txscore.tree.growth import (
    APPROX_TOLERANCE,
    TreeSettings,
    fit_tree,
    grow_trees,
    prepare_training_data,
)
from txscore.tree.histogram import Histogram
from txscore.tree.model import DecisionTree, Node, Rule


def fit_one_feature(spark, values, labels, max_leaves):
    df = create_local_df(spark, zip(values, labels), f"x double, {LABEL} int")
    return fit_tree(df, TreeSettings(max_leaves, ("x",)))


def test_probabilities_are_class_balanced(spark):
    tree = fit_one_feature(spark, range(1, 9), [0, 0, 0, 0, 0, 1, 0, 1], max_leaves=2)
    assert tree.nodes["T"].rule == Rule("x", 5.5, missing_left=True)
    assert [tree.p1(leaf) for leaf in tree.leaves] == [0, Fraction(6, 7)]


def test_leaf_with_highest_gain_splits_first(spark):
    tree = fit_one_feature(
        spark, range(1, 11), [0, 0, 0, 1, 0, 0, 1, 1, 1, 0], max_leaves=4
    )
    internal_nodes = sorted(
        (n for n in tree.nodes.values() if n.rule), key=lambda n: n.split_order
    )
    assert [
        (node.path, node.rule.threshold, tree.gain(node)) for node in internal_nodes
    ] == [
        ("T", 6.5, Fraction(49, 286)),
        ("TR", 9.5, Fraction(3, 22)),
        ("TL", 3.5, Fraction(9, 182)),
    ]
    assert [leaf.path for leaf in tree.pruned(3).leaves] == ["TL", "TRL", "TRR"]


def test_thresholds_separate_adjacent_and_extreme_doubles(spark):
    low = math.nextafter(1.0, 2.0)
    values = [-1.7e308, low, math.nextafter(low, 2.0), 1.6e308, 1.7e308]
    tree = fit_one_feature(spark, values, [1, 0, 1, 0, 1], max_leaves=5)
    scored_df = tree.transform(create_local_df(spark, zip(values), "x double"))
    assert [row.predicted for row in scored_df.sort("x").collect()] == [1, 0, 1, 0, 1]


def test_tree_selects_only_informative_feature_among_forty(spark):
    features = tuple(f"x{n}" for n in range(40))
    values = np.random.default_rng(0).integers(10, size=(200, 40)).tolist()
    schema = ", ".join(f"{name} int" for name in (*features, LABEL))
    df = create_local_df(spark, [(*row, int(row[31] > 6)) for row in values], schema)
    rule = fit_tree(df, TreeSettings(2, features)).nodes["T"].rule
    assert (rule.feature, rule.threshold) == ("x31", 6.5)


def random_rows(rng, features):
    """Generate low-cardinality rows so gains often tie; all features may be uninformative."""
    pools = {
        name: [
            rng.choice([None, math.nan, math.inf, -0.0, 0.0])
            for _ in range(rng.randrange(3))
        ]
        + [float(value) for value in range(rng.choice([1, 2, 4, 40]))]
        for name in features
    }
    fraud_rate = rng.choice([0.0, 0.1, 0.5, 0.5, 0.9])
    return [
        {
            LABEL: int(rng.random() < fraud_rate),
            **{name: rng.choice(pools[name]) for name in pools},
        }
        for _ in range(rng.choice([0, 1, 4, 8, 16, 60, 200]))
    ]


def test_approximate_thresholds_come_from_each_trees_training_rows(spark):
    df = spark.range(20_000).selectExpr(
        "int(id % 2) AS half", "double(id) AS x", f"int(id % 7000 > 4321) AS {LABEL}"
    )
    settings = TreeSettings(4, ("x",), tolerance=0.5)
    with prepare_training_data(df, settings, col("half"), 2) as training_data:
        trees = grow_trees(training_data, [[0], [1]], settings)
    for parity, tree in enumerate(trees):
        assert [
            node.rule.threshold % 2 for node in tree.nodes.values() if node.rule
        ] == [parity] * 3


@pytest.mark.parametrize("tolerance", [0.0, 0.005])
def test_tree_is_independent_of_partitioning(spark, tolerance):
    df = spark.range(200_000).selectExpr(
        "hash(id) / 7 AS x",
        "double(id % 97) AS y",
        f"int(x > 1e8 OR hash(x) % 9 = 0) AS {LABEL}",
    )
    settings = TreeSettings(4, ("x", "y"), tolerance=tolerance)
    coalesced, repartitioned = (
        fit_tree(data, settings) for data in (df.coalesce(1), df.repartition(5))
    )
    assert coalesced.nodes == repartitioned.nodes


@pytest.mark.parametrize("seed", [0, 1])
def test_approximate_tree_meets_error_bound_when_all_gains_are_small(spark, seed):
    noise = [f"hash(id, {n}) / 7 AS {name}" for n, name in enumerate("xyz")]
    df = spark.range(120_000).selectExpr(
        *noise, f"int(xxhash64(id, {seed}) % 25 = 0) AS {LABEL}"
    )

    def compute_total_gain(tolerance):
        tree = fit_tree(df, TreeSettings(6, tuple("xyz"), tolerance=tolerance))
        return sum(tree.gain(node) for node in tree.nodes.values() if node.rule)

    assert (
        0.95 * compute_total_gain(0.0) <= compute_total_gain(APPROX_TOLERANCE) < 0.005
    )


LARGE_COUNT_STRATEGY = st.integers(0, 10**12)


@given(
    st.tuples(LARGE_COUNT_STRATEGY, LARGE_COUNT_STRATEGY),
    st.tuples(LARGE_COUNT_STRATEGY, LARGE_COUNT_STRATEGY),
    LARGE_COUNT_STRATEGY,
    LARGE_COUNT_STRATEGY,
)
def test_split_strength_equals_sqrt_of_gain_within_tolerance(
    left, right, extra_n0, extra_n1
):
    parent = ClassCounts(left[0] + right[0], left[1] + right[1])
    totals = ClassCounts(parent.n0 + extra_n0, parent.n1 + extra_n1)
    strength = split_strengths(np.array(left[0]), np.array(left[1]), parent, totals)
    expected = math.sqrt(exact_gain(ClassCounts(*left), parent, totals))
    assert abs(strength - expected) < STRENGTH_TOLERANCE / 10


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=2, max_size=5)
)
def test_split_strength_never_exceeds_bin_upper_bound(bins):
    cells = np.array(bins).T[:, None]
    missing = np.array(bins[-1])
    totals = ClassCounts(*map(sum, zip(*bins)))
    grid = BinGrid(np.zeros((1, len(bins) - 1)), np.zeros((1, len(bins) - 1), bool), {})
    histogram = Histogram(cells, totals, grid)
    for bin_index, (n0, n1) in enumerate(bins[:-1]):
        for left_n0, left_n1, missing_left in (
            np.ndindex(n0 + 1, n1 + 1, 2) if n0 + n1 else ()
        ):
            left = (
                missing_left * missing
                + histogram.before(0, bin_index)
                + (left_n0, left_n1)
            )
            gain = exact_gain(ClassCounts(*left.tolist()), totals, totals)
            assert (
                math.sqrt(gain) <= histogram.ceilings[0, bin_index] + STRENGTH_TOLERANCE
            )


STUMP = DecisionTree(
    [
        Node("T", ClassCounts(90, 10), Rule("x", 1.0, missing_left=False)),
        Node("TL", ClassCounts(45, 5)),
        Node("TR", ClassCounts(45, 5)),
    ]
)


def test_non_finite_values_are_treated_as_missing_and_ties_predict_non_fraud(spark):
    df = create_local_df(
        spark, zip([1.0, 1.5, None, math.nan, math.inf, -math.inf]), "x double"
    )
    assert collect_tuples(
        STUMP.transform(df).select("node_path", "p1", "predicted")
    ) == [
        ("TL", 0.5, 0),
        *[("TR", 0.5, 0)] * 5,
    ]


def test_tree_round_trips_through_table(spark):
    assert DecisionTree.from_table(STUMP.to_table(spark)).nodes == STUMP.nodes


def test_invalid_trees_and_settings_raise_clear_errors(spark):
    with pytest.raises(MissingColumnsError, match="lacks needed columns: x"):
        STUMP.transform(spark.range(1))
    with pytest.raises(InputError, match="no node TR"):
        DecisionTree.from_table(STUMP.to_table(spark).filter("node_path != 'TR'"))
    with pytest.raises(InputError):
        TreeSettings(max_leaves=1)


def test_driver_collects_only_best_splits_regardless_of_candidate_bin_count(spark):
    df = spark.range(5000).selectExpr("double(id) AS x", f"int(id > 3210) AS {LABEL}")
    with prepare_training_data(df, TreeSettings(2, ("x",)), lit(0), 1) as training_data:
        histogram = Histogram(
            training_data.by_part[0], ClassCounts(3211, 1789), training_data.grid
        )
        split_request = search.SplitRequest(
            training_data.region([0], []), histogram, 0.0
        )
        candidate_bins = [
            search._CandidateBin(0, *index)
            for index in histogram.bins_reaching(0).tolist()
        ]
        splits = training_data._leading_cuts([split_request], candidate_bins)
    assert len(candidate_bins) > 200
    assert {(split.value, split.following) for split in splits} == {(3210, 3211)}
