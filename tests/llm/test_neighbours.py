"""Tests for vantage-point tree k-NN search, checked against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm import naive
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_table
from txscore.llm import jobs
from txscore.llm.neighbours import ShardingConfig, build_index
from txscore.llm.vantage_tree import KnnSearch, build_tree
from txscore.runtime import create_local_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
TINY_SHARDING = ShardingConfig(
    shard_bytes=5000, min_shards=1, block_bytes=2000, leaf_size=4
)


def expected_neighbours(vectors, query_ids, k):
    return [
        (query_id, rank, vec_id, score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(
            naive.find_nearest_neighbours(vectors, query_id, k), start=1
        )
    ]


def test_recall_with_production_settings(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(medium_dir, "embeddings")
    }
    expected = expected_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    actual_scores = {
        (row[0], row[2]): row[3]
        for row in collect_tuples(jobs.nearest_neighbours(spark, medium_dir))
    }
    true_positives = actual_scores.keys() & expected_scores.keys()
    assert len(actual_scores) == len(expected_scores) and len(
        true_positives
    ) >= 0.9 * len(expected_scores)
    assert all(
        actual_scores[pair] == pytest.approx(expected_scores[pair], rel=1e-14)
        for pair in true_positives
    )


def test_unrelaxed_search_is_exact_with_ties_and_many_duplicates(spark):
    points = np.random.default_rng(0).integers(1, 6, (900, 3)).astype(float)
    points[::3] = 2.0
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_df(spark, vectors.items(), VECTORS_SCHEMA)
    neighbours_df = build_index(vectors_df, TINY_SHARDING).search(
        vectors_df.filter("vec_id % 20 = 0"), k=10
    )
    assert_same_rows(neighbours_df, expected_neighbours(vectors, range(0, 900, 20), 10))


def test_handles_invalid_duplicate_and_mismatched_dimension_vectors(spark):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 0.0], 4: [1.0, 2.0, 3.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        *valid.items(),
        (1, valid[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=10),
    ]
    vectors_df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    assert_same_rows(
        build_index(vectors_df).search(vectors_df, k=10),
        expected_neighbours(valid, valid, 10),
    )
    assert build_index(vectors_df.limit(0)).search(vectors_df, k=10).isEmpty()
    assert build_index(vectors_df).search(vectors_df.limit(0), k=10).isEmpty()


def test_relaxation_trades_recall_for_fewer_comparisons_within_error_bound():
    points = np.random.default_rng(0).normal(size=(20_000, 6))
    ids = np.arange(len(points))
    tree = dict(build_tree(ids, points, leaf_size=16))
    exact, relaxed = (
        KnnSearch(tree, ids[:100], points[:100], 10, factor) for factor in (1, 1.5)
    )
    vectors = dict(enumerate(points))
    for query_id in range(5):
        assert exact.ids[query_id].tolist() == [
            i for _, i in naive.find_nearest_neighbours(vectors, query_id, 10)
        ]
    assert relaxed.compared < 0.7 * exact.compared < 0.2 * 100 * len(points)
    assert (relaxed.scores <= 1.5 * exact.scores).all()
    assert np.mean([np.isin(*pair) for pair in zip(exact.ids, relaxed.ids)]) >= 0.9


def test_search_prunes_distant_shards_without_missing_neighbours(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(30, 4)), 100, axis=0) + rng.normal(
        0, 0.05, (3000, 4)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_df(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(vectors_df, TINY_SHARDING)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    expected = expected_neighbours(vectors, range(0, 3000, 50), 10)
    assert_same_rows(index.search(queries_df, k=10), expected)

    relaxed_pairs = {
        (row[0], row[2])
        for row in collect_tuples(index.search(queries_df, k=10, relaxation=1.5))
    }
    assert len(relaxed_pairs & {(row[0], row[2]) for row in expected}) >= 0.9 * len(
        expected
    )

    max_distance = lit(max(row[3] for row in expected))
    assigned_df = index.regions.assign(
        queries_df.withColumns({"width": lit(4), "limit": max_distance})
    )
    n_shards = index.layout.agg(F.sum("shards")).first()[0]
    assert (
        n_shards >= 20
        and index.further_visits(assigned_df, 1).count() < 0.3 * n_shards * 60
    )


def test_all_rows_are_indexed_and_searchable_with_empty_sample(spark):
    points = np.random.default_rng(1).normal(size=(400, 3)).tolist()
    vectors = dict(enumerate([*points, [1.0, 2.0], [2.0, 1.0]]))
    vectors_df = create_local_df(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(vectors_df, ShardingConfig(sample_bytes=0))
    assert index.nodes.agg(F.sum(length("ids"))).first()[0] == 8 * len(vectors)
    neighbours_df = index.search(vectors_df.filter("vec_id % 20 = 0"), k=3)
    assert_same_rows(neighbours_df, expected_neighbours(vectors, range(0, 402, 20), 3))


def test_comparison_count_is_bounded_for_duplicate_vectors():
    ids = np.arange(30_000)[::-1]
    points = np.ones((30_000, 3))
    search = KnnSearch(
        dict(build_tree(ids, points, leaf_size=16)),
        np.array([3, 999]),
        points[:2],
        10,
        1,
    )
    assert search.ids.tolist() == [[0, 1, 2, *range(4, 11)], list(range(10))]
    assert search.compared <= 2 * 2 * 16
