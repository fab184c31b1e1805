"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard.

The vector space is partitioned into regions, and each region is hash-partitioned by id into as many
shards as it needs, so duplicate vectors do not cause skew. A query first searches one shard of its
own region. The k-th distance found there prunes distant regions and is the initial bound for all
other shards. Each query block is cogrouped with a tree in a task of bounded size, and Spark merges
the per-shard results.

Inputs have an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A row is
dropped if its id or vector is null, or the vector is all zeros or has a null or non-finite element.
Vectors are compared only with others of the same dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from txscore.errors import InputError
from txscore.llm.regions import SAMPLE_ROWS_PER_REGION, Regions, to_embedding_matrix
from txscore.llm.tasks import bounded_sample
from txscore.llm.vantage_tree import Node, KnnSearch, build_tree
from txscore.operators.enrich import lookup_join
from txscore.runtime import materialize, materialize_summary

_ENTRY_BYTES = 8
_REGION_KEYS = ("width", "region")
_SHARD_KEYS = (*_REGION_KEYS, "shard")
_NODES_SCHEMA = (
    "width int, region long, shard int,"
    " node long, near double, far double, earlier_copies long, ids binary, vectors binary"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Per-task size settings, assuming 8 bytes per vector element.

    Attributes:
        shard_bytes: target tree size. Larger trees prune better and reduce query replication.
        min_shards: minimum number of trees, so that small tables are also searched in parallel.
        block_bytes: target size of a query block.
        leaf_size: maximum number of vectors per leaf.
        sample_bytes: maximum sample size for fitting regions. Every row is indexed regardless.
    """

    shard_bytes: int = 32 << 20
    min_shards: int = 8
    block_bytes: int = 8 << 20
    leaf_size: int = 128
    sample_bytes: int = 64 << 20


@dataclass(frozen=True)
class VantageIndex:
    """Materialized trees, one row per node, and the number of ``shards`` in each region."""

    nodes: DataFrame
    regions: Regions
    layout: DataFrame
    sharding: ShardingConfig

    def search(self, queries: DataFrame, k: int, relaxation: float = 1.0) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score`` per neighbour.

        A query never matches its own id. Ties are broken by the smaller id. With fewer than ``k``
        candidates, all are returned; with no queries or no candidates, the result is empty.

        A ``relaxation`` of 1 gives exact results. Larger values prune more, and the distance at
        each rank is then at most ``relaxation`` times that of the true neighbour.
        """
        if k < 1 or relaxation < 1:
            raise InputError("k and the relaxation must both be at least 1")
        assigned_queries = materialize(
            self.regions.assign(_deduplicate_by_id(_filter_valid_vectors(queries))),
            "queries",
        )
        initial_probes = _assign_shards(assigned_queries, self.layout).withColumn(
            "limit", lit(math.inf)
        )
        initial_results = materialize(
            self._answers(initial_probes, k, relaxation), "first-answers"
        )
        bounds = initial_results.groupBy(F.col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.max("score")).alias("limit")
        )
        bounded_queries = assigned_queries.join(bounds, "vec_id", "left").fillna(
            math.inf, "limit"
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            initial_results.union(
                self._answers(
                    self.further_visits(bounded_queries, relaxation), k, relaxation
                )
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )

    def further_visits(self, queries: DataFrame, relaxation: float) -> DataFrame:
        """Replicate each query to every other shard that may contain a row within its ``limit``."""
        radius_queries = queries.withColumnRenamed("region", "home").withColumn(
            "radius", F.col("limit") / relaxation
        )
        return (
            lookup_join(
                self.regions.assign(radius_queries, "radius"),
                self.layout,
                *_REGION_KEYS,
            )
            .withColumn("shard", _explode_partition_ids("shards"))
            .filter(
                (F.col("region") != F.col("home"))
                | (F.col("shard") != _hash_partition_id("shards"))
            )
        )

    def _answers(self, probes: DataFrame, k: int, relaxation: float) -> DataFrame:
        """Return each probed shard's nearest neighbours. Trees are replicated per query block."""

        def search_block(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
            result_columns = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            if len(query_block) and len(nodes):
                query_ids = query_block["vec_id"].to_numpy()
                bounds = query_block["limit"].to_numpy()
                knn = KnnSearch(
                    _tree(nodes),
                    query_ids,
                    to_embedding_matrix(query_block),
                    k,
                    relaxation,
                    bounds,
                )
                row, col = np.nonzero(~np.isnan(knn.scores))
                result_columns = query_ids[row], knn.ids[row, col], knn.scores[row, col]
            return pa.table(list(result_columns), ["query_id", "vec_id", "score"])

        num_blocks = _parts(
            self.sharding.block_bytes, overhead=k + self.sharding.leaf_size
        )
        block_counts = materialize_summary(
            probes.groupBy(*_SHARD_KEYS).agg(num_blocks.alias("blocks"))
        )
        query_blocks = lookup_join(probes, block_counts, *_SHARD_KEYS).select(
            *_SHARD_KEYS,
            _hash_partition_id("blocks").alias("block"),
            "vec_id",
            "embedding",
            "limit",
        )
        trees = lookup_join(self.nodes, block_counts, *_SHARD_KEYS).withColumn(
            "block", _explode_partition_ids("blocks")
        )
        return (
            query_blocks.groupBy(*_SHARD_KEYS, "block")
            .cogroup(trees.drop("blocks").groupBy(*_SHARD_KEYS, "block"))
            .applyInArrow(search_block, "query_id long, vec_id long, score double")
        )


def build_index(
    vectors: DataFrame, config: ShardingConfig = ShardingConfig()
) -> VantageIndex:
    """Index all valid vectors. For duplicate ids, keep the lexicographically smallest vector."""
    valid_vectors = materialize(
        _deduplicate_by_id(_filter_valid_vectors(vectors)), "vectors"
    )
    num_entries, max_dim = (
        n or 1 for n in valid_vectors.agg(F.sum("width"), F.max("width")).first()
    )
    num_shards = max(
        math.ceil(_ENTRY_BYTES * num_entries / config.shard_bytes), config.min_shards
    )
    max_sample_rows = min(
        num_shards * SAMPLE_ROWS_PER_REGION,
        config.sample_bytes // (_ENTRY_BYTES * max_dim),
    )
    regions = Regions.fit(
        bounded_sample(valid_vectors, max_sample_rows, "vec_id").toArrow()
    )

    assigned_vectors = regions.assign(valid_vectors)
    shards_per_region = _parts(math.ceil(_ENTRY_BYTES * num_entries / num_shards))
    layout = materialize_summary(
        assigned_vectors.groupBy(*_REGION_KEYS).agg(shards_per_region.alias("shards"))
    )

    def build_shard_tree(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        node_ids, nodes = zip(
            *build_tree(
                rows["vec_id"].to_numpy(), to_embedding_matrix(rows), config.leaf_size
            )
        )
        return pa.table(
            {
                **{
                    name: pa.repeat(value, len(nodes))
                    for name, value in zip(_SHARD_KEYS, key)
                },
                "node": node_ids,
                "near": [node.near for node in nodes],
                "far": [node.far for node in nodes],
                "earlier_copies": [node.earlier_copies for node in nodes],
                "ids": [node.ids.tobytes() for node in nodes],
                "vectors": [node.vectors.tobytes() for node in nodes],
            }
        )

    trees = (
        _assign_shards(assigned_vectors, layout)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(build_shard_tree, _NODES_SCHEMA)
    )
    return VantageIndex(materialize(trees, "trees"), regions, layout, config)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return df.select(F.col("vec_id").cast("long").alias("vec_id"), vector).filter(
        F.col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("width", size("embedding"))


def _assign_shards(df: DataFrame, layout: DataFrame) -> DataFrame:
    """Assign each row a ``shard`` in its region, dropping rows whose region has no shards."""
    with_shard_count = lookup_join(df, layout, *_REGION_KEYS).filter(
        "shards IS NOT NULL"
    )
    return with_shard_count.withColumn("shard", _hash_partition_id("shards"))


def _parts(partition_bytes: int, overhead: int = 0) -> Column:
    """Build an aggregate for the required partition count, adding ``overhead`` elements per row."""
    return ceil(_ENTRY_BYTES * F.sum(F.col("width") + overhead) / partition_bytes).cast(
        "int"
    )


def _hash_partition_id(count_col: str) -> Column:
    """Hash ``vec_id`` to a partition, salted by column name to decorrelate blocks from shards."""
    return pmod(xxhash64("vec_id", lit(count_col)), count_col).cast("int")


def _explode_partition_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), F.col(count_col) - 1))


def _tree(nodes: pa.Table) -> dict[int, Node]:
    return {
        row["node"]: Node(
            row["near"],
            row["far"],
            row["earlier_copies"],
            np.frombuffer(row["ids"], np.int64),
            np.frombuffer(row["vectors"]).reshape(-1, row["width"]),
        )
        for row in nodes.to_pylist()
    }
