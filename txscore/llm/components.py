"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from txscore.runtime import materialize


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is a two-column edge list with no nulls or self-loops. Edges may be in either
    direction and may be duplicated.

    In each iteration every node takes its smallest neighbour as its parent, shortcuts to its
    grandparent, and moves its other edges to the parents of their endpoints (based on Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The edge count
    never grows and long paths are halved. Both join sides are materialized, so adaptive query
    execution can split partitions skewed by high-degree nodes, and losing an executor recomputes
    at most one iteration.
    """
    edges = materialize(
        pairs.select(
            greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("to")
        ),
        "links",
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("to").alias("parent")), "parents"
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("to", "beyond"), "to", "left"
        )
        src = when(col("to") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("beyond", "to")
        change_metrics = Observation()
        is_changed = (col("to") != col("parent")) | col("beyond").isNotNull()
        edges = materialize(
            joined.observe(change_metrics, count_if(is_changed).alias("links"))
            .filter(src != dst)
            .select(greatest(src, dst).alias("node"), least(src, dst).alias("to")),
            "links",
        )
        if not change_metrics.get["links"]:
            return parents.toDF("node", "root")
