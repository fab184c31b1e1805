"""Quantile binning of features. Bins have roughly equal counts and include their upper edge."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from txscore.functions.literals import lookup_by_index
from txscore.functions.sketches import distinct_count_sql, quantiles_sql
from txscore.operators.columns import filter_labelled
from txscore.operators.enrich import lookup_join
from txscore.operators.summaries import (
    select_feature_values,
    aggregate_per_feature,
    stack_features,
)
from txscore.runtime import create_local_df, materialize_summary
from txscore.schema import LABEL

# Rows sampled per bin to estimate the edges. Bin counts are then computed from all rows.
SAMPLE_ROWS_PER_BIN = 48

# Spark's maximum sketch size. It holds a typical sample exactly, so edges are reproducible.
_SAMPLE_SKETCH_SIZE = 65_535


@dataclass(frozen=True)
class BinGrid:
    """The bins of all features, as arrays indexed by feature and bin.

    Attributes:
        edges: each bin's upper edge; infinite from a feature's last bin on.
        single_valued: whether the bin can hold only one value.
        drawn_from: for each part of the data, a mask of the edges sampled from that part.
    """

    edges: np.ndarray
    single_valued: np.ndarray
    drawn_from: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls, sample_df: DataFrame, n_features: int, n_bins: int, n_parts: int = 1
    ) -> BinGrid:
        """Fit about ``n_bins`` bins per feature, with a dedicated bin for each frequent value.

        ``sample_df`` has ``part``, ``feature_no`` and ``value`` columns. Edges are taken from the
        parts round-robin, so a tree with one part held out still has evenly spaced edges from its
        own training data.
        """
        quantiles = quantiles_sql(
            "value", np.arange(1, n_bins) / n_bins, _SAMPLE_SKETCH_SIZE
        )
        quantiles_df = sample_df.groupBy(col("part") % n_parts, "feature_no").agg(
            expr(quantiles)
        )
        sampled_edges: list[dict[int, list[float]]] = [{} for _ in range(n_features)]
        for part, feature_no, values in quantiles_df.collect():
            sampled_edges[feature_no][part] = values[part::n_parts]

        edges_by_feature = [
            _isolate_frequent_values(by_part.values()) for by_part in sampled_edges
        ]
        edges = np.full((n_features, max(map(len, edges_by_feature)) + 1), np.inf)
        for row, feature_edges in zip(edges, edges_by_feature):
            row[: len(feature_edges)] = feature_edges
        lower_edges = np.insert(edges[:, :-1], 0, -np.inf, axis=1)
        part_masks = {
            part: np.array(
                [
                    np.isin(row, by_part.get(part, []))
                    for row, by_part in zip(edges, sampled_edges)
                ]
            )
            for part in range(n_parts)
        }
        return cls(edges, np.nextafter(lower_edges, np.inf) == edges, part_masks)

    @property
    def n_bins(self) -> int:
        return self.edges.shape[1]

    def edges_of(self, parts: Iterable[int]) -> np.ndarray:
        """Return a mask of the edges sampled from any of ``parts``."""
        return np.any([self.drawn_from[part] for part in parts], axis=0)


def quantile_bins(
    df: DataFrame, features: Sequence[str], max_bins: int = 256, label: str = LABEL
) -> DataFrame:
    """Return per-feature arrays of ``lows``, ``highs`` and exact class counts for non-empty bins.

    A feature with at most ``max_bins`` distinct values gets one bin per value. The edge and count
    passes share a query plan, so a lookup table upstream of ``df`` is broadcast only once.
    """
    stacked_df = stack_features(
        select_feature_values(filter_labelled(df, label), features, [label]), features
    )
    edges_sql = quantiles_sql("{0}", np.arange(1, max_bins) / max_bins)
    edges_or_null_sql = (
        f"IF({distinct_count_sql('{0}')} > {max_bins}, {edges_sql}, NULL)"
    )
    edges_df = aggregate_per_feature(stacked_df, features, {"edges": edges_or_null_sql})
    joined_df = lookup_join(
        stacked_df, edges_df, "feature_no", match_null_keys=False, small=True
    )
    bins_df = (
        _with_bin(joined_df, max_bins)
        .withColumnRenamed(label, "label")
        .groupBy("feature_no", "bin")
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("count_if(label = 0) AS n0"),
            expr("count_if(label = 1) AS n1"),
        )
    )
    placeholder_rows = [
        (feature_no, None, None, None, 0, 0) for feature_no in range(len(features))
    ]
    return materialize_summary(
        bins_df.union(
            create_local_df(df.sparkSession, placeholder_rows, bins_df.schema)
        )
        .groupBy(lookup_by_index(features, "string", "feature_no").alias("feature"))
        .agg(
            expr("sum(IF(bin IS NULL, 0, n0 + n1)) AS n_values"),
            expr("sum(IF(bin IS NULL, n0 + n1, 0)) AS n_missing"),
            expr(
                "sort_array(collect_list(IF(bin IS NULL, NULL, (low, high, n0, n1)))) AS bins"
            ),
        )
        .selectExpr(
            "feature",
            "n_values",
            "n_missing",
            "bins.low AS lows",
            "bins.high AS highs",
            "bins.n0 AS counts0",
            "bins.n1 AS counts1",
        )
    )


def _with_bin(df: DataFrame, max_bins: int) -> DataFrame:
    """Add ``bin``, the number of ``edges`` below ``value``, using binary search.

    If ``edges`` is null, the value itself is used as the bin.
    """
    df = df.withColumn("bin", expr("IF(value IS NULL, NULL, 0)"))
    for power in reversed(range((max_bins - 1).bit_length())):
        step_sql = f"IF(value > get(edges, bin + {2**power - 1}), {2**power}, 0)"
        df = df.withColumn("bin", expr(f"bin + {step_sql}"))
    return df.withColumn("bin", expr("IF(edges IS NULL, value, bin)"))


def _isolate_frequent_values(sampled_edges: Iterable[list[float]]) -> np.ndarray:
    """Deduplicate the edges and add one just below each value sampled more than once."""
    values, counts = np.unique(np.concatenate([[], *sampled_edges]), return_counts=True)
    edges = np.union1d(values, np.nextafter(values[counts > 1], -np.inf))
    return edges[np.isfinite(edges)]
