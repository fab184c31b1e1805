"""Row positions and running totals within groups of any size.

A window function processes each group in a single task. This module range-partitions the rows
instead, so a large group spans many partitions. Each partition is aggregated independently, and a
row's result is its partition-local result plus the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from txscore.functions.literals import quoted
from txscore.operators.enrich import lookup_join
from txscore.runtime import (
    estimate_input_bytes,
    materialize,
    partition_count_args,
    materialize_summary,
)

# Maximum summary row count for computing running totals with a plain window function.
WINDOW_ROWS = 500_000

# Target stored input bytes per partition. The same rows are a few times larger in a shuffle.
SLICE_BYTES = 16 * 2**20

# Approximate sample size for choosing partition bounds: keys per partition and the overall cap.
_SAMPLED_KEYS_PER_PARTITION = 200
_MAX_SAMPLED_KEYS = 400_000

# Probing this many hash gaps estimates the distinct key count to within about 20%.
_DENSITY_PROBE_COUNT = 32


def range_partition_and_sort(
    df: DataFrame,
    keys: Sequence[str | Column],
    ties: Sequence[str | Column] = (),
    *,
    joined: bool = False,
) -> DataFrame:
    """Sort ``df`` by ``keys`` and then ``ties``, keeping equal keys in the same partition.

    Args:
        joined: whether ``df`` may come from left joins to a table in which ``keys`` (column names
            only) are nearly unique. Spark's range partitioning would run those joins twice, so a
            large table is instead partitioned using a sample of just its keys. A later window over
            the keys does not recognize this partitioning and shuffles again.
    """
    n_partitions = estimate_input_bytes(df) // SLICE_BYTES
    if joined and n_partitions:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = _partition_by_sampled_bounds(
            df, keys, (n_partitions // cores + 1) * cores
        )
    else:
        partitioned_df = df.repartitionByRange(
            *partition_count_args(df, n_partitions), *keys
        )
    return partitioned_df.sortWithinPartitions(*keys, *ties)


class SortedPartitions:
    """Sorted rows, materialized with their positions so that retries cannot change the order.

    Args:
        sorted_df: output of `range_partition_and_sort`, with ``within`` as the leading keys.
        within: the grouping columns.
    """

    def __init__(self, sorted_df: DataFrame, within: Sequence[str]):
        self._within = list(within)
        indexed_df = sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        self._rows = materialize(indexed_df, "sorted")

    @property
    def earlier(self) -> WindowSpec:
        """The window over the preceding partitions of a span's group."""
        group_window = Window.partitionBy(*self._within).orderBy("_slice")
        return group_window.rowsBetween(Window.unboundedPreceding, -1)

    def spans(self, *aggregates: Column) -> DataFrame:
        """Compute ``span_size``, ``group_size`` and ``aggregates`` per group and partition.

        A group has at most one span per partition, so windows over spans are small.
        """
        spans_df = self._rows.groupBy(*self._within, "_slice").agg(
            count("*").alias("span_size"), F.min("_place").alias("_shift"), *aggregates
        )
        rows_before = coalesce(F.sum("span_size").over(self.earlier), lit(0))
        return spans_df.withColumns(
            {
                "_shift": rows_before - col("_shift"),
                "group_size": F.sum("span_size").over(
                    Window.partitionBy(*self._within)
                ),
            }
        )

    def rows_with(self, spans_df: DataFrame) -> DataFrame:
        """Join each row to its span and add its zero-based ``position`` within the group."""
        joined_df = lookup_join(
            self._rows,
            materialize_summary(spans_df.drop("span_size")),
            *self._within,
            "_slice",
        )
        return joined_df.withColumn("position", expr("_place + _shift")).drop(
            "_slice", "_place", "_shift"
        )


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``."""
    partitions = SortedPartitions(
        range_partition_and_sort(df, [*within, *order_by]), within
    )
    return partitions.rows_with(partitions.spans())


def with_running_totals(
    summary_df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``totals``.

    Also adds the group total as ``<name>_total``. Intended for aggregated tables: rows are counted
    first, and only tables larger than `WINDOW_ROWS` are range-partitioned.
    """
    observation = Observation()
    summary_df = materialize(
        summary_df.observe(observation, count("*").alias("rows")), "summary"
    )
    if observation.get["rows"] > WINDOW_ROWS:
        return _partitioned_running_totals(summary_df, totals, order_by, within)
    group_window = Window.partitionBy(*within).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return summary_df.select(
        "*",
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in totals.items()
        ),
        *(
            F.sum(value).over(full_window).alias(f"{name}_total")
            for name, value in totals.items()
        ),
    )


def _partition_by_sampled_bounds(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition ``df``, using binary search to count the sampled bounds below each key."""
    key_sql = f"struct({', '.join(map(quoted, keys))})"
    sample_df = _sample_distinct_keys(
        df, keys, min(n_partitions * _SAMPLED_KEYS_PER_PARTITION, _MAX_SAMPLED_KEYS)
    )
    quantile_sql = f"n -> get(drawn, int(bigint(n) * size(drawn) DIV {n_partitions}))"
    bounds_df = sample_df.selectExpr(
        f"sort_array(collect_list({key_sql})) AS drawn"
    ).selectExpr(
        f"array_compact(transform(sequence(1, {n_partitions}), {quantile_sql})) AS _bounds"
    )
    assigned_df = df.crossJoin(broadcast(materialize_summary(bounds_df))).withColumn(
        "_below", lit(0)
    )
    for power in reversed(range((n_partitions - 1).bit_length())):
        step_sql = (
            f"IF({key_sql} > get(_bounds, _below + {2**power - 1}), {2**power}, 0)"
        )
        assigned_df = assigned_df.withColumn("_below", expr(f"_below + {step_sql}"))
    return (
        assigned_df.drop("_bounds")
        .repartitionById(n_partitions, "_below")
        .drop("_below")
    )


def _sample_distinct_keys(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Sample roughly ``size`` distinct ``keys`` by selecting those with the lowest hashes.

    Hash density is estimated from the gaps between evenly spaced probe points and the next hash.
    Both passes ignore duplicates, so Spark can eliminate left joins that only add other columns.
    """
    hashed_df = df.select(*keys, shiftrightunsigned(xxhash64(*keys), 1).alias("_draw"))
    probe_points = range(0, 2**63, 2**63 // _DENSITY_PROBE_COUNT)
    gaps = hashed_df.selectExpr(
        *(f"min(_draw ^ {point}L)" for point in probe_points)
    ).first()
    hash_threshold = size * sum(gap or 0 for gap in gaps) / _DENSITY_PROBE_COUNT
    return hashed_df.filter(col("_draw") <= hash_threshold).select(*keys).distinct()


def _partitioned_running_totals(
    summary_df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[str | Column],
    within: Sequence[str],
) -> DataFrame:
    partitions = SortedPartitions(
        range_partition_and_sort(summary_df, [*within, *order_by]), within
    )
    spans_df = partitions.spans(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    spans_df = spans_df.withColumns(
        {
            "_span": col("_slice"),
            **{
                f"{name}_total": F.sum(name).over(Window.partitionBy(*within))
                for name in totals
            },
            **{
                f"{name}_before": F.sum(name).over(partitions.earlier)
                for name in totals
            },
        }
    ).drop(*totals)
    span_window = Window.partitionBy(*within, "_span").orderBy("position")
    return partitions.rows_with(spans_df).select(
        *summary_df.columns,
        *(
            (coalesce(f"{name}_before", lit(0)) + F.sum(value).over(span_window)).alias(
                name
            )
            for name, value in totals.items()
        ),
        *(f"{name}_total" for name in totals),
    )
