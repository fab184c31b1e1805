"""Compute the same aggregates for many columns in one pass, returning one row per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, posexplode
from pyspark.sql.types import LongType

from txscore.functions.literals import lookup_by_index, quoted
from txscore.functions.numeric import finite_sql
from txscore.operators.columns import columns_of_type, require_columns
from txscore.runtime import create_local_df


def select_feature_values(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols``, plus ``features`` as finite doubles or null, mapping -0.0 to 0.0."""
    require_columns(df, [*keep_cols, *features])
    feature_exprs = (
        f"double({finite_sql(name)}) + 0D AS {quoted(name)}" for name in features
    )
    return df.selectExpr(*map(quoted, keep_cols), *feature_exprs)


def stack_features(values_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the output of `select_feature_values` into ``feature_no`` and ``value`` columns."""
    id_cols = [quoted(name) for name in values_df.columns if name not in features]
    unpivot_sql = (
        f"posexplode(array({', '.join(map(quoted, features))})) AS (feature_no, value)"
    )
    return values_df.selectExpr(*id_cols, unpivot_sql)


def aggregate_per_feature(
    unpivoted_df: DataFrame,
    features: Sequence[str],
    statistics: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``statistics`` over unpivoted rows, grouped by ``group_cols`` and ``feature``.

    Each statistic is an SQL aggregate template with ``{0}`` as the placeholder for the value.
    """
    aggregates = (
        expr(f"{sql.format('value')} AS {name}") for name, sql in statistics.items()
    )
    summary = unpivoted_df.groupBy(*group_cols, "feature_no").agg(*aggregates)
    return summary.select(_name_at_index(features, "feature_no", "feature"), "*")


def for_every_feature(summary: DataFrame, features: Sequence[str]) -> DataFrame:
    """Ensure ``summary`` has a row for every feature, filling missing counts with 0."""
    features_df = create_local_df(summary.sparkSession, zip(features), "feature string")
    summary = summary.drop("feature_no")
    return features_df.join(broadcast(summary), "feature", "left").fillna(
        0, columns_of_type(summary, LongType)
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `aggregate_per_feature`, but for columns of any type, identified by ``column_name``."""
    require_columns(df, [*group_cols, *columns])

    def build_stats_struct(column: str) -> str:
        fields = (
            f"{sql.format(quoted(column))} AS {name}"
            for name, sql in statistics.items()
        )
        return f"struct({', '.join(fields)})"

    wide_df = df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(map(build_stats_struct, columns))}) AS _all")
    )
    long_df = wide_df.select(
        *group_cols, posexplode("_all").alias("_column_no", "_statistics")
    )
    return long_df.select(
        *group_cols,
        _name_at_index(columns, "_column_no", "column_name"),
        "_statistics.*",
    )


def _name_at_index(names: Sequence[str], index_col: str, alias: str) -> Column:
    return lookup_by_index(names, "string", index_col).alias(alias)
