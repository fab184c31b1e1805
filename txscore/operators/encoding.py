"""Category vocabularies and one-hot encoding.

Categories are matched as exact strings. Null and the string ``nan`` share a category, sorted last.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from txscore.functions.literals import array_literal, lookup_by_index
from txscore.operators.columns import drop_columns, filter_labelled, require_columns
from txscore.operators.enrich import lookup_join
from txscore.operators.ranking import with_running_totals
from txscore.runtime import collect_bounded, materialize_summary
from txscore.schema import LABEL
from txscore.settings import MAX_CATEGORIES

MISSING_CATEGORY = "nan"


def category_of(column: str) -> Column:
    """Cast ``column`` to a string category, mapping null to `MISSING_CATEGORY`."""
    return coalesce(col(column).cast("string"), lit(MISSING_CATEGORY))


def indicator_name(column: str, category: str) -> str:
    return f"{column}_{category}"


@dataclass(frozen=True)
class Vocabulary:
    """The ordered categories to one-hot encode for each column."""

    categories: Mapping[str, tuple[str, ...]]

    @classmethod
    def of(cls, categories: Mapping[str, Iterable[str]]) -> Vocabulary:
        """Build a vocabulary of distinct categories, sorted by code point with missing last."""
        return cls(
            {
                column: tuple(
                    sorted(set(values), key=lambda c: (c == MISSING_CATEGORY, c))
                )
                for column, values in categories.items()
            }
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from all categories present in ``df``."""
        distinct_df = _unpivot_categories(df, columns).distinct()
        categories: dict[str, list[str]] = {column: [] for column in columns}
        for column_no, category in collect_bounded(
            distinct_df, MAX_CATEGORIES, "categories"
        ):
            categories[columns[column_no]].append(category)
        return cls.of(categories)

    def drop_first(self) -> Vocabulary:
        """Drop each column's first category, making it the all-zeros reference category."""
        return Vocabulary(
            {column: values[1:] for column, values in self.categories.items()}
        )

    def union(self, other: Vocabulary) -> Vocabulary:
        """Merge the categories of both vocabularies, keeping only this vocabulary's columns."""
        return Vocabulary.of(
            {
                column: values + other.categories.get(column, ())
                for column, values in self.categories.items()
            }
        )

    @property
    def names(self) -> list[str]:
        """The indicator column names, in encoding order."""
        return [
            indicator_name(column, category)
            for column, values in self.categories.items()
            for category in values
        ]

    def position(self, column: str) -> Column:
        """Return the 1-based index of each row's category, or 0 if it is out of vocabulary."""
        categories = array_literal(self.categories[column], "string")
        return array_position(categories, category_of(column)).cast("int")

    def indicators(self) -> Column:
        """Return all indicators as a single array of 0.0 and 1.0 values."""
        arrays = [array_literal([], "double")]
        for column, values in self.categories.items():
            # Slicing a zero-padded 1 keeps the expression small for any number of categories.
            zeros = [0.0] * len(values)
            template = array_literal([*zeros, 1.0, *zeros], "double")
            arrays.append(
                F.slice(template, len(values) + 2 - self.position(column), len(values))
            )
        return concat(*arrays)

    def encode(self, df: DataFrame) -> DataFrame:
        """One-hot encode ``df``, replacing each encoded column with its indicator columns."""
        require_columns(df, self.categories)
        indicators = {
            indicator_name(column, category): (category_of(column) == category).cast(
                "double"
            )
            for column, values in self.categories.items()
            for category in values
        }
        return drop_columns(df.withColumns(indicators), list(self.categories))


def build_vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's ``ordinal``, ``n_rows`` and indicator name (null for the first)."""
    category = col("category")
    numbered_df = with_running_totals(
        _aggregate_by_category(df, columns, count("*").alias("n_rows")),
        {"number": lit(1)},
        order_by=[category == MISSING_CATEGORY, category],
        within=["column_name"],
    )
    return numbered_df.selectExpr(
        "column_name",
        "category",
        "int(number - 1) AS ordinal",
        "n_rows",
        "IF(number > 1, concat(column_name, '_', category), NULL) AS feature",
    )


def find_vocabulary_gaps(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compare each group's vocabulary with the global vocabulary.

    Absent categories come from gaps in a group's ordinals, so the cost scales with the output size.
    """
    global_vocab_df = materialize_summary(
        build_vocabulary_table(df, columns).select("column_name", "category", "ordinal")
    )
    sizes_df = materialize_summary(
        global_vocab_df.groupBy("column_name").agg(expr("int(count(*)) AS size"))
    )
    group_vocab_df = _unpivot_categories(df, columns, [group_col]).distinct()
    group_vocab_df = group_vocab_df.select(
        group_col,
        lookup_by_index(columns, "string", "column_no").alias("column_name"),
        "category",
    )
    group_vocab_df = lookup_join(
        lookup_join(group_vocab_df, global_vocab_df, "column_name", "category"),
        sizes_df,
        "column_name",
    )

    window = Window.partitionBy(group_col, "column_name").orderBy("ordinal")
    range_start = when(lag("ordinal").over(window).isNull(), 0).otherwise(
        col("ordinal")
    )
    range_end = coalesce(lead("ordinal").over(window), col("size")) - 1
    ranges_df = group_vocab_df.withColumns(
        {"since": range_start, "until": range_end, "own": col("ordinal")}
    )
    exploded_df = ranges_df.select(
        group_col,
        "column_name",
        "own",
        explode(sequence("since", "until")).alias("ordinal"),
    )
    absent_sql = "IF(ordinal = own, NULL, (ordinal, category))"
    return (
        lookup_join(exploded_df, global_vocab_df, "column_name", "ordinal")
        .groupBy(group_col, "column_name")
        .agg(
            expr("int(count_if(ordinal = own)) AS n_categories"),
            expr("min_by(category, IF(ordinal = own, own, NULL)) AS first_category"),
            expr("min(own) = 0 AS same_first"),
            expr(f"sort_array(collect_list({absent_sql})).category AS absent"),
        )
    )


def find_unseen_categories(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the categories in ``test_df`` but not ``train_df``, with their row count and share."""
    n_rows = count("*").alias("n_rows")
    unseen_df = _aggregate_by_category(test_df, columns, n_rows).join(
        _aggregate_by_category(train_df, columns, n_rows),
        ["column_name", "category"],
        "left_anti",
    )
    return unseen_df.withColumn("share", try_divide("n_rows", lit(test_df.count())))


def category_fraud_rates(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return each category's class counts, fraud rate and ``lift`` over the overall rate."""
    df = filter_labelled(df, label)
    overall_rate = lit(df.agg(avg(label)).first()[0]).cast("double")
    class_counts = [
        count_if(col(label) == value).alias(f"n{value}") for value in (0, 1)
    ]
    return (
        _aggregate_by_category(df, columns, *class_counts, keep=[label])
        .withColumn("fraud_rate", expr("n1 / (n0 + n1)"))
        .withColumn("lift", try_divide("fraud_rate", overall_rate))
    )


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    require_columns(df, [*keep, *columns])
    categories = array(*map(category_of, columns))
    return df.select(*keep, posexplode(categories).alias("column_no", "category"))


def _aggregate_by_category(
    df: DataFrame, columns: Sequence[str], *aggregates: Column, keep: Sequence[str] = ()
) -> DataFrame:
    aggregated_df = (
        _unpivot_categories(df, columns, keep)
        .groupBy("column_no", "category")
        .agg(*aggregates)
    )
    column_name = lookup_by_index(columns, "string", "column_no").alias("column_name")
    return aggregated_df.select(column_name, "*").drop("column_no")
