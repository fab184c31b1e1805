"""Column expressions shared by the text operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    explode_outer,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost non-overlapping matches of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every array element.
    Binding it to a lambda variable first keeps the cost linear on long texts.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count - 1``, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Appending to an array copies it, so a plain fold would be quadratic. This uses a Hillis-Steele
    scan, which doubles the stride in each of log n steps.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(indices(length(F.bin(size(array)))), array, scan_step)

    return let(values, scan)


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def write_order_key() -> Column:
    """Return a sort key that restores the order in which a stored table's rows were written.

    Spark reads the largest files first, so read order alone is not enough. File names contain a
    part number, so they are compared by length first to sort them numerically.
    """
    file_name = substring_index(input_file_name(), "/", -1)
    return struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator for a ``select``, so predicate pushdown cannot duplicate it."""
    return explode_outer(F.array(value))
