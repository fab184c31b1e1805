"""Helpers for running DuckDB SQL over a data directory and comparing tables regardless of row order."""

import csv
import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from txscore.schema import TABLE_SCHEMAS


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def read_csv_folder(folder) -> list[dict]:
    """Read all CSV files in a folder without Spark. Each file must have a header row."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_scores(output_dir) -> list[tuple]:
    """Return the sorted (transaction id, score) pairs from a job's output."""
    records = read_csv_folder(Path(output_dir, "scores"))
    return sorted((record["TX_ID"], float(record["TX_FRAUD"])) for record in records)


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table):
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_same_rows(actual, collect_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that a table's rows match ``expected``, ignoring order and comparing floats approximately."""
    actual = sorted(map(_normalize_value, collect_tuples(actual)), key=_sort_key)
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _normalize_schema(table):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)


def _approx_equal(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
