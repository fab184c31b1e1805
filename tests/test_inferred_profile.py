"""Test profiling of CSV files with inferred schemas against a pure-Python read and join."""

import csv
import math
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import BYTE_ORDER_MARK, read_table
from txscore.functions.csv_fields import MISSING_TOKENS
from txscore.plans import ingest, ingest_sql
from txscore.schema import MASTER_KEYS, TABLE_SCHEMAS

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|(?!")[^,]*)'


def parse_csv_line(line):
    """Return the fields of a CSV line, or None if its quoting is malformed."""
    if re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", line):
        return next(csv.reader([line.replace("\r", "\N{SYMBOL FOR CARRIAGE RETURN}")]))


def records_by_file(data_dir):
    lines_by_file = defaultdict(list)
    for line in sorted(
        read_table(data_dir, "csv_lines"), key=lambda line: line["line_no"]
    ):
        text = (
            (line["line_text"] or "").removeprefix(BYTE_ORDER_MARK).removesuffix("\r")
        )
        if text and line["file_name"].startswith(ingest.TRANSACTION_FILES):
            lines_by_file[line["file_name"]].append(parse_csv_line(text))
    for file_name, (header, *lines) in lines_by_file.items():
        if header and all(
            join_key.upper() in header for join_key in MASTER_KEYS.values()
        ):
            for fields in lines:
                if fields is not None and len(fields) <= len(header):
                    padded = fields + [""] * len(header)
                    values = [
                        None if field in MISSING_TOKENS else field for field in padded
                    ]
                    yield file_name, {
                        column: values[header.index(column)] for column in header
                    }


def joined_values(data_dir):
    lookups = {name: defaultdict(list) for name in MASTER_KEYS}
    for name, join_key in MASTER_KEYS.items():
        for row in read_table(data_dir, name):
            lookups[name][row.pop(join_key)].append(row)
    values = defaultdict(list)
    for file_name, record in records_by_file(data_dir):
        matches = [
            lookups[name][record[join_key.upper()]]
            or [dict.fromkeys(TABLE_SCHEMAS[name].keys() - {join_key})]
            for name, join_key in MASTER_KEYS.items()
        ]
        for source_rows in product([record], *matches):
            for source_row in source_rows:
                for column, value in source_row.items():
                    values[file_name, column].append(value)
    return values


def summarize_column(values, is_numeric):
    valid_values = [value for value in values if value is not None]
    statistics = [None] * 7
    if is_numeric and (
        valid_values := [x for x in map(float, valid_values) if math.isfinite(x)]
    ):
        stddev = np.std(valid_values, ddof=1) if len(valid_values) > 1 else None
        statistics = [
            np.mean(valid_values),
            stddev,
            *np.quantile(valid_values, [0, 0.25, 0.5, 0.75, 1]),
        ]
    return is_numeric, len(valid_values), len(values) - len(valid_values), *statistics


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_profiles_all_columns_of_valid_files(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inferred = run_sql(
        data_dir, f"FROM ({ingest_sql.INFERRED_TYPES}) ORDER BY column_no DESC"
    )
    types = {
        (r["file_name"], r["column_name"]): r["inferred_type"]
        for r in inferred.to_pylist()
    }
    expected = [
        (
            *key,
            *summarize_column(values, types.get(key, "double") in ("long", "double")),
        )
        for key, values in joined_values(data_dir).items()
    ]
    assert_same_rows(ingest.csv_inferred_profile(spark, data_dir), expected)
