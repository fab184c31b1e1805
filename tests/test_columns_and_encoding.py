"""Example-based tests for projections, casts, timestamp parsing and one-hot encoding."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import size

from tests.support.compare import collect_tuples
from txscore.errors import InputError, MissingColumnsError
from txscore.operators import columns
from txscore.operators.encoding import Vocabulary
from txscore.plans import features
from txscore.runtime import create_local_df


@pytest.mark.parametrize(
    "operator",
    [columns.select_columns, columns.drop_columns, columns.feature_label_split],
)
def test_unknown_column_raises_missing_columns_error(spark, operator):
    with pytest.raises(MissingColumnsError, match="lacks needed columns: nope"):
        operator(spark.range(1), ["id", "nope"])


def test_unknown_feature_raises_missing_columns_error(spark, odd_dir):
    with pytest.raises(MissingColumnsError, match="nope"):
        features.feature_label_split(spark, odd_dir, features=("tx_amount", "nope"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_truncate_toward_zero_and_never_fail(spark, session_setting, ansi):
    session_setting("spark.sql.ansi.enabled", ansi)
    cases = {
        2.7: 2,
        -2.7: -2,
        None: None,
        math.nan: None,
        -(2.0**63): -(2**63),
        2.0**63: None,
    }
    df = create_local_df(
        spark, [(x, 2**62 + 1, "3.5") for x in cases], "x double, n long, t string"
    )
    assert collect_tuples(columns.numeric_to_long(df)) == [
        (n, 2**62 + 1, "3.5") for n in cases.values()
    ]
    doubles_df = columns.numeric_to_double(df)
    assert doubles_df.dtypes == [("x", "double"), ("n", "double"), ("t", "string")]


VALID_TIMESTAMPS = {
    "2021-01-01 01:02:03+02:00": "2020-12-31T23:02:03+00:00",
    " 2024-02-29 ": "2024-02-29T00:00:00+00:00",
    "2024-03-09T14:05:59.000001Z": "2024-03-09T14:05:59.000001+00:00",
    "2024-09-29 03:00:00.5": "2024-09-29T03:00:00.500000+00:00",
    "2024-01-01 00:00:00-18:00": "2024-01-01T18:00:00+00:00",
    "1582-10-10": "1582-10-10T00:00:00+00:00",
    "0001-01-01": "0001-01-01T00:00:00+00:00",
}
INVALID_TIMESTAMPS = [
    "2023-02-29",
    "0000-01-01",
    "2024-1-1",
    "2024-01-01Z",
    "2024-01-01 10:00",
    "2024-13-01",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-01-01 00:00:00.1234567",
    "2024-01-01 00:00:00+18:01",
    "2024-01-01 00:00:00+0200",
    "2024-01-01\n",
    "\t",
    "today",
]


def test_parse_timestamps(spark):
    texts = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None, "", "  "]
    parsed = collect_tuples(
        columns.parse_timestamps(create_local_df(spark, zip(texts), "tx_ts string"))
    )
    assert [
        (timestamp and timestamp.isoformat(), status) for _, timestamp, status in parsed
    ] == [
        *((iso_timestamp, "ok") for iso_timestamp in VALID_TIMESTAMPS.values()),
        *[(None, "unreadable")] * len(INVALID_TIMESTAMPS),
        *[(None, "missing")] * 3,
    ]


def test_strict_parsing_raises_only_on_malformed_timestamps(spark):
    def parse(texts):
        df = create_local_df(spark, zip(texts), "tx_ts string")
        return collect_tuples(columns.parse_timestamps(df, strict=True))

    assert len(parse([*VALID_TIMESTAMPS, None, ""])) == len(VALID_TIMESTAMPS) + 2
    with pytest.raises(PySparkException, match="unreadable time in tx_ts: 2023-02-29"):
        parse(["2023-02-29"])


def test_one_hot_drops_first_category_and_orders_nulls_last(spark):
    train_df = create_local_df(
        spark, [(c, "same") for c in ("b", "a", "z", None)], "c string, k string"
    )
    vocabulary = Vocabulary.fit(train_df, ["c", "k"]).drop_first()
    df = train_df.union(create_local_df(spark, [("unseen", "other")], train_df.schema))
    expected = [(1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]

    assert vocabulary.names == vocabulary.encode(df).columns == ["c_b", "c_z", "c_nan"]
    assert collect_tuples(vocabulary.encode(df)) == expected
    assert [
        tuple(array) for (array,) in collect_tuples(df.select(vocabulary.indicators()))
    ] == expected


def test_one_hot_job_stores_indicator_names_in_metadata(spark, odd_dir):
    encoded_df = features.one_hot_drop_first(spark, odd_dir)
    names = encoded_df.schema["indicators"].metadata["names"]
    assert names[:2] == ["card_brand_ Alpha", "card_brand_Alpha"]
    assert collect_tuples(encoded_df.select(size("indicators")).distinct()) == [
        (len(names),)
    ]


def test_vocabulary_rejects_high_cardinality_column(spark, session_setting):
    session_setting("spark.txscore.maxCategories", "10")
    with pytest.raises(
        InputError, match="too many categories: raise spark.txscore.maxCategories"
    ):
        Vocabulary.fit(spark.range(11), ["id"])
