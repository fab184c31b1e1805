"""Payment timestamp parsing that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    substring,
    trim,
    unix_seconds,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?)?\z"
)

_SECONDS_PER_DAY = 86_400


def parse_utc_timestamp(col_name: str) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values.

    The accepted format is ``YYYY-MM-DD``, optionally with ``HH:MM:SS[.ffffff]`` after a space or
    ``T``, and then optionally ``Z`` or an offset. The time defaults to midnight and the zone to
    UTC. The regex validates the format, because Spark's cast is more lenient; the cast rejects
    invalid calendar dates.
    """
    text = trim(col_name)
    has_zone = text.endswith("Z") | substring(text, -len("+00:00"), 1).isin("+", "-")
    with_zone = (
        when(length(text) == len("YYYY-MM-DD"), concat(text, lit("T00:00:00Z")))
        .when(has_zone, text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
