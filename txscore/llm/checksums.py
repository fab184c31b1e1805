"""Checksum validators as column expressions. Each expects a short, already matched string."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

from txscore.llm.expressions import extract_matches


def digit_count(value: Column) -> Column:
    """Count the ASCII digits in ``value``."""
    return length(regexp_replace(value, "[^0-9]+", ""))


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn (mod 10) checksum, which doubles every second digit from the right."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return when(index % 2 == 1, doubled).otherwise(digit)

    return _digit_sum(reverse(value), weight_digit) % 10 == 0


def passes_routing_check(value: Column) -> Column:
    """Validate the ABA routing checksum: digits weighted 3, 7, 1 must sum to a multiple of 10."""
    return (
        _digit_sum(value, lambda digit, index: digit * lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def passes_mod97(value: Column) -> Column:
    """Validate the IBAN checksum: the account number modulo 97 must be 1 (ISO 7064).

    The first four characters are moved to the end, and the letters A to Z map to 10 to 35.
    """
    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    numbers = transform(
        extract_matches(rotated, "[0-9A-Z]"), lambda c: conv(c, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return remainder == 1


def _digit_sum(value: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        extract_matches(value, "[0-9]"), lambda c, i: term_fn(c.cast("int"), i)
    )
    return aggregate(terms, lit(0), lambda acc, n: acc + n)
