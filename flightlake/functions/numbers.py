"""Null-aware numeric helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, regexp_extract, try_divide, when

from flightlake.functions import ColumnOrName, as_column
from flightlake.functions.text import empty_to_null


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None).cast("double"))


def is_number(text: ColumnOrName) -> Column:
    """Check whether a string consists of digits with an optional sign and fractional part."""
    return as_column(text).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")


def to_int(value: ColumnOrName) -> Column:
    """Cast a number or numeric string to int, rounding half away from zero. Return null on 32-bit overflow."""
    return as_column(value).try_cast("decimal(18,0)").try_cast("int")


def extract_number(text: ColumnOrName, pattern: str, group: int) -> Column:
    """Extract a regex capture group as a 64-bit integer, or null.

    An unmatched group is converted to null first, because every failed ``try_cast`` costs a Java exception.
    """
    return empty_to_null(regexp_extract(text, pattern, group)).try_cast("bigint")


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is greater than zero. Null and NaN return false rather than null."""
    return coalesce(nan_to_null(value) > 0, lit(False))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return when(denominator > 0, try_divide(numerator, denominator))


def total(values: Iterable[ColumnOrName]) -> Column:
    """Sum integer columns as a 64-bit integer. Return null if any input is null."""
    return reduce(add, (as_column(value).cast("bigint") for value in values))
