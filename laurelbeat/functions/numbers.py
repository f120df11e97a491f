"""Rounding, means and other numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    count,
    lit,
    nanvl,
    pmod,
    shiftrightunsigned,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

MICROS_PER_DAY = 86_400_000_000


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) < math.inf, value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def total(value: Column | str) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def overflow_safe_mean(value: Column, weight: Column | None = None) -> Column:
    """Aggregate doubles to their optionally weighted mean, even if their sum overflows a double."""

    def mean(values: Column) -> Column:
        return avg(values) if weight is None else F.sum(values * weight) / F.sum(weight)

    return coalesce(finite(mean(value)), mean(value / 2.0**64) * 2.0**64)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers, rounding half away from zero; null if ``denominator`` is 0.

    Uses decimal division because a double cannot exactly represent ties such as 201/200 = 1.005.
    """
    return F.round(
        try_divide(numerator.cast("decimal(19,0)"), denominator), scale
    ).cast("double")


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Aggregate integers to their exact mean, rounded half away from zero."""
    return rounded_ratio(F.sum(value), count(value), scale)


def round_measure(value: Column, scale: int) -> Column:
    """Round a double half away from zero. Rounding to 10 places first removes floating-point summation error."""
    return F.round(F.round(value, 10), scale)


def utc_day_number(moment: Column | str) -> Column:
    """Convert a timestamp to whole days since 1970-01-01 UTC, regardless of the session time zone."""
    micros = unix_micros(moment)
    micros_per_day = lit(MICROS_PER_DAY)
    return call_function(
        "div", micros - pmod(micros, micros_per_day), micros_per_day
    ).cast("int")


def deterministic_uniform(row_id: Column | str, salt: str) -> Column:
    """Hash a row id to a uniform value in [0, 1) that is stable across task retries and varies with ``salt``."""
    return shiftrightunsigned(xxhash64(lit(salt), row_id), 11) / float(1 << 53)
