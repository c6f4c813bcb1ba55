"""Scalar column expressions. All are built-in Spark functions, so they stay in
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_of(ticker: str | Column) -> Column:
    """The series code of a ticker: its text before the first '-'."""
    return F.substring_index(_col(ticker), "-", 1)


def to_double(text: str | Column) -> Column:
    """Strict cast of landed numeric text ('12', '12.00', '0.5600') to double.

    NULL stays NULL; malformed text fails the job, as landed data should never
    hold it.
    """
    return _col(text).cast("double")


def utc_instant(text: str | Column) -> Column:
    """ISO-8601 text ('...Z', '...+hh:mm', fractional seconds) as a UTC timestamp."""
    return F.to_timestamp(_col(text))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp (the session zone is UTC)."""
    return F.to_date(_col(ts))


def zero_as_null(c: str | Column) -> Column:
    """Zero marks a missing value in prices and total volumes."""
    return F.nullif(_col(c), F.lit(0.0))


def no_negative_zero(c: str | Column) -> Column:
    """Adding 0.0 turns -0.0 into 0.0 and leaves every other value unchanged."""
    return _col(c) + F.lit(0.0)


def clean_sign(c: str | Column) -> Column:
    """sign(x) as -1.0, 0.0 or 1.0; NULL stays NULL."""
    return no_negative_zero(F.signum(_col(c)))

