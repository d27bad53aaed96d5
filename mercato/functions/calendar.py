"""Calendar parts of instants, always in UTC whatever the session zone."""

from pyspark.sql import Column, functions as F


def _utc_wall(ts: Column) -> Column:
    # Wall-clock time in UTC as TIMESTAMP_NTZ.
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(_utc_wall(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_week_start(ts: Column) -> Column:
    """Monday of the ISO week, UTC."""
    return F.date_trunc("week", _utc_wall(ts)).cast("date")


def utc_hour(ts: Column) -> Column:
    return F.hour(_utc_wall(ts))


def utc_day_of_week(ts: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(utc_date(ts))


def days_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional days; NULL when either is NULL."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000.0)


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
