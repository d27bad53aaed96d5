"""Typed reads of text columns from the extracts."""

from pyspark.sql import Column, functions as F

from mercato.schemas import MONEY


def read_money(text: Column) -> Column:
    """Decimal text ('58.90', '58.9', '0.00') as decimal(18,2); NULL or bad text gives NULL."""
    return F.trim(text).try_cast(MONEY)


def read_number(text: Column, dtype: str = "float") -> Column:
    """Numeric text ('14', '14.0') as a number; NULL or bad text gives NULL."""
    return F.trim(text).try_cast(dtype)


def read_int(text: Column) -> Column:
    """Integer text ('1', also '1.0') as int; NULL or bad text gives NULL."""
    t = F.trim(text)
    as_dec = t.try_cast("decimal(20,6)")
    return F.coalesce(t.try_cast("int"), F.when(as_dec == F.floor(as_dec), as_dec.try_cast("int")))
