"""Exact money arithmetic and order-independent aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, try_divide, when

MONEY_TYPE = "decimal(20,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, keeping a fixed decimal type across repeated aggregation."""
    return F.sum(amount).cast(MONEY_TYPE)


def round_amount(amount: Column | str) -> Column:
    """Round an amount to whole dollars, half away from zero."""
    return F.round(amount, 0).cast(MONEY_TYPE)


def rounded_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide an amount or count by a count, rounding half away from zero; null if the divisor is 0.

    Uses decimal division because a double such as 1.005 is stored below the midpoint and would round down.
    """
    quotient = try_divide(dividend.cast("decimal(22,2)"), divisor.cast("decimal(19,0)"))
    return F.round(quotient, scale).cast("double")


def max_by_weight(value: Column, weight: Column) -> Column:
    """Return the group's non-null value with the highest row weight, breaking ties by lowest value."""
    sort_key = struct((-weight).alias("lightness"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
