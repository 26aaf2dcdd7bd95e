"""Aggregate and ratio expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_sum(value: Column | str) -> Column:
    """Sum decimals of scale 2, widening the precision to avoid overflow."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(18,2)"))


def exact_mean(value: Column | str) -> Column:
    """Return the mean of decimals of scale 2 as a double, independent of row order.

    Spark's built-in decimal average rounds to only four additional decimal places.
    """
    return ratio(exact_sum(value), F.count(value))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts to the cent, returning 0 instead of null when there are no values."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)
