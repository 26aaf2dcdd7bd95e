"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true. Never returns null."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise`."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as an array."""
    empty_array = F.array().cast("array<string>")
    arrays = (
        F.when(condition, F.lit([label])).otherwise(empty_array)
        for label, condition in cases.items()
    )
    return F.concat(*arrays)


def null_safe_isin(col_name: str, values: Collection[object]) -> Column:
    """Check whether a column's value is in `values` using null-safe equality. Never returns null."""
    in_values = F.col(col_name).isin([value for value in values if value is not None])
    return F.when(F.isnull(col_name), None in values).otherwise(in_values)
