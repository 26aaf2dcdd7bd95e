"""Inserts and updates, implemented as transformations that return the rows to write."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.model.schema import Default, Table
from plantilla.operators.constraints import require_key
from plantilla.operators.groups import first_per_key


def conform_to_schema(
    df: DataFrame, table: Table, load_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform `df` to the schema of `table` for insertion.

    Columns are matched by name and cast to their declared types. Missing columns get their default,
    while explicit nulls are preserved. Computed columns are always recomputed. Columns not in the
    schema are dropped unless listed in `keep`.
    """
    defaults = {
        Default.NULL: "NULL",
        Default.TRUE: "true",
        Default.LOAD_TIME: f"'{load_time.isoformat()}'",
    }
    input_cols = set(df.columns)
    select_exprs = [
        field.taking(
            field.name if field.name in input_cols else defaults[field.default]
        )
        for field in table.supplied_fields
    ]
    return with_computed_columns(df.selectExpr(*keep, *select_exprs), table, keep)


def with_computed_columns(
    df: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive the computed columns of `table` and select `keep`, then its columns in order."""
    select_exprs = [
        f"{field.computed or field.name} AS {field.name}" for field in table.fields
    ]
    return df.selectExpr(*keep, *select_exprs)


def drop_key_conflicts(
    batch: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Deduplicate `batch`, keeping the first row per key, and drop keys already in `existing`."""
    return first_per_key(batch, key, order).join(existing, list(key), "left_anti")


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows that match `condition`. All expressions use pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(
    df: DataFrame, updates: DataFrame, key: Sequence[str], keys_checked: bool = False
) -> DataFrame:
    """Overwrite columns with the values from the matching row of `updates`, including nulls.

    Unmatched rows are left unchanged.

    Args:
        keys_checked: Whether the caller has already validated the update keys, which saves a scan.

    Raises:
        IntegrityError: If `updates` has null or duplicate keys. Duplicates would fan out the join.
    """
    if not keys_checked:
        require_key(updates, Table("the update", (), tuple(key)))
    update_cols = [name for name in updates.columns if name not in key]
    joined = df.join(
        updates.select(*key, F.struct(*update_cols).alias("_new")), list(key), "left"
    )
    new_row = F.col("_new")
    updated = update_where(
        joined, new_row.isNotNull(), {name: new_row[name] for name in update_cols}
    )
    return updated.select(df.columns)
