"""Type 2 slowly changing dimensions (SCD2): opening, closing and looking up versions."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import timestamp_literal
from plantilla.functions.logic import any_of
from plantilla.model.warehouse import IS_CURRENT, VALID_FROM, VALID_TO
from plantilla.operators.changes import is_deletion
from plantilla.operators.groups import last_per_key
from plantilla.operators.ordering import (
    SLICE_COLUMN,
    find_skewed_keys,
    slice_skewed_keys,
    with_next,
    with_previous,
)
from plantilla.operators.writes import update_from


def filter_new_or_changed(
    source: DataFrame, current: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep the source rows that are new or differ from their current version in `tracked_cols`."""
    current_values = current.select(
        F.col(key).alias("_key"), F.struct(*tracked_cols).alias("_tracked")
    )
    # Compare inside an array: separate conditions would become join keys and shuffle both sides.
    matches = F.array(
        [F.col(name).eqNullSafe(F.col("_tracked")[name]) for name in tracked_cols]
    )
    is_unchanged = (F.col(key) == F.col("_key")) & ~F.array_contains(matches, False)
    return source.join(current_values, is_unchanged, "left_anti")


def differs_from(struct_col: str, columns: Sequence[str]) -> Column:
    """Return whether any column differs from the same-named field of `struct_col` (null-safe)."""
    return any_of(~F.col(name).eqNullSafe(F.col(struct_col)[name]) for name in columns)


def close_versions(current: DataFrame, keys: DataFrame, moment: datetime) -> DataFrame:
    """Expire the `current` versions matching `keys` at `moment`. `keys` must be distinct."""
    updates = keys.withColumns(
        {VALID_TO: timestamp_literal(moment), IS_CURRENT: F.lit(False)}
    )
    return update_from(current, updates, keys.columns, keys_checked=True)


def several_current(versions: DataFrame, key: str) -> DataFrame:
    """Return the keys that have more than one current version."""
    version_counts = versions.groupBy(key).agg(
        F.count("*").alias("versions"),
        F.count_if(IS_CURRENT).alias("current_versions"),
        F.min(F.when(F.col(IS_CURRENT), F.col(VALID_FROM))).alias("current_since"),
    )
    return version_counts.where(F.col("current_versions") > 1)


def build_versions_from_events(
    events: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD2 versions from CDC events. A key may have any number of events.

    Only the last event per key and timestamp is used. It opens a version if the key has no open
    version or any of `tracked_cols` changes. A delete event closes the open version.
    """
    order = ["fecha_cambio"]
    deduplicated = last_per_key(events, [key, *order], ["cambio_id"])
    sliced = slice_skewed_keys(deduplicated, key, order, find_skewed_keys(events, key))
    was_absent = F.col("previous").isNull() | is_deletion("previous.operacion")
    effective_changes = (
        with_previous(sliced, key, order, ["operacion", *tracked_cols])
        .where(is_deletion() | was_absent | differs_from("previous", tracked_cols))
        .drop("previous")
    )
    validity_cols = {
        VALID_FROM: F.col("fecha_cambio"),
        VALID_TO: F.col("next.fecha_cambio"),
        IS_CURRENT: F.col("next").isNull(),
    }
    return (
        with_next(effective_changes, key, order, order)
        .where(~is_deletion())
        .withColumns(validity_cols)
        .drop("next", SLICE_COLUMN)
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    on: tuple[str, str],
    moment: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add columns from the version that was valid at `moment`, or nulls if there was none.

    A key's first version also matches any earlier timestamp. Each key has at most one version per
    load, which bounds both the window size and the candidate matches per row.

    Args:
        on: The join key in `df` and the join key in `versions`.
        columns: Maps each output column name to its source column in `versions`.
    """
    row_key, version_key = on
    first_start = F.min(VALID_FROM).over(Window.partitionBy(version_key))
    intervals = versions.select(
        F.col(version_key).alias("_key"),
        F.when(F.col(VALID_FROM) > first_start, F.col(VALID_FROM)).alias("_from"),
        F.col(VALID_TO).alias("_to"),
        *(F.col(source).alias(name) for name, source in columns.items()),
    )
    is_out_of_range = any_of([moment < F.col("_from"), moment >= F.col("_to")])
    # A null-safe join key lets AQE split skewed partitions. See `joins.lookup`.
    join_condition = F.col(row_key).eqNullSafe(F.col("_key")) & ~is_out_of_range
    return df.join(intervals, join_condition, "left").drop("_key", "_from", "_to")


def split_periods_by_versions(
    periods: DataFrame, versions: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Split validity periods at the start of each version with the same `key`.

    Each segment gets the `columns` (output name to version column) of the version valid at its
    start, or nulls if there is none. The segments cover each period with no gaps or overlaps.
    """
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    intervals = versions.select(
        F.col(key).alias("_key"),
        start.alias("_from"),
        F.lead(start).over(Window.partitionBy(key).orderBy(start)).alias("_until"),
        end.alias("_closed"),
        *(F.col(source).alias(name) for name, source in columns.items()),
    )
    before_first_version = versions.groupBy(F.col(key).alias("_key")).agg(
        F.min(start).alias("_until")
    )
    is_disjoint = any_of([end <= F.col("_from"), start >= F.col("_until")])
    segments = periods.join(
        intervals.unionByName(before_first_version, allowMissingColumns=True),
        F.col(key).eqNullSafe(F.col("_key")) & ~is_disjoint,
        "left",
    ).withColumns(
        {VALID_FROM: F.greatest(start, "_from"), VALID_TO: F.least(end, "_until")}
    )
    is_valid = F.col("_closed").isNull() | (start < F.col("_closed"))
    enriched = segments.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in columns}
    )
    return enriched.drop("_key", "_from", "_until", "_closed")
