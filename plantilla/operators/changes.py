"""Operators for applying a change data capture (CDC) feed to a table snapshot.

Each event has `cambio_id`, `fecha_cambio`, `operacion` and the full row image. Events are ordered
only by timestamp and change ID, so late-arriving and duplicate events are handled safely.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.functions.dates import timestamp_literal
from plantilla.operators.groups import last_per_key

# Snapshot rows have nulls in both columns, so they sort before all change events.
CHANGE_ORDER = ("fecha_cambio", "cambio_id")


def is_deletion(operation_col: str = "operacion") -> Column:
    """Return whether a change event is a delete. Never evaluates to null."""
    return F.col(operation_col).eqNullSafe("D")


def filter_changes_before(changes_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the changes that occurred strictly before `cutoff`."""
    return changes_df.where(F.col("fecha_cambio") < timestamp_literal(cutoff))


def get_latest_changes(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key."""
    return last_per_key(changes_df, key_cols, CHANGE_ORDER)


def apply_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert or delete rows in `snapshot_df` according to the latest change for each key.

    The result has one row per key and an extra `last_cambio_id` column, which is null for
    unchanged rows. Requires one shuffle, whose partitioning is reused by a later join on the key.
    """
    latest_df = get_latest_active_events(
        build_event_log(snapshot_df, changes_df, snapshot_df.columns), key_cols
    )
    return latest_df.select(
        *snapshot_df.columns, F.col("cambio_id").alias("last_cambio_id")
    )


def get_latest_active_events(
    events_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest event for each key, dropping keys whose latest event is a delete."""
    return get_latest_changes(events_df, key_cols).where(~is_deletion())


def get_state_before(
    events_df: DataFrame, key_cols: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Return the table state just before `cutoff`.

    `events_df` is the output of `build_event_log` for a snapshot and its timestamped changes.
    """
    changed_at = F.col("fecha_cambio")
    return get_latest_active_events(
        events_df.where(changed_at.isNull() | (changed_at < timestamp_literal(cutoff))),
        key_cols,
    )


def build_event_log(
    snapshot_df: DataFrame, changes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union `columns` of a snapshot and its change feed into a log sortable by `CHANGE_ORDER`."""
    feed_df = changes_df.select(*CHANGE_ORDER, "operacion", *columns)
    return feed_df.unionByName(snapshot_df.select(*columns), allowMissingColumns=True)


def get_first_deletion_dates(
    changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest deletion date, as `deleted_on`, for each key with a delete event."""
    deleted_on = F.min("fecha_cambio").cast("date").alias("deleted_on")
    return changes_df.where(is_deletion()).groupBy(*key_cols).agg(deleted_on)
