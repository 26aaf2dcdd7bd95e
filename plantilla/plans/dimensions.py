"""Load an SCD Type 2 dimension from a snapshot of its source table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.model.warehouse import IS_CURRENT, VALID_FROM, VALID_TO, Dimension
from plantilla.operators.constraints import IntegrityError, require_key
from plantilla.operators.numbering import number_rows
from plantilla.operators.versions import close_versions, filter_new_or_changed
from plantilla.operators.writes import conform_to_schema
from plantilla.sources.scratch import materialize, materialize_bucketed
from plantilla.sources.store import TableStore


def load_dimension(
    store: TableStore,
    dimension: Dimension,
    source: DataFrame,
    load_time: datetime,
    keys_checked: bool = False,
    buckets: int = 1,
) -> None:
    """Merge `source` into the SCD Type 2 `dimension` in a single atomic write.

    A new key opens a version. A key whose tracked values changed closes its current version and
    opens another. Keys missing from the source stay current; use `close_missing_versions` to close
    them. Surrogate keys continue from the stored maximum and are assigned in natural key order.
    Nothing is written if there are no changes.

    Args:
        keys_checked: Whether the caller has already validated the source keys, which saves a pass.
        buckets: Number of buckets in `source`, by natural key. The current versions are bucketed
            to match.

    Raises:
        IntegrityError: If a source key is null or duplicated, or the dimension has changes later
            than `load_time`.
    """
    if not keys_checked:
        require_key(source, dimension.source)
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    versions = store.read(dimension)
    current = versions.where(IS_CURRENT)
    if buckets > 1 and store.was_written(dimension):
        current = materialize_bucketed(current, [natural_key], buckets)
    incoming = source.select(natural_key, *dimension.tracked, *dimension.carried)
    changed = filter_new_or_changed(incoming, current, natural_key, dimension.tracked)
    max_surrogate_key, numbered = run_concurrently(
        store.spark,
        lambda: _validate_history(versions, dimension, load_time),
        lambda: number_rows(changed, [natural_key], surrogate_key),
    )
    if numbered.size:
        new_versions = numbered.rows.withColumn(
            surrogate_key, F.col(surrogate_key) + max_surrogate_key
        )
        existing_versions = close_versions(
            current, new_versions.select(natural_key), load_time
        )
        store.replace_current(
            dimension,
            existing_versions.unionByName(
                conform_to_schema(new_versions, dimension, load_time)
            ),
        )
        store.compact(dimension)


def close_missing_versions(
    store: TableStore, dimension: Dimension, source: DataFrame, close_time: datetime
) -> DataFrame:
    """Close current versions whose key is missing from `source` and return their surrogate keys."""
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    versions = store.read(dimension)
    _validate_history(versions, dimension, close_time)
    current = versions.where(IS_CURRENT)
    missing = materialize(
        current.join(source, natural_key, "left_anti").select(
            natural_key, surrogate_key
        )
    )
    if not missing.isEmpty():
        store.replace_current(
            dimension, close_versions(current, missing.select(natural_key), close_time)
        )
    return missing.select(surrogate_key)


def _validate_history(
    versions: DataFrame, dimension: Dimension, load_time: datetime
) -> int:
    """Reject an out-of-order load and return the maximum surrogate key, or 0 if there is none."""
    max_surrogate_key, last_changed_at = versions.agg(
        F.max(dimension.surrogate_key), F.max(F.greatest(VALID_FROM, VALID_TO))
    ).first()
    if last_changed_at and last_changed_at > load_time:
        raise IntegrityError(
            f"{dimension.name} last changed at {last_changed_at}, later than {load_time}"
        )
    return max_surrogate_key or 0
