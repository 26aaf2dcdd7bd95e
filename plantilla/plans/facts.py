"""Incrementally load source records into append-only fact tables."""

from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import timestamp_literal
from plantilla.model.warehouse import DIM_EMPLOYEE, IS_CURRENT, VALID_FROM, Fact
from plantilla.operators.buckets import Bucketed, bucket_by_key
from plantilla.operators.constraints import IntegrityError
from plantilla.operators.groups import last_per_key
from plantilla.operators.joins import lookup, union_all
from plantilla.sources.scratch import materialize
from plantilla.sources.store import (
    LOAD_COLUMN,
    WriteMode,
    TableStore,
    repartition_for_write,
)


class Matching(StrEnum):
    """Which employee key is used to deduplicate incoming records against stored facts.

    VERSION matches on the current surrogate key only, so a new version reloads all of that
    employee's records. NATURAL matches on the natural key across all versions, so nothing is loaded
    twice; totals should be computed from facts loaded with this strategy.
    """

    VERSION = auto()
    NATURAL = auto()


def load_facts(
    store: TableStore,
    fact: Fact,
    records: DataFrame | Bucketed,
    versions: DataFrame,
    strategy: Matching | None = None,
) -> None:
    """Append the `records` that have not been loaded yet, in a single atomic write.

    Duplicates within a load are all inserted, but duplicates arriving in a later load are skipped.
    Stored facts are immutable, only the months covered by `records` are read, and a reload with no
    new records writes nothing. `versions` is the employee dimension, which must be loaded first.
    The output of `by_employee` can be reused as `records` across loads.

    No foreign key references `hecho_id`, so it only needs to be unique and greater than the stored
    ids. Allowing gaps avoids a global sort on the largest tables.
    """
    strategy = resolve_match_strategy(store, fact, strategy)
    if not isinstance(records, Bucketed):
        records = by_employee(fact, records)
    if store.was_written(fact):
        stored = store.read_months_of(fact, filter_dated_records(fact, records.rows))
        facts = get_new_facts(fact, records, versions, stored, strategy)
        facts = materialize(
            facts.select([name for name in fact.columns if name not in fact.key])
        )
        if facts.isEmpty():
            return
        max_id = _get_max_fact_id(store, fact)
        store.compact(fact)
    else:
        facts = get_new_facts(fact, records, versions, None, strategy)
        max_id = F.lit(0)
    if records.count == 1:
        facts = repartition_for_write(fact, facts)
    fact_id = max_id + 1 + F.monotonically_increasing_id()
    store.append(
        fact,
        facts.withColumn("hecho_id", fact_id),
        build_match_strategy_label(store, fact, strategy),
    )


def by_employee(fact: Fact, records: DataFrame) -> Bucketed:
    """Bucket `records` by employee, keeping only the columns needed to load `fact`."""
    required_columns = {
        "empleado_id",
        "evaluador_id",
        fact.dated_by,
        fact.known_from,
        *fact.columns,
    }
    projected = records.select(
        [name for name in records.columns if name in required_columns]
    )
    return bucket_by_key(projected, "empleado_id")


def get_new_facts(
    fact: Fact,
    records: DataFrame | Bucketed,
    versions: DataFrame,
    stored: DataFrame | None,
    strategy: Matching,
) -> DataFrame:
    """Join the dated `records` to current employee `versions` and drop those already `stored`."""
    if isinstance(records, Bucketed):
        facts = _get_new_facts_bucketed(fact, records, versions, stored, strategy)
        if records.heavy:
            # Safe to broadcast: few employees are skewed, each with at most one version per load.
            skewed_records = records.rows.where(records.is_heavy)
            skewed_versions = versions.where(records.is_heavy)
            if stored is not None:
                stored = stored.join(
                    F.broadcast(skewed_versions), "emp_sk", "left_semi"
                )
            skewed_facts = _get_new_facts_skewed(
                fact, skewed_records, F.broadcast(skewed_versions), stored, strategy
            )
            facts = facts.unionByName(skewed_facts)
    else:
        facts = _get_new_facts_skewed(fact, records, versions, stored, strategy)
    return (
        join_current_reviewer(facts, versions)
        if "evaluador_emp_sk" in fact.columns
        else facts
    )


def resolve_match_strategy(
    store: TableStore, fact: Fact, requested: Matching | None
) -> Matching:
    """Return the strategy `fact` was loaded with, falling back to `requested` and then VERSION.

    Raises:
        IntegrityError: If the requested and recorded strategies differ. Mixing them would silently
            load duplicates.
    """
    labels = [load.label.partition("-")[0] for load in store.loads(fact)]
    recorded = next(
        (Matching(name) for name in reversed(labels) if name in list(Matching)), None
    )
    if requested and recorded and requested != recorded:
        raise IntegrityError(
            f"{fact.name} is loaded with {recorded} matching, not {requested}"
        )
    return Matching(requested or recorded or Matching.VERSION)


def build_match_strategy_label(
    store: TableStore, fact: Fact, strategy: Matching
) -> str:
    """Return a label that records the match strategy for the next load of `fact`."""
    return f"{strategy}-{len(store.loads(fact))}"


def filter_dated_records(fact: Fact, records: DataFrame) -> DataFrame:
    """Add the fact date as `fecha` and drop records where it is null."""
    return records.withColumn("fecha", F.col(fact.dated_by)).where(
        F.col("fecha").isNotNull()
    )


def join_current_employee(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the surrogate key, department and office of the current employee version.

    Unmatched records are dropped and can be picked up by a later load.
    """
    return lookup(records, _get_current_assignments(versions), "empleado_id")


def join_current_reviewer(reviews: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the surrogate key of the reviewer's current version, or null if there is none."""
    reviewers = versions.where(IS_CURRENT).select(
        F.col("empleado_id").alias("evaluador_id"),
        F.col("emp_sk").alias("evaluador_emp_sk"),
    )
    return lookup(reviews, reviewers, "evaluador_id", "left")


def existed_before(fact: Fact, cutoff_time: datetime) -> Column:
    """Return whether a record arrived before `cutoff_time`, or null if it has no arrival time."""
    cutoff = timestamp_literal(cutoff_time).cast(
        fact.source.field(fact.known_from).type
    )
    return F.col(fact.known_from) < cutoff


def split_by_arrival_time(
    fact: Fact, records: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split source records into batches by arrival time, with nulls in the last batch."""
    batches = []
    for cutoff in cutoffs:
        has_arrived = existed_before(fact, cutoff)
        batches.append(records.where(has_arrived))
        records = records.where(~has_arrived | F.col(fact.known_from).isNull())
    return [*batches, records]


def read_facts(
    store: TableStore, fact: Fact, *attributes: str, where: Column | None = None
) -> DataFrame:
    """Read facts with their employee version's `empleado_id`, `version_start` and `attributes`."""
    versions = store.read(DIM_EMPLOYEE).select(
        "emp_sk", "empleado_id", F.col(VALID_FROM).alias("version_start"), *attributes
    )
    return bucket_by_key(store.read(fact, where), "emp_sk").lookup(versions)


def _get_max_fact_id(store: TableStore, fact: Fact) -> Column:
    """Return the maximum id, scanning only the last load to assign ids and later compactions."""
    last_load_number = max(
        load.number
        for load in store.loads(fact)
        if load.mode != WriteMode.REPLACE_PARTITIONS
    )
    return (
        store.read(fact, F.col(LOAD_COLUMN) >= last_load_number)
        .agg(F.zeroifnull(F.max("hecho_id")))
        .scalar()
    )


def _get_new_facts_bucketed(
    fact: Fact,
    records: Bucketed,
    versions: DataFrame,
    stored: DataFrame | None,
    strategy: Matching,
) -> DataFrame:
    """Return new facts for non-skewed employees by co-locating stored keys with their buckets."""
    incoming = filter_dated_records(fact, records.rows.where(~records.is_heavy))
    if stored is not None:
        dedup_key = ["empleado_id", "fecha", *fact.recognised_by]
        candidate_versions = (
            versions if strategy is Matching.NATURAL else versions.where(IS_CURRENT)
        )
        stored_by_version = bucket_by_key(
            stored.select("emp_sk", "fecha", *fact.recognised_by), "emp_sk"
        )
        stored_keys = stored_by_version.lookup(
            candidate_versions.select("emp_sk", "empleado_id")
        ).select(dedup_key)
        colocated_keys = records.copy_beside(
            stored_keys, stored_by_version.count
        ).withColumn("_stored", F.lit(True))
        is_stored = F.max("_stored").over(Window.partitionBy(dedup_key))
        combined = union_all([incoming, colocated_keys]).withColumn(
            "_stored", is_stored
        )
        incoming = combined.where(F.isnull("_stored")).drop("_stored")
    return incoming.join(
        records.align(_get_current_assignments(versions)), "empleado_id"
    )


def _get_new_facts_skewed(
    fact: Fact,
    records: DataFrame,
    versions: DataFrame,
    stored: DataFrame | None,
    strategy: Matching,
) -> DataFrame:
    """Return new facts using shuffles that distribute a skewed employee's rows across tasks."""
    incoming = filter_dated_records(fact, records)
    if stored is None:
        return join_current_employee(incoming, versions)
    if not fact.has_twins:
        return _exclude_stored_facts(fact, incoming, versions, stored, strategy)
    # Compare only the deduplication keys, then join the few new ones back to all matching records.
    dedup_key = ["empleado_id", "fecha", *fact.recognised_by]
    new_keys = _exclude_stored_facts(
        fact, incoming.select(dedup_key), versions, stored, strategy
    )
    return lookup(incoming, new_keys, dedup_key)


def _get_current_assignments(versions: DataFrame) -> DataFrame:
    current = versions.where(IS_CURRENT)
    return current.select("empleado_id", "emp_sk", "departamento_id", "codigo_oficina")


def _exclude_stored_facts(
    fact: Fact,
    records: DataFrame,
    versions: DataFrame,
    stored: DataFrame,
    strategy: Matching,
) -> DataFrame:
    """Return one record per new deduplication key, joined to the current employee version."""

    def exclude_existing(
        candidates: DataFrame, existing: DataFrame, employee_key: str
    ) -> DataFrame:
        dedup_key = [employee_key, "fecha", *fact.recognised_by]
        if not fact.has_twins:
            return candidates.join(existing, dedup_key, "left_anti")
        # Duplicates on both sides are reduced before the single shuffle, which avoids hot keys.
        combined = union_all(
            [candidates, existing.select(*dedup_key, F.lit(True).alias("_stored"))]
        )
        return (
            last_per_key(combined, dedup_key, ["_stored"])
            .where(F.isnull("_stored"))
            .drop("_stored")
        )

    if strategy is Matching.NATURAL:
        stored_with_employee_id = lookup(
            stored, versions.select("emp_sk", "empleado_id"), "emp_sk"
        )
        return join_current_employee(
            exclude_existing(records, stored_with_employee_id, "empleado_id"), versions
        )
    return exclude_existing(join_current_employee(records, versions), stored, "emp_sk")
