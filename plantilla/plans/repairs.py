"""Delete duplicate facts and departed employees from an existing warehouse."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.model.periods import LOAD_TIMES
from plantilla.model.schema import Table
from plantilla.model.source import EMPLOYEES
from plantilla.model.warehouse import DIM_EMPLOYEE, FACTS, IS_CURRENT, Fact
from plantilla.operators.buckets import Bucketed, bucket_by_key
from plantilla.operators.joins import flag_matches, lookup, union_all
from plantilla.operators.writes import update_where
from plantilla.plans.facts import (
    Matching,
    build_match_strategy_label,
    resolve_match_strategy,
)
from plantilla.plans.rebuild import rebuild
from plantilla.sources import folders
from plantilla.sources.exports import read_snapshot
from plantilla.sources.scratch import materialize, materialize_bucketed
from plantilla.sources.store import open_warehouse

_DEPARTMENT_GROUP_COLUMNS = ["table_name", "departamento_id"]


def drop_reloaded_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Take out the facts that a new employee version loaded again, and switch to natural matching.

    Of the facts that a load would take for the same record, those of the earliest version stay,
    with all their values. Each table changes all or nothing. One that already has natural matching
    is left alone, so repeating the repair removes nothing.

    Returns:
        Per table and employee, the facts kept and removed, and those kept on the current version.
    """
    store = open_warehouse(spark, warehouse_dir)
    versions = store.read(DIM_EMPLOYEE).select("emp_sk", "empleado_id", IS_CURRENT)

    def repair(fact: Fact) -> DataFrame:
        original_facts = bucket_by_key(store.read(fact), "emp_sk")
        if resolve_match_strategy(store, fact, None) is Matching.VERSION:
            label = build_match_strategy_label(store, fact, Matching.NATURAL)
            store.rewrite(
                fact, _deduplicate_reloaded_facts(fact, original_facts, versions), label
            )
        counts_before = original_facts.rows.groupBy("emp_sk").agg(
            F.count("*").alias("had")
        )
        counts_after = (
            store.read(fact).groupBy("emp_sk").agg(F.count("*").alias("kept"))
        )
        kept_count = F.zeroifnull("kept")
        return (
            counts_before.join(counts_after, "emp_sk", "left")
            .join(versions, "emp_sk")
            .groupBy(F.lit(fact.name).alias("table_name"), "empleado_id")
            .agg(
                F.sum(kept_count).alias("rows_kept"),
                F.sum(F.col("had") - kept_count).alias("rows_removed"),
                F.sum(F.when(F.col(IS_CURRENT), kept_count).otherwise(0)).alias(
                    "kept_on_current"
                ),
            )
        )

    return union_all(
        run_concurrently(spark, *(partial(repair, fact) for fact in FACTS))
    )


def remove_reloaded_facts(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Load a warehouse with version matching, repair it, and count the facts kept and removed."""
    store = rebuild(spark, source_dir, load_times, [DIM_EMPLOYEE], FACTS)
    return drop_reloaded_facts(spark, store.root)


def erase_employees(
    spark: SparkSession,
    warehouse_dir: str,
    employees: DataFrame,
    holding_dir: str | None = None,
) -> DataFrame:
    """Delete the versions and facts of each `employees.empleado_id` and nullify references to them.

    Each table is rewritten atomically, with the dimension last, so retrying completes an
    interrupted erasure. The library never deletes files. Files that still contain erased rows are
    moved to `holding_dir` (default `<warehouse_dir>.held`), whose owner is responsible for
    retaining or purging them. Published copies and sources are not modified.

    Returns:
        Per table and department, the number of rows deleted, remaining, and remaining with a
        nullified reference.
    """
    store = open_warehouse(spark, warehouse_dir)
    employee_ids = materialize(employees.select("empleado_id").dropna().distinct())
    versions = store.read(DIM_EMPLOYEE)
    version_keys = materialize(
        versions.join(employee_ids, "empleado_id", "left_semi").select("emp_sk")
    )
    flagged_dfs = {
        fact: _mark(store.read(fact), version_keys, "evaluador_emp_sk")
        for fact in FACTS
    }
    flagged_dfs[DIM_EMPLOYEE] = _mark(versions, employee_ids, "jefe_id")
    change_counts = materialize(
        union_all(
            _with_department(table, df, versions) for table, df in flagged_dfs.items()
        )
        .groupBy(_DEPARTMENT_GROUP_COLUMNS)
        .agg(
            F.count_if("erased").alias("rows_deleted"),
            F.count_if("cleared").alias("rows_cleared"),
        )
    )
    affected_tables = (
        change_counts.where("rows_deleted + rows_cleared > 0")
        .select("table_name")
        .distinct()
    )
    affected_names = {name for (name,) in affected_tables.collect()}

    def rewrite_if_affected(table: Table) -> None:
        if table.name in affected_names:
            store.rewrite(table, flagged_dfs[table].where(~F.col("erased")))

    run_concurrently(spark, *(partial(rewrite_if_affected, fact) for fact in FACTS))
    rewrite_if_affected(DIM_EMPLOYEE)
    holding_path = f"{holding_dir or store.root + '.held'}/{uuid4().hex}"
    for path in (path for table in flagged_dfs for path in store.dead_folders(table)):
        folders.move(spark, path, holding_path + path.removeprefix(store.root))

    remaining_df = union_all(
        _with_department(t, store.read(t), store.read(DIM_EMPLOYEE))
        for t in flagged_dfs
    )
    return lookup(
        change_counts,
        remaining_df.groupBy(_DEPARTMENT_GROUP_COLUMNS).count(),
        _DEPARTMENT_GROUP_COLUMNS,
        "left",
    ).select(
        *_DEPARTMENT_GROUP_COLUMNS,
        "rows_deleted",
        F.zeroifnull("count").alias("rows_left"),
        "rows_cleared",
    )


def erase_departed_employees(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Load a warehouse and erase employees missing from the last load's source snapshot."""
    store = rebuild(spark, source_dir, load_times, [DIM_EMPLOYEE], FACTS)
    snapshot = read_snapshot(spark, source_dir, EMPLOYEES, load_times[-1])
    departed_employees = store.read(DIM_EMPLOYEE).join(
        snapshot, "empleado_id", "left_anti"
    )
    return erase_employees(spark, store.root, departed_employees)


def _deduplicate_reloaded_facts(
    fact: Fact, facts: Bucketed, versions: DataFrame
) -> DataFrame:
    """Keep each record's facts from its earliest version (lowest surrogate key), and any orphans."""
    # Orphans are grouped by their own unmatched surrogate key, so they are always kept.
    orphan_sk = F.when(F.isnull("empleado_id"), F.col("emp_sk"))
    employee_keys = ["empleado_id", "_orphaned"]
    dedup_keys = [*employee_keys, "fecha", *fact.recognised_by]
    joined_df = facts.lookup(versions.drop(IS_CURRENT), "left").withColumn(
        "_orphaned", orphan_sk
    )
    if facts.count > 1:
        joined_df = materialize_bucketed(
            joined_df, [*employee_keys, "fecha"], facts.count
        )
    parts = []
    if facts.heavy:
        # Aggregate skewed keys separately: they may have too many duplicates for a window partition.
        skewed_employees = (
            versions.where(facts.is_heavy).select("empleado_id").collect()
        )
        is_skewed = (
            F.col("empleado_id")
            .isin([employee_id for (employee_id,) in skewed_employees])
            .eqNullSafe(True)
        )
        is_skewed |= facts.is_heavy
        skewed_df = materialize(joined_df.where(is_skewed))
        joined_df = joined_df.where(~is_skewed)
        first_versions = skewed_df.groupBy(dedup_keys).agg(
            F.min("emp_sk").alias("first_sk")
        )
        parts.append(lookup(skewed_df, first_versions, dedup_keys))
    parts.append(
        joined_df.withColumn(
            "first_sk", F.min("emp_sk").over(Window.partitionBy(dedup_keys))
        )
    )
    return union_all(parts).where(F.col("emp_sk") == F.col("first_sk"))


def _mark(rows: DataFrame, keys: DataFrame, reference: str) -> DataFrame:
    """Flag rows matching `keys` as `erased`, and nullify any `reference` to them in other rows."""
    flagged_df = flag_matches(rows, keys, "erased")
    if reference not in rows.columns:
        return flagged_df.withColumn("cleared", F.lit(False))
    reference_flagged_df = flag_matches(flagged_df, keys.toDF(reference), "cleared")
    reference_flagged_df = reference_flagged_df.withColumn(
        "cleared", F.expr("cleared AND NOT erased")
    )
    return update_where(
        reference_flagged_df, F.col("cleared"), {reference: F.lit(None)}
    )


def _with_department(table: Table, rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `table_name` and, for fact tables, the department of each row's employee version."""
    if isinstance(table, Fact):
        departments = versions.select("emp_sk", "departamento_id")
        rows = lookup(rows.drop("departamento_id"), departments, "emp_sk", "left")
    return rows.withColumn("table_name", F.lit(table.name))
