"""Import manually entered spreadsheet rows into the stored source tables.

An import first writes each new row's validation result to a ledger partitioned by status, then
appends the accepted rows to the target table. The other partitions form the quarantine. Rejected
rows are revalidated when resubmitted with different values; loaded rows never are. Imports are
therefore idempotent, and one that fails between the two writes is completed by the next run.
"""

from datetime import datetime
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.cells import get_cell_error
from plantilla.functions.logic import any_of, first_matching_label
from plantilla.functions.measures import exact_sum
from plantilla.model.periods import YEAR_END
from plantilla.model.schema import Field, Table, text
from plantilla.model.source import (
    ABSENCES,
    EMPLOYEES,
    ENROLMENTS,
    IMPORT_TARGETS,
    REVIEWS,
    SHEETS,
    input_fields,
)
from plantilla.operators.constraints import (
    violates_check_constraint,
    flag_orphans,
    violates_not_null,
)
from plantilla.operators.groups import last_per_key
from plantilla.operators.joins import flag_matches, lookup, union_all
from plantilla.operators.numbering import number_rows
from plantilla.operators.writes import conform_to_schema, update_where
from plantilla.plans.serial_keys import get_next_serial
from plantilla.sources.exports import TableReader, open_writable_copy, read_source
from plantilla.sources.scratch import materialize
from plantilla.sources.sheets import select_rows_for_table, cast_cells
from plantilla.sources.store import LOAD_COLUMN, TableStore


class ImportStatus(StrEnum):
    """A row's validation result. The first matching status takes precedence."""

    MISSING = auto()
    """A required cell is null."""
    TYPE = auto()
    """A cell cannot be parsed, is too long or exceeds its type's precision."""
    RANGE = auto()
    """The row violates the table's check constraint."""
    REFERENCE = auto()
    """A foreign key has no matching parent row."""
    EXISTS = auto()
    """The primary key or a unique value already exists in the table."""
    REPEATED = auto()
    """An earlier row that passed the checks above has the same primary key or unique value."""
    FILE_REFUSED = auto()
    """The row is valid, but its file is loaded atomically and contains an invalid row."""
    LOADED = auto()


def ledger_table(table: Table) -> Table:
    """Define the import ledger for `table`: typed values if accepted, raw `cells` if rejected."""
    cells_ddl = ", ".join(f"{field.name}: string" for field in input_fields(table))
    return Table(
        f"{table.name}_importacion",
        (
            SHEETS.field("fila_id"),
            SHEETS.field("archivo"),
            text("status"),
            *table.fields,
            Field("cells", f"struct<{cells_ddl}>"),
        ),
        key=SHEETS.key,
        partition_by=("status",),
    )


def import_sheets(
    store: TableStore,
    table: Table,
    sheets: DataFrame,
    import_time: datetime,
    *,
    whole_files: bool = False,
    read_parent: TableReader | None = None,
) -> DataFrame:
    """Validate new and corrected rows, append the accepted ones to `table` and return the ledger.

    Args:
        import_time: Default value for registration timestamps.
        whole_files: Whether to reject an entire file if any of its rows is invalid.
        read_parent: Reader for tables referenced by foreign keys. Defaults to `store.read`.
    """
    ledger = ledger_table(table)
    _append_accepted(store, table)
    pending = _get_pending_rows(
        store, table, select_rows_for_table(sheets, table), whole_files
    )
    validated = _validate_rows(pending, table, read_parent or store.read)
    if not table.serial:
        validated = _reject_key_conflicts(validated, table, store.read(table))
    if whole_files:
        validated = _reject_files_with_invalid_rows(validated)
    if table.serial:
        accepted_first = [~_is_accepted(), "fila_id"]
        validated = number_rows(
            validated, accepted_first, *table.key, start=get_next_serial(store, table)
        ).rows

    conformed = conform_to_schema(
        validated, table, import_time, keep=("fila_id", "archivo", "status", "cells")
    )
    ledger_rows = update_where(
        conformed, ~_is_accepted(), dict.fromkeys(table.columns, F.lit(None))
    )
    store.append(
        ledger, update_where(ledger_rows, _is_accepted(), {"cells": F.lit(None)})
    )
    _append_accepted(store, table)
    return read_ledger(store, table)


def import_all(
    store: TableStore, sheets: DataFrame, import_time: datetime
) -> DataFrame:
    """Import `sheets` into all four targets and return cumulative row counts by table and status.

    Employees are imported first so that other records can reference employees in the same batch.
    Each review file is loaded atomically.
    """
    return union_all(
        import_sheets(store, table, sheets, import_time, whole_files=table is REVIEWS)
        .groupBy(F.lit(table.name).alias("table_name"), "status")
        .count()
        for table in IMPORT_TARGETS
    )


def read_ledger(store: TableStore, table: Table) -> DataFrame:
    """Return the latest ledger entry for each row submitted to `table`."""
    ledger = ledger_table(table)
    if len(store.loads(ledger)) <= 1:
        return store.read(ledger)
    return last_per_key(store.read_by_load(ledger), ledger.key, [LOAD_COLUMN]).drop(
        LOAD_COLUMN
    )


def read_quarantine(store: TableStore, table: Table) -> DataFrame:
    """Return the rejected rows for `table` with their status and raw cell values."""
    rejected = read_ledger(store, table).where(~_is_accepted())
    return rejected.select("fila_id", "archivo", "status", "cells.*")


def import_employees(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Import employees, enforcing unique ids and emails, and return each row's status."""
    return _import_into_copy(spark, source_dir, target_dir, EMPLOYEES).select(
        "fila_id",
        "status",
        F.coalesce("empleado_id", "cells.empleado_id").alias("empleado_id"),
        "fecha_contratacion",
        "puesto_id",
        "salario_actual",
    )


def import_absences(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    import_time: datetime = YEAR_END,
) -> DataFrame:
    """Import absences with new serial ids and return each row's status. Duplicates are kept."""
    return _import_into_copy(
        spark, source_dir, target_dir, ABSENCES, import_time
    ).select(
        "fila_id",
        "status",
        "ausencia_id",
        "empleado_id",
        "fecha_inicio",
        "dias_totales",
        "justificada",
        "fecha_registro",
    )


def import_reviews(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    import_time: datetime = YEAR_END,
) -> DataFrame:
    """Import each review file atomically and return a summary per file."""
    ledger = _import_into_copy(
        spark, source_dir, target_dir, REVIEWS, import_time, whole_files=True
    )
    is_invalid = ~F.col("status").isin(ImportStatus.LOADED, ImportStatus.FILE_REFUSED)
    return ledger.groupBy("archivo").agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_invalid).alias("bad_rows"),
        F.min(F.when(is_invalid, F.col("fila_id"))).alias("first_bad_row"),
        F.count_if(_is_accepted()).alias("rows_loaded"),
        exact_sum("calificacion").cast("decimal(18,2)").alias("score_sum"),
    )


def import_enrolments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Import enrolments, skipping duplicate employee-course pairs, and return each row's status."""
    return _import_into_copy(spark, source_dir, target_dir, ENROLMENTS).select(
        "fila_id",
        "status",
        "empleado_id",
        "capacitacion_id",
        "calificacion",
        "fecha_completado",
    )


def _import_into_copy(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    table: Table,
    import_time: datetime = YEAR_END,
    whole_files: bool = False,
) -> DataFrame:
    """Import into a writable copy of `table`, seeded from its export."""
    store = open_writable_copy(spark, source_dir, table, target_dir)

    def read_table(requested: Table) -> DataFrame:
        return (
            store.read(table)
            if requested is table
            else read_source(spark, source_dir, requested)
        )

    return import_sheets(
        store,
        table,
        read_table(SHEETS),
        import_time,
        whole_files=whole_files,
        read_parent=read_table,
    )


def _get_pending_rows(
    store: TableStore, table: Table, rows: DataFrame, whole_files: bool
) -> DataFrame:
    """Return new and corrected rows, plus their files' other rejected rows if `whole_files`."""
    if not store.loads(ledger_table(table)):
        return rows
    loaded = store.read(ledger_table(table)).where(_is_accepted())
    rejected = read_quarantine(store, table).drop("status")
    pending = lookup(
        rows.join(loaded, "fila_id", "left_anti"), rejected, rows.columns, "left_anti"
    )
    if not whole_files:
        return pending
    pending = materialize(pending)
    retry_rows = lookup(
        rejected, pending.select("archivo").distinct(), "archivo", "left_semi"
    )
    return pending.unionByName(retry_rows.join(pending, "fila_id", "left_anti"))


def _validate_rows(
    rows: DataFrame, table: Table, read_parent: TableReader
) -> DataFrame:
    """Cast cells to their column types and add a `status` based on row-level checks only."""
    fields = input_fields(table)
    cell_errors = {
        ImportStatus.MISSING: violates_not_null(fields),
        ImportStatus.TYPE: any_of(
            get_cell_error(field).isNotNull() for field in fields
        ),
    }
    with_status = rows.withColumns(
        {
            "cells": F.struct([field.name for field in fields]),
            "status": first_matching_label(cell_errors),
        }
    )
    flagged = flag_orphans(
        cast_cells(with_status, table), table.foreign_keys, read_parent
    )
    constraint_errors = {
        ImportStatus.RANGE: violates_check_constraint(table),
        ImportStatus.REFERENCE: F.col("orphan"),
    }
    status = F.coalesce(
        "status", first_matching_label(constraint_errors, ImportStatus.LOADED)
    )
    return flagged.withColumn("status", status).drop("orphan")


def _reject_key_conflicts(
    validated: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    for key in table.candidate_keys:
        stored_keys = stored.select(*key)
        # An export's primary key is assumed unique, but other unique columns may have duplicates.
        stored_keys = stored_keys if key == table.key else stored_keys.distinct()
        validated = _reject_flagged_rows(
            flag_matches(validated, stored_keys, "_refused"), ImportStatus.EXISTS
        )
    validated = materialize(validated)
    candidates = validated.where(_is_accepted())
    for key in table.candidate_keys:
        first_row_ids = candidates.groupBy(*key).agg(F.min("fila_id").alias("_first"))
        is_duplicate = F.col("fila_id") > F.col("_first")
        flagged = lookup(validated, first_row_ids, key, "left").withColumn(
            "_refused", is_duplicate
        )
        validated = _reject_flagged_rows(flagged.drop("_first"), ImportStatus.REPEATED)
    return validated


def _reject_files_with_invalid_rows(validated: DataFrame) -> DataFrame:
    validated = materialize(validated)
    invalid_files = validated.where(~_is_accepted()).select("archivo").distinct()
    return _reject_flagged_rows(
        flag_matches(validated, invalid_files, "_refused"), ImportStatus.FILE_REFUSED
    )


def _reject_flagged_rows(flagged: DataFrame, status: ImportStatus) -> DataFrame:
    """Set `status` on rows flagged as `_refused`, unless they were already rejected."""
    should_reject = _is_accepted() & F.col("_refused")
    return update_where(flagged, should_reject, {"status": F.lit(status)}).drop(
        "_refused"
    )


def _append_accepted(store: TableStore, table: Table) -> None:
    """Append the accepted rows from each ledger load not yet applied to `table`."""
    ledger = ledger_table(table)
    applied_labels = {load.label for load in store.loads(table)}
    for load in store.loads(ledger):
        label = f"import-{load.number}"
        if label not in applied_labels:
            ledger_rows = store.read_by_load(ledger).where(
                F.col(LOAD_COLUMN) == load.number
            )
            store.append(table, ledger_rows.where(_is_accepted()), label)


def _is_accepted() -> Column:
    return F.col("status") == ImportStatus.LOADED
