"""Test initial loads, imports and inserts for the source tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from plantilla.model.source import (
    ABSENCES,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    ENROLMENTS,
    REVIEWS,
    SHEETS,
)
from plantilla.operators.constraints import IntegrityError
from plantilla.operators.writes import update_from
from plantilla.plans.imports import import_sheets, read_quarantine
from plantilla.plans.inserts import insert_values
from plantilla.plans.source_tables import (
    create_database,
    populate_database,
    rejects_table,
)
from plantilla.plans.staff_updates import MERGED_EMPLOYEES, merge_change_feed
from plantilla.quality.constraints import constraint_summary
from tests.builders import (
    EXPORTS,
    absence,
    change,
    course,
    department,
    employee,
    enrolment,
    office,
    position,
    review,
    sheet_row,
    to_dataframe,
)
from tests.failures import FailingStore

NOW = datetime(2025, 1, 1, 9)
CATALOGS = {
    "oficinas": [office()],
    "departamentos": [department()],
    "puestos": [position()],
    "capacitaciones": [course(1), course(2)],
}


@pytest.fixture
def database(spark, store):
    """Seed the source database with employee A, who has one absence and one enrolment."""
    rows_by_table = CATALOGS | {
        "empleados": [employee("A")],
        "ausencias": [absence(7, "A")],
        "empleados_capacitaciones": [enrolment("A", 1)],
    }
    for table in EXPORTS:
        if table.name in rows_by_table:
            store.append(table, to_dataframe(spark, table, rows_by_table[table.name]))
    return store


def run_import(store, table, rows, **options):
    """Import `rows`, each with an optional source file name, and return statuses in row order."""
    raw_rows = [sheet_row(row_id, table, row) for row_id, row in enumerate(rows)]
    log_df = import_sheets(
        store, table, to_dataframe(store.spark, SHEETS, raw_rows), NOW, **options
    )
    return [row.status for row in log_df.orderBy("fila_id").collect()]


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_populate_cascades_rejections_with_reasons_and_is_idempotent(
    store, make_source
):
    exports_dir = make_source(
        **CATALOGS,
        empleados=[
            employee("A", jefe_id="B"),
            employee("B", nombre="n" * 101),
            employee("C", email="shared"),
            employee("D", email="shared"),
            employee("E", apellidos=None),
            employee("F", jefe_id="A", nombre="n" * 100 + "  "),
        ],
        ausencias=[
            absence(1, "A"),
            absence(2, "B"),
            absence(3, "A", fecha_fin=date(2023, 1, 1)),
        ],
    )
    for _ in range(2):
        create_database(store)
        populate_database(store, exports_dir)
        assert values(store.read(EMPLOYEES), "empleado_id", "jefe_id") == [
            ("A", None),
            ("F", "A"),
        ]
        assert values(store.read(ABSENCES), "ausencia_id", "dias_totales") == [(1, 2)]
    assert dict(
        values(store.read(rejects_table(EMPLOYEES)), "empleado_id", "reason")
    ) == {
        "B": "too_long",
        "C": "repeated",
        "D": "repeated",
        "E": "missing",
    }
    rejected_df = store.read(rejects_table(ABSENCES))
    assert values(rejected_df, "ausencia_id", "reason") == [
        (2, "reference"),
        (3, "range"),
    ]


def test_import_is_idempotent_even_if_revalidation_would_change_status(database):
    rows = [
        employee("B"),
        employee("B", email="second"),
        employee("C", email="second"),
        employee("D", jefe_id="B"),
        employee("E", email="A@example.com"),
        employee("F", salario_actual="3,5"),
    ]
    statuses = ["loaded", "repeated", "repeated", "reference", "exists", "type"]
    for _ in range(2):
        assert run_import(database, EMPLOYEES, rows) == statuses
        assert values(database.read(EMPLOYEES), "empleado_id") == [("A",), ("B",)]
    quarantine = values(
        read_quarantine(database, EMPLOYEES), "fila_id", "status", "salario_actual"
    )
    assert len(quarantine) == 5
    assert quarantine[-1] == (5, "type", "3,5")


def test_interrupted_import_resumes_without_modifying_existing_rows(database):
    rows = [absence(0, "A"), absence(0, "nobody"), absence(0, "A")]
    with pytest.raises(ConnectionError):
        run_import(FailingStore(database, ABSENCES), ABSENCES, rows)
    run_import(database, ABSENCES, [*rows, absence(0, "A")])
    stored = values(database.read(ABSENCES), "ausencia_id", "fecha_registro")
    assert stored == [(7, None), (8, NOW), (9, NOW), (10, NOW)]


def test_rejects_entire_file_with_one_invalid_row(database):
    rows = [
        review(0, "A", "A", "5.004", archivo="good"),
        review(0, "A", "A", "4", archivo="bad"),
        review(0, "A", "A", "5.005", archivo="bad"),
    ]
    statuses = run_import(database, REVIEWS, rows, whole_files=True)
    assert statuses == ["loaded", "file_refused", "range"]
    assert values(database.read(REVIEWS), "evaluacion_id", "calificacion") == [
        (1, Decimal(5))
    ]


def test_revalidates_corrected_rows_and_skips_loaded_rows(database):
    rows = [absence(0, "nobody"), absence(0, "A"), absence(0, "nobody")]
    assert run_import(database, ABSENCES, rows) == ["reference", "loaded", "reference"]
    rows[:2] = [absence(0, "A"), absence(0, "A", tipo_ausencia="edited")]
    assert run_import(database, ABSENCES, rows) == ["loaded", "loaded", "reference"]
    assert values(database.read(ABSENCES), "tipo_ausencia") == [("Enfermedad",)] * 3
    assert values(read_quarantine(database, ABSENCES), "fila_id") == [(2,)]


def test_rejected_file_loads_after_invalid_row_is_corrected(database):
    rows = [review(0, "A", "A", "9"), review(0, "A", "A", "4")]
    assert run_import(database, REVIEWS, rows, whole_files=True) == [
        "range",
        "file_refused",
    ]
    corrected = [review(0, "A", "A", "5")]
    assert run_import(database, REVIEWS, corrected, whole_files=True) == ["loaded"] * 2
    assert values(database.read(REVIEWS), "calificacion") == [(4,), (5,)]


def test_skips_duplicate_enrolment_keys_without_updating(database):
    rows = [
        enrolment("A", course_id, estado="Completada")
        for course_id in ("001", "2", " 02")
    ]
    assert run_import(database, ENROLMENTS, rows) == ["exists", "loaded", "repeated"]
    stored = values(database.read(ENROLMENTS), "capacitacion_id", "estado")
    assert stored == [(1, "En Curso"), (2, "Completada")]


def test_change_feed_merge_is_idempotent(spark, database):
    earlier = datetime(2024, 1, 1)
    change_events = [
        change(3, NOW, "D", employee("A")),
        change(4, earlier, "U", employee("A")),
        change(2, NOW, "U", employee("B", jefe_id=None)),
        change(1, NOW, "I", employee("B", jefe_id="A")),
    ]
    for _ in range(2):
        merge_change_feed(
            database, to_dataframe(spark, EMPLOYEE_CHANGES, change_events)
        )
        merged_df = database.read(MERGED_EMPLOYEES)
        assert values(merged_df, "empleado_id", "jefe_id", "last_cambio_id") == [
            ("B", None, 2)
        ]


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(database):
    row_without_id = absence(0, "A")
    del row_without_id["ausencia_id"]
    insert_values(database, ABSENCES, [row_without_id], NOW)
    insert_values(database, ABSENCES, [absence(20, "A", fecha_registro=None)], NOW)
    stored = values(
        database.read(ABSENCES), "ausencia_id", "dias_totales", "fecha_registro"
    )
    assert stored == [(7, 2, None), (8, 2, NOW), (20, 2, None)]


def test_insert_is_atomic_and_allows_foreign_keys_within_batch(database):
    invalid_rows = [
        employee("B", jefe_id="Z"),
        employee("C", jefe_id=None, email="A@example.com"),
    ]
    with pytest.raises(
        IntegrityError, match=r"unique email \(2\), foreign_key jefe_id \(1\)"
    ):
        insert_values(database, EMPLOYEES, invalid_rows, NOW)
    valid_rows = [employee("B", jefe_id="C"), employee("C", jefe_id="A")]
    insert_values(database, EMPLOYEES, valid_rows, NOW)
    assert database.read(EMPLOYEES).count() == 3


def test_existing_violations_do_not_block_valid_insert(spark, database):
    database.append(ABSENCES, to_dataframe(spark, ABSENCES, [absence(7, "nobody")]))
    insert_values(database, ABSENCES, [absence(8, "A")], NOW)
    assert database.read(ABSENCES).count() == 3


def test_update_rejects_duplicate_keys(spark):
    updates_df = spark.range(2).selectExpr("0 AS id", "id AS value")
    with pytest.raises(IntegrityError, match="repeated keys"):
        update_from(spark.range(1).selectExpr("id", "id AS value"), updates_df, ["id"])


def test_constraint_summary_counts_exactly_the_injected_violations(spark, make_source):
    source = make_source(
        **CATALOGS,
        empleados=[
            employee("A", jefe_id="Z", genero="g" * 21),
            employee("B", email="A@example.com"),
        ],
        evaluaciones=[
            review(1, "A", "B", "0.99"),
            review(2, "A", "B", "1"),
            review(2, "A", None),
        ],
    )
    summary_df = constraint_summary(spark, source).where("violations > 0")
    assert values(summary_df, "*") == [
        ("empleados", "foreign_key", "jefe_id", 1),
        ("empleados", "length", "genero", 1),
        ("empleados", "unique", "email", 2),
        ("evaluaciones", "not_null", "evaluador_id", 1),
        ("evaluaciones", "primary_key", "evaluacion_id", 2),
        ("evaluaciones", "range", "review_score", 1),
    ]
