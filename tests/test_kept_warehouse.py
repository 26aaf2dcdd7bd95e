"""Tests for loading, reporting, publishing, repair and erasure on a persistent warehouse."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantilla.cli import main
from plantilla.model.periods import Period
from plantilla.model.warehouse import (
    DIM_EMPLOYEE,
    FACT_ABSENCES,
    FACT_REVIEWS,
    WAREHOUSE_TABLES,
)
from plantilla.operators.constraints import IntegrityError
from plantilla.plans import repairs
from plantilla.plans.facts import Matching
from plantilla.plans.publishing import publish_tables
from plantilla.plans.refresh import refresh, refresh_warehouse
from plantilla.plans.single_loads import load_table
from plantilla.plans.staff_cost import fact_staff_cost
from plantilla.quality.warehouse import reconcile_absence_facts
from plantilla.reports.warehouse import report_on_warehouse
from plantilla.sources.published import publish
from plantilla.sources.store import TableStore
from tests.builders import absence, change, employee, review, write_source
from tests.comparison import assert_same_rows
from tests.failures import FailingStore

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
EARLY_REGISTRATION = {"fecha_registro": datetime(2023, 7, 1)}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write data where A moves to D2 in January and manages B, whose salary rises in February."""
    department_update = employee("A", departamento_id="D2", salario_actual=Decimal(366))
    salary_update = employee("B", jefe_id="A", salario_actual=Decimal(732))
    tables = {
        "empleados": [employee("A"), employee("B", jefe_id="A")],
        "empleados_cambios": [
            change(1, datetime(2024, 1, 10, 12), "U", department_update),
            change(2, datetime(2024, 2, 20), "U", salary_update),
        ],
        "ausencias": [
            absence(1, "A", **EARLY_REGISTRATION),
            absence(2, "A", **EARLY_REGISTRATION),
            absence(3, "B"),
        ],
        "evaluaciones": [review(1, "B", by="A", **EARLY_REGISTRATION)],
    }
    return write_source(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="module")
def original(spark, source, tmp_path_factory):
    """Build a warehouse from a backfill that stops after January and resumes through February."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    refresh(spark, source, warehouse_dir, JANUARY, historical=True)
    refresh_warehouse(spark, source, warehouse_dir, [JANUARY, FEBRUARY])
    return warehouse_dir


@pytest.fixture
def kept(spark, original, tmp_path):
    return TableStore(spark, str(shutil.copytree(original, tmp_path / "warehouse")))


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_rerunning_completed_backfill_returns_report_without_reloading(
    spark, source, kept
):
    files_before = list_parquet_files(kept.root)
    report_df = refresh_warehouse(spark, source, kept.root, [JANUARY, FEBRUARY])
    absence_report_df = report_df.where("table_name = 'hechos_ausencias'").drop(
        "table_name"
    )
    assert_same_rows(
        absence_report_df.collect(), [(JANUARY, 2, 0, 2), (FEBRUARY, 3, 0, 5)]
    )
    with pytest.raises(IntegrityError, match="version matching"):
        refresh(spark, source, kept.root, MARCH, Matching.NATURAL)
    assert list_parquet_files(kept.root) == files_before


def test_single_table_load_restores_missing_facts_found_by_reconciliation(
    spark, source, kept
):
    def get_reconciliation_statuses():
        report_df = reconcile_absence_facts(spark, source, warehouse_dir=kept.root)
        return dict(report_df.select("empleado_id", "verdict").collect())

    kept.replace(FACT_ABSENCES, kept.read(FACT_ABSENCES).where("emp_sk <> 2"))
    assert get_reconciliation_statuses() == {"A": "inflated", "B": "missing"}
    files_before = set(list_parquet_files(kept.root))
    main(["load", source, kept.root, FACT_ABSENCES.name, "--time", "2024-03-01"])
    assert get_reconciliation_statuses() == {"A": "inflated", "B": "equal"}
    assert all(
        FACT_ABSENCES.name in file.parts
        for file in set(list_parquet_files(kept.root)) - files_before
    )


def test_load_table_rejects_unknown_table_or_warehouse(spark, source, kept, tmp_path):
    with pytest.raises(ValueError, match="choose from"):
        load_table(spark, source, kept.root, "dim_nada", MARCH)
    with pytest.raises(FileNotFoundError):
        load_table(spark, source, str(tmp_path / "mistyped"), DIM_EMPLOYEE.name, MARCH)


def test_external_parquet_reader_sees_only_latest_published_tables(
    spark, source, kept, tmp_path
):
    output_dir = tmp_path / "published"
    publish_tables(spark, kept.root, str(output_dir))
    load_table(spark, source, kept.root, DIM_EMPLOYEE.name, MARCH)
    files_before = list_parquet_files(kept.root)
    main(["publish", kept.root, str(output_dir)])
    assert list_parquet_files(kept.root) == files_before
    for table in WAREHOUSE_TABLES:
        published_rows = [
            tuple(row.values())
            for row in pq.read_table(output_dir / table.name).to_pylist()
        ]
        assert_same_rows(published_rows, kept.read(table).collect())


def test_publish_archives_previous_output_and_rejects_unmanaged_directory(
    spark, tmp_path
):
    for row_count in (3, 1):
        publish(spark.range(row_count), str(tmp_path / "numbers"))
    (archived_dir,) = tmp_path.glob("_superseded/*/old")
    assert [
        len(pq.read_table(directory))
        for directory in (archived_dir, tmp_path / "numbers")
    ] == [3, 1]
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("name", ["reports[2024]", "reports{old}"])
def test_publish_rejects_unmanaged_directory_with_glob_characters(
    spark, tmp_path, name
):
    (directory := tmp_path / name).mkdir()
    (directory / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(directory))
    assert (directory / "notes.txt").exists()


def test_later_reports_overwrite_earlier_reports(spark, source, tmp_path):
    totals = report_on_warehouse(
        spark, source, str(tmp_path), [JANUARY, FEBRUARY]
    ).collect()
    actual = {(row.load_ts.month, row.report_name): row[2:] for row in totals}
    assert actual.pop((1, "inspect_warehouse")) < actual.pop((2, "inspect_warehouse"))
    assert actual == {
        (1, "reconcile_absence_facts"): (2, 1),
        (2, "reconcile_absence_facts"): (2, 2),
        (1, "absence_by_department_quarter"): (1, 1),
        (2, "absence_by_department_quarter"): (1, 2),
        (1, "department_indicators"): (1, 2),
        (2, "department_indicators"): (1, 2),
        (1, "absence_mart"): (2, 4),
        (2, "absence_mart"): (3, 6),
    }
    assert len(pq.read_table(tmp_path / "absence_mart/anio=2023/mes=5")) == 3


def test_repair_preserves_first_loaded_facts_and_persists_after_refresh(
    spark, source, kept
):
    def run_repair():
        report_df = repairs.drop_reloaded_facts(spark, kept.root).where(
            "rows_removed > 0"
        )
        return list(map(tuple, report_df.collect()))

    first_loaded_facts = kept.read(FACT_ABSENCES).where("emp_sk <= 2").collect()
    assert run_repair() == [("hechos_ausencias", "A", 2, 2, 0)]
    assert run_repair() == []
    refresh(spark, source, kept.root, MARCH)
    assert_same_rows(kept.read(FACT_ABSENCES).collect(), first_loaded_facts)


def test_interrupted_erasure_resumes_and_purges_employee_from_warehouse(
    spark, kept, tmp_path, monkeypatch
):
    employee_ids_path = str(tmp_path / "leavers.parquet")
    quarantine_dir = str(tmp_path / "held")
    pq.write_table(
        pa.table({"empleado_id": ["A", "A", None, "unknown"]}), employee_ids_path
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            repairs, "open_warehouse", lambda *_: FailingStore(kept, DIM_EMPLOYEE)
        )
        repairs.erase_employees(
            spark, kept.root, spark.read.parquet(employee_ids_path), quarantine_dir
        )
    main(["erase", kept.root, employee_ids_path, quarantine_dir])

    assert kept.read(DIM_EMPLOYEE).select("emp_sk", "jefe_id").collect() == [(2, None)]
    assert kept.read(FACT_REVIEWS).select("emp_sk", "evaluador_emp_sk").collect() == [
        (2, None)
    ]
    remaining_files = list_parquet_files(kept.root)
    for row in (
        row
        for file in remaining_files
        for row in pq.ParquetFile(file).read().to_pylist()
    ):
        assert row.get("emp_sk", 2) == 2 and not (
            row.get("jefe_id") or row.get("evaluador_emp_sk")
        )
    assert list_parquet_files(quarantine_dir)
    repairs.erase_employees(
        spark, kept.root, spark.read.parquet(employee_ids_path), quarantine_dir
    )
    assert list_parquet_files(kept.root) == remaining_files


def test_staff_cost_is_prorated_and_overwrites_only_requested_months(
    spark, source, make_source, tmp_path
):
    january = JANUARY.date()
    february = FEBRUARY.date()
    output_dir = str(tmp_path / "cost")
    expected_january = [
        (january, "A", "D1", 10, Decimal("5.46"), False),
        (january, "A", "D2", 21, Decimal("21.00"), True),
        (january, "B", "D1", 31, Decimal("16.94"), True),
    ]
    expected_february = [
        (february, "A", "D2", 29, Decimal("29.00"), True),
        (february, "B", "D1", 29, Decimal("30.38"), True),
    ]
    stored_df = fact_staff_cost(
        spark, source, output_dir, Period(january, date(2024, 2, 29))
    )
    assert_same_rows(stored_df.collect(), expected_january + expected_february)
    stored_df = fact_staff_cost(
        spark, make_source(), output_dir, Period(february, february)
    )
    assert_same_rows(stored_df.collect(), expected_january)
