"""Tests for the calendar, dimension and fact loads, using small datasets."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from plantilla.model.source import ABSENCES, EMPLOYEES
from plantilla.model.warehouse import (
    DIM_CALENDAR,
    DIM_EMPLOYEE,
    FACT_ABSENCES,
    FACT_REVIEWS,
    FACT_TRAINING,
    VALID_FROM,
    VALID_TO,
    WAREHOUSE_TABLES,
)
from plantilla.operators.constraints import IntegrityError
from plantilla.operators.versions import several_current
from plantilla.plans.calendar import extend_calendar
from plantilla.plans.dimensions import close_missing_versions, load_dimension
from plantilla.plans.facts import (
    Matching,
    filter_dated_records,
    load_facts,
    get_new_facts,
)
from plantilla.plans.marts import (
    ABSENCE_SUMMARY,
    merge_into_summary,
    publish_absence_mart,
)
from plantilla.plans.refresh import Sources, refresh, refresh_store
from plantilla.quality.warehouse import (
    check_warehouse_integrity,
    count_integrity_violations,
    count_records_per_employee,
)
from tests.builders import absence, change, employee, enrolment, review, to_dataframe
from tests.failures import FailingStore
from tests.plan_checks import assert_distributed, get_physical_plan

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
SALARY_RAISE = {"salario_actual": Decimal(250)}


def load_employee_dimension(store, load_time, *employees):
    load_dimension(
        store, DIM_EMPLOYEE, to_dataframe(store.spark, EMPLOYEES, employees), load_time
    )


def load_fact_records(store, fact, *records, matching=Matching.VERSION):
    source_df = to_dataframe(store.spark, fact.source, records)
    load_facts(store, fact, source_df, store.read(DIM_EMPLOYEE), matching)


def stored(store, table, *columns):
    """Return the given columns of a table as tuples, sorted by the table key."""
    return [
        tuple(row)
        for row in store.read(table).orderBy(*table.key).select(*columns).collect()
    ]


class TestCalendar:
    def test_uses_padded_english_month_and_day_names(self, store):
        day = date(2024, 5, 5)
        extend_calendar(store, day, day)
        assert stored(store, DIM_CALENDAR, "*") == [
            (day, 5, 5, 2024, "May      ", 2, 7, "Sunday   ", True)
        ]

    def test_overlapping_range_adds_only_missing_dates(self, store):
        extend_calendar(store, date(2024, 2, 28), date(2024, 3, 1))
        extend_calendar(store, date(2024, 2, 29), date(2024, 3, 2))
        assert stored(store, DIM_CALENDAR, "dia") == [(28,), (29,), (1,), (2,)]

    @pytest.mark.parametrize("day", [date.min, date(1582, 10, 10), date.max])
    def test_supports_full_proleptic_gregorian_range(self, store, day):
        extend_calendar(store, day, day)
        assert stored(store, DIM_CALENDAR, "fecha") == [(day,)]

    def test_skips_null_bounds_and_rejects_reversed_range(self, store):
        extend_calendar(store, None, date(2024, 1, 1))
        extend_calendar(store, date(2024, 1, 1), None)
        with pytest.raises(ValueError, match="before it starts"):
            extend_calendar(store, date(2024, 1, 2), date(2024, 1, 1))
        assert not store.loads(DIM_CALENDAR)


class TestDimension:
    def test_setting_and_clearing_manager_creates_contiguous_versions(self, store):
        for load_time, manager in ((JANUARY, None), (FEBRUARY, "B"), (MARCH, None)):
            load_employee_dimension(store, load_time, employee("A", jefe_id=manager))
        versions = stored(
            store, DIM_EMPLOYEE, "emp_sk", "jefe_id", VALID_FROM, VALID_TO, "vigente"
        )
        assert versions == [
            (1, None, JANUARY, FEBRUARY, False),
            (2, "B", FEBRUARY, MARCH, False),
            (3, None, MARCH, None, True),
        ]

    def test_untracked_change_is_deferred_until_next_tracked_change(self, store):
        load_employee_dimension(store, JANUARY, employee("A"))
        load_employee_dimension(store, FEBRUARY, employee("A", genero="Otro"))
        assert len(store.loads(DIM_EMPLOYEE)) == 1
        load_employee_dimension(
            store, MARCH, employee("A", genero="Otro", **SALARY_RAISE)
        )
        assert stored(store, DIM_EMPLOYEE, "genero") == [(None,), ("Otro",)]

    def test_missing_key_stays_current_until_closed_then_reloads_as_new_version(
        self, spark, store
    ):
        empty_df = to_dataframe(spark, EMPLOYEES, [])
        load_employee_dimension(store, JANUARY, employee("A"))
        load_employee_dimension(store, FEBRUARY)
        assert stored(store, DIM_EMPLOYEE, "vigente") == [(True,)]
        assert (
            close_missing_versions(store, DIM_EMPLOYEE, empty_df, FEBRUARY).count() == 1
        )
        assert close_missing_versions(store, DIM_EMPLOYEE, empty_df, MARCH).count() == 0
        load_employee_dimension(store, MARCH, employee("A"))
        assert stored(store, DIM_EMPLOYEE, "emp_sk", VALID_TO) == [
            (1, FEBRUARY),
            (2, None),
        ]

    @pytest.mark.parametrize("ids", [("A", "A"), ("A", None)])
    def test_rejects_null_or_duplicate_source_keys_before_writing(self, store, ids):
        with pytest.raises(IntegrityError, match="null or repeated"):
            load_employee_dimension(store, JANUARY, *map(employee, ids))
        assert not Path(store.root).exists()

    def test_rejects_backdated_load(self, store):
        load_employee_dimension(store, FEBRUARY, employee("A"))
        with pytest.raises(IntegrityError, match="later than"):
            load_employee_dimension(store, JANUARY, employee("A", **SALARY_RAISE))

    def test_detects_multiple_current_versions_and_ignores_closed_versions(self, spark):
        rows = [(key, JANUARY, key == "A") for key in "AABB"]
        versions_df = spark.createDataFrame(
            rows, f"key string, {VALID_FROM} date, vigente boolean"
        )
        assert [row.key for row in several_current(versions_df, "key").collect()] == [
            "A"
        ]


class TestFacts:
    def test_deduplicates_across_loads_but_not_within_a_load(self, store):
        load_employee_dimension(store, JANUARY, employee("A"))
        load_fact_records(store, FACT_ABSENCES, absence(1, "A"), absence(2, "A"))
        load_fact_records(
            store, FACT_ABSENCES, absence(1, "A"), absence(2, "A"), absence(3, "A")
        )
        assert store.read(FACT_ABSENCES).count() == 2
        assert len(list(Path(store.root, FACT_ABSENCES.name).iterdir())) == 1

    @pytest.mark.parametrize(
        ("fact", "record"),
        [
            (FACT_ABSENCES, absence(1, "A")),
            (FACT_REVIEWS, review(1, "A", "A")),
            (FACT_TRAINING, enrolment("A", 1)),
        ],
    )
    def test_reload_uses_single_partition_pruned_scan(
        self, store, configure, fact, record
    ):
        april, may = (
            record | {fact.dated_by: date(2023, month, 1)} for month in (4, 5)
        )
        load_employee_dimension(store, JANUARY, employee("A"))
        load_fact_records(store, fact, april, may)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        source_df = to_dataframe(store.spark, fact.source, [may])
        existing_df = store.read_months_of(fact, filter_dated_records(fact, source_df))
        for matching in Matching:
            new_df = get_new_facts(
                fact, source_df, store.read(DIM_EMPLOYEE), existing_df, matching
            )
            assert_distributed(new_df)
            (scan,) = re.findall(r"FileScan.*periodo.*", get_physical_plan(new_df))
            assert re.search(r"PartitionFilters: [^]]*202305", scan)

    def test_compacts_only_partitions_exceeding_max_loads(self, store, monkeypatch):
        monkeypatch.setattr("plantilla.sources.store.MAX_LOADS", 1)
        load_employee_dimension(store, JANUARY, employee("A"))
        for day in (date(2023, 5, 1), date(2023, 5, 2), date(2023, 4, 3)):
            load_fact_records(store, FACT_ABSENCES, absence(1, "A", fecha_inicio=day))
        assert [day.day for (day,) in stored(store, FACT_ABSENCES, "fecha")] == [
            1,
            2,
            3,
        ]
        assert len(store.live_folders(FACT_ABSENCES)) == 2

    def test_persists_match_strategy_and_rejects_conflicting_strategy(self, store):
        load_employee_dimension(store, JANUARY, employee("A"))
        load_fact_records(
            store, FACT_ABSENCES, absence(1, "A"), matching=Matching.NATURAL
        )
        load_employee_dimension(store, FEBRUARY, employee("A", **SALARY_RAISE))
        load_fact_records(store, FACT_ABSENCES, absence(1, "A"), matching=None)
        with pytest.raises(IntegrityError, match="natural matching"):
            load_fact_records(
                store, FACT_ABSENCES, absence(1, "A"), matching=Matching.VERSION
            )
        assert store.read(FACT_ABSENCES).count() == 1

    @pytest.mark.parametrize(
        ("matching", "departments"),
        [(Matching.VERSION, ["D1", "D2"]), (Matching.NATURAL, ["D1"])],
    )
    def test_only_natural_matching_deduplicates_across_versions(
        self, store, matching, departments
    ):
        for load_time, department in ((JANUARY, "D1"), (FEBRUARY, "D2")):
            load_employee_dimension(
                store, load_time, employee("A", departamento_id=department)
            )
            load_fact_records(store, FACT_ABSENCES, absence(1, "A"), matching=matching)
        assert stored(store, FACT_ABSENCES, "departamento_id") == [
            (name,) for name in departments
        ]

    def test_source_update_is_appended_or_ignored_never_applied_in_place(self, store):
        load_employee_dimension(store, JANUARY, employee("A"))
        for overrides in ({}, {"justificada": True}, {"fecha_fin": date(2023, 5, 12)}):
            load_fact_records(store, FACT_ABSENCES, absence(1, "A", **overrides))
        assert stored(store, FACT_ABSENCES, "dias_totales", "justificada") == [
            (2, None),
            (5, None),
        ]

    def test_review_requires_matching_employee_but_not_reviewer(self, store):
        reviews = [review(1, "A", by="B"), review(2, "C", by="A")]
        load_employee_dimension(store, JANUARY, employee("A"))
        load_fact_records(store, FACT_REVIEWS, *reviews)
        load_employee_dimension(store, FEBRUARY, employee("A"), employee("B"))
        load_fact_records(store, FACT_REVIEWS, *reviews)
        assert stored(store, FACT_REVIEWS, "emp_sk", "evaluador_emp_sk") == [(1, None)]

    def test_filters_training_by_completion_date_not_status(self, store):
        load_employee_dimension(store, JANUARY, employee("A"))
        dated = enrolment("A", 1, fecha_completado=date(2023, 4, 1))
        load_fact_records(
            store, FACT_TRAINING, dated, enrolment("A", 2, estado="Completada")
        )
        assert stored(store, FACT_TRAINING, "capacitacion_id", "estado") == [
            (1, "En Curso")
        ]

    @pytest.mark.usefixtures("many_partitions")
    def test_surrogate_keys_increase_across_loads(self, store):
        load_employee_dimension(store, JANUARY, employee("A"))
        for absence_type in ("early", "late"):
            batch = [absence(i, "A", tipo_ausencia=absence_type) for i in range(20)]
            load_fact_records(store, FACT_ABSENCES, *batch)
        assert (
            stored(store, FACT_ABSENCES, "tipo_ausencia")
            == [("early",)] * 20 + [("late",)] * 20
        )


class TestRefresh:
    def test_resumes_after_failure_and_is_idempotent(self, store, make_source):
        source = make_source(
            empleados=[employee("A"), employee("B")],
            empleados_cambios=[change(1, JANUARY, "U", employee("A", **SALARY_RAISE))],
            ausencias=[absence(i, "A") for i in range(3)],
        )
        refresh(store.spark, source, store.root, JANUARY)
        assert all(map(store.loads, WAREHOUSE_TABLES))
        sources = Sources.read(store.spark, source)
        for table in (DIM_EMPLOYEE, FACT_ABSENCES):
            rows_before = stored(store, table, "*")
            with pytest.raises(ConnectionError):
                refresh_store(FailingStore(store, table), sources, FEBRUARY)
            assert stored(store, table, "*") == rows_before

        def refresh_and_get_rows_added():
            report = refresh(store.spark, source, store.root, FEBRUARY).collect()
            return {row.table_name: row.rows_added for row in report if any(row[2:4])}

        assert refresh_and_get_rows_added() == {"hechos_ausencias": 3}
        assert refresh_and_get_rows_added() == {}
        keys = stored(store, DIM_EMPLOYEE, "emp_sk", "empleado_id")
        assert keys == [(1, "A"), (2, "B"), (3, "A")]
        counts = sorted(map(tuple, count_records_per_employee(store).collect()))
        assert counts == [("A", 2, 1, 6, 0, 0), ("B", 1, 1, 0, 0, 0)]

    @pytest.mark.parametrize(
        ("name", "rows"),
        [
            ("empleados", [employee("A")] * 2),
            ("empleados_cambios", [change(1, MARCH, "I", employee(None))]),
            ("ausencias", [absence(1, "A")] * 2),
        ],
    )
    def test_invalid_key_aborts_refresh_before_writing(
        self, store, make_source, name, rows
    ):
        with pytest.raises(IntegrityError, match=f"{name} has"):
            refresh(store.spark, make_source(**{name: rows}), store.root, JANUARY)
        assert not Path(store.root).exists()


class TestIntegrity:
    @staticmethod
    def found(violations_df):
        return sorted(map(tuple, violations_df.where("occurrences > 0").collect()))

    def test_loaded_warehouse_reports_only_missing_calendar_dates(
        self, spark, make_source
    ):
        source = make_source(
            empleados=[employee("A")],
            empleados_cambios=[change(1, JANUARY, "U", employee("A", **SALARY_RAISE))],
            ausencias=[absence(1, "A"), absence(2, "A", fecha_inicio=date(1999, 1, 1))],
            evaluaciones=[review(1, "A", by="nobody")],
        )
        violations_df = check_warehouse_integrity(spark, source, [JANUARY, FEBRUARY])
        assert self.found(violations_df) == [("hechos_ausencias", "unknown_day", 1)]

    def test_raises_when_warehouse_is_missing(self, store):
        with pytest.raises(FileNotFoundError):
            count_integrity_violations(store)

    def test_counts_injected_violations(self, store):
        load_employee_dimension(store, JANUARY, employee("A"), employee("B"))
        load_fact_records(store, FACT_REVIEWS, review(1, "A", by="B"))
        employee_a_df = store.read(DIM_EMPLOYEE).where("empleado_id = 'A'")
        store.replace(DIM_EMPLOYEE, employee_a_df.union(employee_a_df))
        assert self.found(count_integrity_violations(store)) == [
            ("dim_empleado", "overlapping_version", 1),
            ("dim_empleado", "repeated_key", 1),
            ("dim_empleado", "several_current", 1),
            ("hechos_evaluaciones", "unknown_day", 1),
            ("hechos_evaluaciones", "unknown_version", 1),
        ]


class TestPublishing:
    def test_republishing_month_overwrites_only_its_partition(self, store, tmp_path):
        def make_may_and_june_absences(absence_type):
            dates = (date(2023, 5, 1), date(2023, 6, 1))
            return [
                absence(1, "A", fecha_inicio=day, tipo_ausencia=absence_type)
                for day in dates
            ]

        load_employee_dimension(store, JANUARY, employee("A"))
        load_fact_records(store, FACT_ABSENCES, *make_may_and_june_absences("early"))
        mart = tmp_path / "mart"
        publish_absence_mart(store, str(mart))
        may_files = sorted(mart.glob("anio=2023/mes=5/*"))
        load_fact_records(store, FACT_ABSENCES, *make_may_and_june_absences("late"))
        publish_absence_mart(store, str(mart), [date(2023, 6, 15)])
        assert sorted(
            row.mes for row in store.spark.read.parquet(str(mart)).collect()
        ) == [5, 6, 6]
        partitions = sorted(
            partition_dir.parts[-2:] for partition_dir in mart.glob("*/*")
        )
        assert partitions == [("anio=2023", "mes=5"), ("anio=2023", "mes=6")]
        assert sorted(mart.glob("anio=2023/mes=5/*")) == may_files

    def test_summary_aggregates_records_with_mistyped_year(self, spark, store):
        record = absence(
            1, "A", fecha_inicio=date(224, 5, 8), fecha_fin=date(224, 5, 8)
        )
        for batch_id in (1, 2):
            merge_into_summary(store, to_dataframe(spark, ABSENCES, [record]), batch_id)
        assert stored(store, ABSENCE_SUMMARY, "month_start", "absences") == [
            (date(224, 5, 1), 2)
        ]

    def test_replayed_batch_is_not_double_counted(self, spark, store):
        batch_df = to_dataframe(spark, ABSENCES, [absence(1, "A")])
        for batch_id in (1, 2, 1, 2):
            merge_into_summary(store, batch_df, batch_id)
        assert stored(store, ABSENCE_SUMMARY, "*") == [
            ("A", date(2023, 5, 1), 2, 4, 1, 2)
        ]
