"""Tests that synthetic data is valid, uniformly distributed and reproducible."""

from datetime import date, datetime

import pytest

from plantilla.generate.database import seed_source_database
from plantilla.generate.records import (
    ABSENCE_TYPES,
    gen_absences,
    gen_enrolments,
    gen_reviews,
)
from plantilla.generate.staff import (
    assign_managers,
    build_identity_columns,
    gen_employees,
)
from plantilla.plans.refresh import refresh
from plantilla.quality.constraints import constraint_summary
from tests.builders import course, department, employee, office, position
from tests.comparison import query
from tests.distributions import assert_uniform_choices, assert_share, assert_uniform


def keys(source_dir, table_name):
    return [row[0] for row in query(source_dir, f"FROM {table_name} ORDER BY 1")]


def day_offsets(start_date, dates):
    return [(day - start_date).days for day in dates]


def test_employees_have_derived_identities_and_match_reference_tables(
    spark, sample_dir
):
    employees = sorted(gen_employees(spark, sample_dir).collect())
    assert len(employees) == len(keys(sample_dir, "empleados"))
    for number, row in enumerate(employees, 1):
        assert row.empleado_id == f"EMP{number:09}"
        assert row.email == f"{row.nombre}.{row.apellidos}{number}@example.com".lower()
        assert row.telefono == f"+34{600_000_000 + number}"
        assert row.genero == ("Femenino", "Masculino")[number % 2]
        assert row.estado_civil == ("Divorciado", "Soltero", "Casado")[number % 3]
        assert row[1:3] == employees[(number - 1) % 20][1:3]
        assert row.jefe_id is None
    assert (
        len({row.nombre for row in employees})
        == len({row.apellidos for row in employees})
        == 20
    )

    assert_uniform_choices(
        [row.departamento_id for row in employees], keys(sample_dir, "departamentos")
    )
    assert_uniform_choices(
        [row.codigo_oficina for row in employees], keys(sample_dir, "oficinas")
    )
    assert_uniform_choices(
        [row.puesto_id for row in employees], keys(sample_dir, "puestos")
    )
    assert_uniform(
        day_offsets(date(1970, 1, 1), (row.fecha_nacimiento for row in employees)),
        0,
        14_999,
    )
    assert_uniform(
        day_offsets(date(2016, 1, 1), (row.fecha_contratacion for row in employees)),
        0,
        2_999,
    )
    salary_bands = {
        position_id: band
        for position_id, _, _, *band in query(sample_dir, "FROM puestos")
    }
    salaries_with_bands = [
        (row.salario_actual, *salary_bands[row.puesto_id]) for row in employees
    ]
    assert all(low <= salary <= high for salary, low, high in salaries_with_bands)
    assert_uniform(
        [
            (salary - low) / (high - low)
            for salary, low, high in salaries_with_bands
            if high > low
        ],
        0,
        1,
    )


def test_custom_id_format_pads_without_truncating(spark):
    numbers_df = spark.range(7, 20_000, 12_338)
    ids_df = numbers_df.select(
        build_identity_columns(numbers_df.id, "EMP%4s")["empleado_id"]
    )
    assert ids_df.collect() == [("EMP   7",), ("EMP12345",)]


def test_assigns_first_eight_employees_as_managers(spark, source_dir):
    original_managers = dict(
        query(source_dir, "SELECT empleado_id, jefe_id FROM empleados")
    )
    manager_ids = sorted(original_managers)[:8]
    rows = assign_managers(spark, source_dir).collect()
    assert sorted(row.empleado_id for row in rows) == sorted(original_managers)
    preserved_assignments = {
        row.empleado_id: row.jefe_id for row in rows if row.is_manager
    }
    assert preserved_assignments == {
        manager_id: original_managers[manager_id] for manager_id in manager_ids
    }
    assert_uniform_choices(
        [row.jefe_id for row in rows if not row.is_manager], manager_ids
    )


def test_absences_have_sequential_ids_and_uniform_distribution(spark, sample_dir):
    employee_ids = keys(sample_dir, "empleados")
    rows = gen_absences(spark, sample_dir).collect()
    assert sorted(row.ausencia_id for row in rows) == list(
        range(1, len(employee_ids) * 7 // 3 + 1)
    )
    assert all(
        row.dias_totales == (row.fecha_fin - row.fecha_inicio).days + 1 for row in rows
    )
    assert_uniform(
        [employee_ids.index(row.empleado_id) for row in rows], 0, len(employee_ids) - 1
    )
    assert_uniform(
        day_offsets(date(2023, 1, 1), (row.fecha_inicio for row in rows)), 0, 729
    )
    combinations = [
        (absence_type, days) for absence_type in ABSENCE_TYPES for days in range(2, 9)
    ]
    assert_uniform_choices(
        [(row.tipo_ausencia, row.dias_totales) for row in rows], combinations
    )
    assert_share([row.justificada for row in rows], 0.75)


def test_each_employee_has_one_review_and_no_self_review(spark, source_dir):
    employee_ids = keys(source_dir, "empleados")
    rows = gen_reviews(spark, source_dir).collect()
    assert sorted(row.empleado_id for row in rows) == employee_ids
    assert sorted(row.evaluacion_id for row in rows) == list(
        range(1, len(employee_ids) + 1)
    )
    assert all(row.evaluador_id != row.empleado_id for row in rows)
    assert_uniform(
        [employee_ids.index(row.evaluador_id) for row in rows], 0, len(employee_ids) - 1
    )
    assert_uniform([row.calificacion for row in rows], 1, 5)


@pytest.mark.parametrize(
    ("staff", "pairs"), [("A", []), ("AB", [("A", "B"), ("B", "A")])]
)
def test_reviews_require_at_least_two_employees(spark, make_source, staff, pairs):
    rows = gen_reviews(spark, make_source(empleados=[*map(employee, staff)])).collect()
    assert sorted((row.empleado_id, row.evaluador_id) for row in rows) == pairs


def test_enrolments_have_unique_keys_and_independent_attributes(spark, sample_dir):
    candidate_count = len(keys(sample_dir, "empleados")) * 5 // 3
    rows = gen_enrolments(spark, sample_dir).collect()
    assert (
        candidate_count - 15
        <= len({row[:2] for row in rows})
        == len(rows)
        <= candidate_count
    )
    scores = [row.calificacion for row in rows if row.calificacion is not None]
    completion_dates = [row.fecha_completado for row in rows if row.fecha_completado]
    assert_uniform_choices(scores, range(60, 101))
    assert_uniform(day_offsets(date(2022, 1, 1), completion_dates), 0, 1_199)
    assert_share([row.estado == "Completada" for row in rows], 0.8)
    assert_share(
        [None not in tuple(row) and row.estado == "Completada" for row in rows], 0.8**3
    )


@pytest.mark.parametrize(
    "job", [gen_employees, gen_absences, gen_reviews, gen_enrolments]
)
def test_same_seed_gives_same_rows_regardless_of_partitioning(
    spark, odd_dir, configure, job
):
    baseline_rows = set(job(spark, odd_dir).collect())
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert (
        baseline_rows
        == set(job(spark, odd_dir).collect())
        != set(job(spark, odd_dir, seed=7).collect())
    )


def test_sampling_empty_reference_table_raises_value_error(spark, make_source):
    with pytest.raises(ValueError, match="departamento_id"):
        gen_employees(spark, make_source(empleados=[employee("A")]))


def test_seeded_database_satisfies_constraints_and_loads_into_warehouse(
    spark, make_source, tmp_path
):
    reference_dir = make_source(
        oficinas=[office()],
        departamentos=[department()],
        puestos=[position()],
        capacitaciones=[course(1), course(2)],
    )
    database_dir = str(tmp_path / "seeded")
    seed_results = seed_source_database(
        spark, reference_dir, database_dir, size=60
    ).collect()
    report = {row.table_name: row[1:] for row in seed_results}
    attempted_count, stored_count, *violation_counts = report.pop(
        "empleados_capacitaciones"
    )
    assert attempted_count == 100 > stored_count > 50
    assert violation_counts == [0, 0]
    row_counts = {"oficinas": 1, "departamentos": 1, "puestos": 1, "capacitaciones": 2}
    row_counts |= {"empleados": 60, "ausencias": 140, "evaluaciones": 60}
    assert report == {name: (count, count, 0, 0) for name, count in row_counts.items()}
    assert (
        constraint_summary(spark, database_dir).where("violations > 0").collect() == []
    )
    with pytest.raises(FileExistsError):
        seed_source_database(spark, reference_dir, database_dir, size=60)

    refresh_report = refresh(
        spark, database_dir, str(tmp_path / "warehouse"), datetime(2025, 1, 1)
    ).collect()
    totals = {row.table_name: row.rows_total for row in refresh_report}
    expected = {"dim_tiempo": 3287, "dim_empleado": 60, "hechos_ausencias": 140}
    assert totals.items() >= expected.items()
