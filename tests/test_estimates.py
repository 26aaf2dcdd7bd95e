"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from plantilla.quality.audits import audit_sample
from plantilla.reports.estimates import (
    ID_ROLES,
    PERCENTILES,
    approx_absent_employees,
    approx_overused_ids,
    approx_salary_percentiles,
)
from tests.builders import absence
from tests.comparison import query


def test_approx_absent_employees_is_within_tolerance_for_all_grouping_sets(
    spark, source_dir
):
    exact_rows = query(
        source_dir,
        """
        SELECT departamento_id, year(fecha_inicio) AS y, month(fecha_inicio) AS m,
            count(*), count(DISTINCT empleado_id)
        FROM ausencias JOIN empleados USING (empleado_id)
        GROUP BY GROUPING SETS ((departamento_id, y, m), (departamento_id, y), (y, m), ())
        """,
    )
    rows = approx_absent_employees(spark, source_dir).collect()
    estimates = {row[:3]: row for row in rows}
    assert len(rows) == len(exact_rows)
    for *group_key, absence_count, employee_count in exact_rows:
        assert estimates[*group_key].absences == absence_count
        assert abs(estimates[*group_key].employees - employee_count) <= max(
            2, employee_count * 0.05
        )


def test_approx_percentiles_are_actual_salaries_within_rank_tolerance(
    spark, source_dir
):
    salaries = defaultdict(list)
    sorted_rows = query(
        source_dir, "SELECT puesto_id, salario_actual FROM empleados ORDER BY 2"
    )
    for position_id, salary in sorted_rows:
        salaries[position_id].append(salary)
        salaries[None].append(salary)
    rows = approx_salary_percentiles(spark, source_dir).collect()
    assert len(rows) == len(salaries)
    for position_id, group_size, *estimates in rows:
        assert group_size == len(salaries[position_id])
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(PERCENTILES, estimates, strict=True):
            min_rank = max(math.floor((percentile - 0.5) * group_size / 100), 1)
            assert (
                estimate
                in salaries[position_id][
                    min_rank - 1 : math.ceil((percentile + 0.5) * group_size / 100)
                ]
            )


def assert_overused_ids_found(spark, source_dir):
    rows = approx_overused_ids(spark, source_dir).collect()
    for role, (table, column) in ID_ROLES.items():
        ids = query(
            source_dir, f"SELECT {column} FROM {table.name} WHERE {column} IS NOT NULL"
        )
        counts, total = Counter(key for (key,) in ids), len(ids)
        heavy_hitters = {row.empleado_id: row for row in rows if row.id_role == role}
        assert heavy_hitters.keys() >= {
            key for key, count in counts.items() if count >= total * 0.005
        }
        for key, row in heavy_hitters.items():
            assert row.total == total
            assert counts[key] >= total * 0.004
            assert abs(row.estimate - counts[key]) <= total * 0.001


def test_detects_overused_ids(spark, source_dir):
    assert_overused_ids_found(spark, source_dir)


def test_detects_id_at_frequency_threshold_among_many_rare_ids(spark, make_source):
    ids = ["just enough"] * 500 + ["too few"] * 399 + [*map(str, range(99_101))]
    source_dir = make_source(ausencias=[absence(*entry) for entry in enumerate(ids)])
    assert_overused_ids_found(spark, source_dir)


def test_audit_sample_is_proportionally_stratified(spark, source_dir):
    absences = query(
        source_dir,
        """
        SELECT ausencia_id, codigo_oficina, justificada, year(fecha_inicio) = 2024
        FROM ausencias LEFT JOIN empleados USING (empleado_id)
        """,
    )
    stratum_sizes = Counter(row[1:3] for row in absences)
    sample = audit_sample(spark, source_dir).collect()
    assert len({row[:3] for row in sample} & {row[:3] for row in absences}) == len(
        sample
    )
    assert Counter(row[1:3] for row in sample) == {
        k: math.ceil(n / 50) for k, n in stratum_sizes.items()
    }
    assert all(row.stratum_rows == stratum_sizes[row[1:3]] for row in sample)
    assert math.isclose(sum(row.weight for row in sample), len(absences))

    recent_ids = {row[0] for row in absences if row[3]}
    estimate = sum(row.weight for row in sample if row.ausencia_id in recent_ids)
    standard_error = math.sqrt(sum(row.weight**2 for row in sample)) / 2
    assert abs(estimate - len(recent_ids)) <= 6 * standard_error
