"""Test reports and data quality checks on small datasets with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from plantilla.model.source import ABSENCES, ENROLMENTS
from plantilla.quality.constraints import check_foreign_keys
from plantilla.reports.absences import absenteeism_rate_monthly
from plantilla.reports.pay import pay_gap
from plantilla.reports.workforce import turnover_monthly
from tests.builders import (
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
)
from tests.comparison import assert_same_rows


def test_absenteeism_counts_distinct_working_days_during_employment(spark, make_source):
    def make_may_absence(absence_id, start_day, end_day, absence_type="Enfermedad"):
        period = {
            "fecha_inicio": date(2024, 5, start_day),
            "fecha_fin": date(2024, 5, end_day),
        }
        return absence(absence_id, "A", tipo_ausencia=absence_type, **period)

    # Employed from Monday the 6th until Monday the 20th (exclusive): ten working days.
    source = make_source(
        empleados=[employee("A", fecha_contratacion=date(2024, 5, 6))],
        empleados_cambios=[change(1, datetime(2024, 5, 20, 17), "D", employee("A"))],
        ausencias=[
            make_may_absence(1, 2, 6),
            make_may_absence(2, 10, 13),
            make_may_absence(3, 13, 13),
            make_may_absence(4, 14, 15, " VACACIONES "),
            make_may_absence(5, 9, 7),
            make_may_absence(6, 17, 31),
        ],
    )
    rates = absenteeism_rate_monthly(spark, source).collect()
    assert_same_rows(rates, [("D1", date(2024, 5, 1), 10, 4, 0.4)])


def test_turnover_compares_only_month_start_snapshots(spark, make_source):
    def in_december(day):
        return datetime(2024, 12, day)

    source = make_source(
        empleados=list(map(employee, "ABC")),
        empleados_cambios=[
            change(1, in_december(1), "D", employee("A")),
            change(2, in_december(5), "U", employee("B", departamento_id="D2")),
            change(3, in_december(6), "D", employee("C")),
            change(4, in_december(9), "I", employee("C")),
            change(5, in_december(31), "I", employee("N", departamento_id="D2")),
            change(6, datetime(2025, 1, 1), "D", employee("C")),
        ],
    )
    unchanged_rows = [
        (date(2024, month, 1), "D1", 3, 0, 0, 0, 0, 3, 0.0) for month in range(1, 12)
    ]
    december_rows = [("D1", 3, 0, 1, 0, 1, 1, 0.5), ("D2", 0, 1, 0, 1, 0, 2, 0.0)]
    expected = unchanged_rows + [(date(2024, 12, 1), *row) for row in december_rows]
    assert_same_rows(turnover_monthly(spark, source).collect(), expected)


def test_pay_gap_uses_exact_medians_and_requires_both_comparison_groups(
    spark, make_source
):
    records = [(" FEMENINO", 0, 1), ("Femenino", 300, 1), ("Otro", 9, 1), (None, 9, 1)]
    records += [("Masculino", pay, 1) for pay in (100, 200, 900)]
    records += [("Femenino", 50, 2), ("Femenino", 70, 99)]
    source = make_source(
        oficinas=[office(pais="Perú")],
        puestos=[position(1), position(2, nivel_salarial="Junior")],
        empleados=[
            employee(
                str(index),
                genero=gender,
                salario_actual=Decimal(pay),
                puesto_id=position_id,
            )
            for index, (gender, pay, position_id) in enumerate(records)
        ],
    )
    expected = [
        ("Perú", "Mid", 2, 3, 2, 150.0, 200.0, 0.75, 0.375),
        ("Perú", "Junior", 1, 0, 0, 50.0, None, None, None),
    ]
    assert_same_rows(pay_gap(spark, source).collect(), expected)


def test_counts_foreign_key_violations_in_stored_and_staged_rows(spark, make_source):
    raw_course_ids = [" 007", "7", "01", "seven", "9" * 20]
    source = make_source(
        oficinas=[office()],
        departamentos=[department()],
        puestos=[position()],
        capacitaciones=[course(1)],
        empleados=[employee("A"), employee("B", jefe_id="a")],
        ausencias=[absence(1, "Z"), absence(2, "Z")],
        evaluaciones=[review(1, "A", by="A ")],
        hojas=[
            sheet_row(n, ENROLMENTS, enrolment("A", c))
            for n, c in enumerate(raw_course_ids)
        ]
        + [
            sheet_row(10, ABSENCES, absence(0, "Z")),
            sheet_row(11, ABSENCES, absence(0, None)),
        ],
    )
    expected = [
        ("empleados", "jefe_id", "a", 1, 0),
        ("ausencias", "empleado_id", "Z", 2, 1),
        ("evaluaciones", "evaluador_id", "A ", 1, 0),
        ("empleados_capacitaciones", "capacitacion_id", "7", 0, 2),
    ]
    assert_same_rows(check_foreign_keys(spark, source).collect(), expected)
