"""Test the individual load and data generation steps."""

from datetime import date

import pytest

from plantilla.definitions import load_sql_definition
from plantilla.generate.staff import GIVEN_NAMES, SURNAMES
from plantilla.steps import dates, generation, loads, tables
from tests.comparison import assert_matches_sql, query
from tests.distributions import assert_uniform_choices, assert_share, assert_uniform
from tests.odd_company import EMPLOYEE_IDS
from tests.plan_checks import assert_distributed

STEPS = [
    tables.create_missing_tables,
    tables.scan_absences,
    tables.computed_durations,
    tables.typed_review_cells,
    tables.defaulted_reviews,
    tables.store_opening_versions,
    tables.insertable_hires,
    tables.known_managers,
    tables.deciding_changes,
    tables.latest_managers,
    tables.waiting_absences_with_last_id,
    loads.version_start_times,
    loads.changed_employees,
    loads.load_actions,
    loads.staff_with_version_keys,
    loads.absence_fact_columns,
    loads.folded_absence_types,
    loads.sound_reviews,
    loads.dated_enrolments,
    loads.absences_with_version_keys,
    loads.reviews_with_reviewer_keys,
    loads.absences_new_since,
    dates.absence_span_days,
    dates.absence_date_parts,
    dates.absence_weekdays,
    dates.absence_month_names,
    dates.absence_day_names,
    dates.weekend_absences,
    dates.absence_lengths,
    dates.return_days,
    dates.effective_midnights,
    generation.service_anniversaries,
    generation.synthetic_ids,
    generation.synthetic_codes,
    generation.surname_counts,
    generation.absence_type_positions,
    generation.band_midpoints,
    generation.first_managers,
    generation.non_managers,
    generation.reports_of_first_managers,
]


@pytest.mark.parametrize("step", STEPS)
def test_step_matches_sql_definition(spark, odd_dir, step):
    result_df = step(spark, odd_dir)
    assert_distributed(result_df)
    assert_matches_sql(result_df, load_sql_definition(step.__name__), odd_dir)


def test_synthetic_names_and_contacts_are_assigned_in_id_order(spark, odd_dir):
    names = sorted(generation.synthetic_names(spark, odd_dir).collect())
    assert names == [
        (emp_id, GIVEN_NAMES[index % 20], SURNAMES[index % 20])
        for index, emp_id in enumerate(sorted(EMPLOYEE_IDS))
    ]
    assert sorted(generation.synthetic_contacts(spark, odd_dir).collect()) == [
        (
            emp_id,
            f"{given_name}.{surname}{row_number}@example.com".lower(),
            f"+346{row_number:08}",
        )
        for row_number, (emp_id, given_name, surname) in enumerate(names, 1)
    ]


def test_random_values_match_expected_distributions(spark, sample_dir):
    def collect_column(step, column):
        return [row[column] for row in step(spark, sample_dir).collect()]

    assert_uniform(collect_column(generation.uniform_draws, "uniform"), 0, 1)
    assert_share(collect_column(generation.uniform_draws, "chance"), 0.75)
    assert_uniform(collect_column(generation.drawn_scores, "calificacion"), 1, 5)
    assert_uniform_choices(
        collect_column(generation.drawn_absence_periods, "dias_totales"), range(2, 9)
    )
    hire_dates = collect_column(generation.drawn_hire_dates, "fecha_contratacion")
    assert_uniform(
        [(hire_date - date(2016, 1, 1)).days for hire_date in hire_dates], 0, 2_999
    )


def test_assigns_one_random_course_and_colleague_per_employee(spark, odd_dir):
    courses = generation.drawn_courses(spark, odd_dir).collect()
    colleagues = generation.drawn_colleagues(spark, odd_dir).collect()
    for assignments in (courses, colleagues):
        assert sorted(row.empleado_id for row in assignments) == sorted(EMPLOYEE_IDS)
    course_ids = [row[0] for row in query(odd_dir, "FROM capacitaciones")]
    assert_uniform_choices([row.capacitacion_id for row in courses], course_ids)
    assert all(
        peer_id in EMPLOYEE_IDS and peer_id != emp_id for emp_id, peer_id in colleagues
    )
