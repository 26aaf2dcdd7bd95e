"""Test the ML models using holdout accuracy or exact reference solutions."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from plantilla.definitions import load_sql_definition
from plantilla.learning.attrition import attrition_risk
from plantilla.learning.calibration import calibrated_review_scores
from plantilla.learning.forecast import absence_forecast
from plantilla.learning.recommendations import SHRINKAGE, course_recommendations
from plantilla.learning.salary import expected_salary
from plantilla.learning.segments import employee_segments
from tests.builders import absence, change, employee, enrolment, review
from tests.comparison import assert_matches_sql, assert_same_rows, query
from tests.odd_company import generate_edge_case_company


class TestAttrition:
    def test_risk_meets_auc_and_calibration_thresholds(self, spark, sample_dir):
        rows = attrition_risk(spark, sample_dir).collect()
        departed_risks = np.array([row.risk for row in rows if row.departed])
        retained_risks = np.array([row.risk for row in rows if not row.departed])
        assert (departed_risks[:, None] > retained_risks).mean() >= 0.7
        assert abs(np.mean([row.risk - row.departed for row in rows])) <= 0.02

    def test_labels_and_scores_all_employees_deterministically(self, spark, odd_dir):
        risk_df = attrition_risk(spark, odd_dir)
        labels_sql = """
            SELECT empleado_id, empleado_id IN (
                SELECT empleado_id FROM empleados_cambios
                WHERE operacion = 'D' AND year(fecha_cambio) = 2024
            ) AS departed
            FROM empleados
        """
        assert_matches_sql(risk_df, labels_sql, odd_dir, ignore=["risk"])
        assert all(0 <= row.risk <= 1 for row in risk_df.collect())
        assert sorted(risk_df.collect()) == sorted(
            attrition_risk(spark, odd_dir).collect()
        )

    def test_risk_ignores_own_label_future_records_and_demographics(
        self, spark, make_source
    ):
        def get_e1_prediction(tables):
            return (
                attrition_risk(spark, make_source(**tables))
                .where("empleado_id = 'E1'")
                .first()
            )

        tables = generate_edge_case_company(seed=1)
        feed = [
            row for row in tables["empleados_cambios"] if row["empleado_id"] != "E1"
        ]
        retained_row = get_e1_prediction(tables | {"empleados_cambios": feed})
        masked_pii = {
            "genero": None,
            "estado_civil": None,
            "fecha_nacimiento": date(1980, 1, 1),
        }
        tables["empleados"] = [row | masked_pii for row in tables["empleados"]]
        departure = change(999, datetime(2024, 5, 1), "D", employee("E1"))
        tables["empleados_cambios"] = [*feed, departure]
        tables["ausencias"].append(absence(999, "E1", fecha_inicio=date(2024, 1, 1)))
        tables["evaluaciones"].append(
            review(999, "E1", "E2", fecha_evaluacion=date(2024, 1, 1))
        )
        departed_row = get_e1_prediction(tables)
        assert (retained_row.departed, departed_row.departed) == (False, True)
        assert retained_row.risk == departed_row.risk

    def test_risk_is_zero_without_departures(self, spark, make_source):
        source = make_source(empleados=[employee(str(index)) for index in range(20)])
        assert [row.risk for row in attrition_risk(spark, source).collect()] == [0] * 20


def test_expected_salary_is_geometric_mean_when_tenure_is_constant(spark, make_source):
    staff = [employee(str(pay), salario_actual=Decimal(pay)) for pay in (0, 100, 400)]
    staff.append(employee("other", puesto_id=2, fecha_contratacion=date(2001, 1, 1)))
    df = expected_salary(spark, make_source(empleados=staff)).select(
        "empleado_id", "pay_ratio"
    )
    assert_same_rows(df.collect(), [("100", 0.5), ("400", 2.0), ("other", 1.0)])


def test_calibrated_scores_match_closed_form_solution(spark, source_dir):
    assert_calibrated(spark, source_dir)


def test_calibrated_scores_preserve_relative_precision_near_zero(spark, make_source):
    rng = Random(1)
    reviews = [
        review(n, f"E{n % 60}", f"R{rng.randrange(6)}", f"{rng.uniform(-2, 2):.2f}")
        for n in range(200)
    ]
    assert_calibrated(spark, make_source(evaluaciones=reviews))


def assert_calibrated(spark, source_dir):
    reviews = query(
        source_dir,
        """
        SELECT ('of', empleado_id), ('by', evaluador_id), calificacion
        FROM evaluaciones WHERE evaluador_id <> empleado_id
        """,
    )
    effect_index = {
        key: i for i, key in enumerate({key for row in reviews for key in row[:2]})
    }
    global_mean = float(sum(row[2] for row in reviews)) / len(reviews)
    matrix = np.eye(len(effect_index))
    rhs = np.zeros(len(effect_index))
    scores = defaultdict(list)
    for reviewee, reviewer, score in reviews:
        indices = [effect_index[reviewee], effect_index[reviewer]]
        matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += float(score) - global_mean
        scores[reviewee[1]].append(score)
    solution = np.linalg.solve(matrix, rhs)

    rows = calibrated_review_scores(spark, source_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(k, len(v), sum(v)) for k, v in scores.items()]
    )
    for row in rows:
        expected = global_mean + solution[effect_index["of", row.empleado_id]]
        assert abs(row.calibrated_score - expected) <= 1e-3 * min(abs(expected), 1)


class TestRecommendations:
    @staticmethod
    def split(source_dir):
        """Return each employee's training and holdout courses, excluding mandatory courses."""
        rows = query(
            source_dir,
            """
            SELECT empleado_id, capacitacion_id, fecha_completado >= DATE '2024-07-01'
            FROM empleados_capacitaciones
            QUALIFY count(*) OVER (PARTITION BY capacitacion_id) * 2
                <= count(DISTINCT empleado_id) OVER ()
            """,
        )
        training = defaultdict(set)
        holdout = defaultdict(set)
        for emp_id, course, is_holdout in rows:
            (holdout if is_holdout else training)[emp_id].add(course)
        return training, holdout

    def checked_lists(self, spark, source_dir):
        """Validate ranking and eligibility, then return each employee's recommended courses."""
        training, _ = self.split(source_dir)
        catalog = set().union(*training.values())
        recs = defaultdict(list)
        for row in sorted(course_recommendations(spark, source_dir).collect()):
            recs[row.empleado_id].append(row)
        assert recs.keys() <= training.keys()
        for emp_id, enrolled in training.items():
            rows, eligible = recs[emp_id], catalog - enrolled
            assert [row.place for row in rows] == list(
                range(1, min(5, len(eligible)) + 1)
            )
            assert len({row.capacitacion_id for row in rows} & eligible) == len(rows)
            assert [row.score for row in rows] == sorted(
                (row.score for row in rows), reverse=True
            )
        return {
            emp_id: {row.capacitacion_id for row in rows}
            for emp_id, rows in recs.items()
        }

    def test_outperforms_popularity_baseline_on_holdout(self, spark, sample_dir):
        training, holdout = self.split(sample_dir)
        enrolment_counts = Counter(
            course for enrolled in training.values() for course in enrolled
        )
        popular = sorted(
            enrolment_counts, key=lambda course: (-enrolment_counts[course], course)
        )
        baseline_hits = sum(
            len(
                holdout[emp_id].intersection(
                    [c for c in popular if c not in enrolled][:5]
                )
            )
            for emp_id, enrolled in training.items()
        )
        recs = self.checked_lists(spark, sample_dir)
        assert (
            sum(len(holdout[emp_id] & recs[emp_id]) for emp_id in recs)
            >= 2 * baseline_hits
        )

    def test_scores_sum_over_all_co_enrolments(self, spark, make_source):
        rng = Random(0)
        matrix = np.array(
            [[rng.random() < 0.2 for _ in range(30)] for _ in range(60)], int
        )
        rows = [
            enrolment(str(emp_id), course)
            for emp_id, course in np.argwhere(matrix).tolist()
        ]
        scores = (
            matrix
            @ (matrix.T @ matrix / (matrix.sum(axis=0)[:, None] + SHRINKAGE))
            * (1 - matrix)
        )
        ranked_scores = -np.sort(-scores)
        actual = course_recommendations(
            spark, make_source(empleados_capacitaciones=rows)
        ).collect()
        expected = [
            ranked_scores[int(row.empleado_id), row.place - 1] for row in actual
        ]
        assert actual and [row.score for row in actual] == pytest.approx(expected)

    def test_recommendations_are_valid_on_edge_case_data(self, spark, odd_dir):
        self.checked_lists(spark, odd_dir)

    def test_falls_back_to_eligible_courses_without_enrolment_patterns(
        self, spark, make_source
    ):
        rows = [enrolment(f"P{n}", n) for n in range(8)] + [
            enrolment("most", n) for n in range(6)
        ]
        rows += [enrolment("all", n) for n in range(8)]
        recs = self.checked_lists(spark, make_source(empleados_capacitaciones=rows))
        assert (recs["P0"], recs["most"], recs["all"]) == (
            {1, 2, 3, 4, 5},
            {6, 7},
            set(),
        )


class TestSegments:
    def test_clusters_are_compact_around_centroids(self, spark, source_dir):
        segments_df = employee_segments(spark, source_dir)
        features_sql = f"""
            SELECT empleado_id, (DATE '2025-01-01' - fecha_contratacion)::INTEGER AS tenure_days,
                absences, enrolments, coalesce(mean_score, 3) AS mean_score
            FROM ({load_sql_definition("employee_scorecard")}) JOIN empleados USING (empleado_id)
        """
        assert_matches_sql(segments_df, features_sql, source_dir, ignore=["segment"])

        matrix = np.array([row[1:] for row in segments_df.collect()])
        features, labels = matrix[:, :4], matrix[:, 4].astype(int)
        features[:, 1:3] = np.log1p(features[:, 1:3])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.9
        assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()

    @pytest.mark.parametrize("different", [1, 5])
    def test_finds_all_segments_despite_duplicate_features(
        self, spark, make_source, different
    ):
        hire_years = [2000] * 200 + [
            2000 + 2**exponent for exponent in range(different - 1)
        ]
        staff = [
            employee(str(index), fecha_contratacion=date(year, 1, 1))
            for index, year in enumerate(hire_years)
        ]
        rows = employee_segments(spark, make_source(empleados=staff)).collect()
        assert {row.segment for row in rows} == set(range(different))


class TestForecast:
    def test_outperforms_department_monthly_mean_baseline(self, spark, sample_dir):
        monthly_rows = query(sample_dir, load_sql_definition("department_months"))
        train_totals, holdout = Counter(), []
        for department, month, absences, _ in monthly_rows:
            if month < date(2024, 7, 1):
                train_totals[department] += absences
            else:
                holdout.append((department, month, absences))
        rows = absence_forecast(spark, sample_dir).collect()
        assert_same_rows([row[:3] for row in rows], holdout)
        baseline_sse = sum(
            (row.actual - train_totals[row.departamento_id] / 18) ** 2 for row in rows
        )
        assert (
            sum((row.actual - row.forecast) ** 2 for row in rows) <= 0.75 * baseline_sse
        )

    def test_forecast_is_finite_and_non_negative_on_edge_case_data(
        self, spark, odd_dir
    ):
        rows = absence_forecast(spark, odd_dir).collect()
        assert rows and all(
            math.isfinite(row.forecast) and row.forecast >= 0 for row in rows
        )

    def test_forecast_period_does_not_leak_into_training(self, spark, make_source):
        holdout_absence = absence(1, "A", fecha_inicio=date(2024, 7, 1))
        source = make_source(empleados=[employee("A")], ausencias=[holdout_absence])
        rows = sorted(absence_forecast(spark, source).collect())
        assert [(row.actual, row.forecast) for row in rows] == [(1, 0.0)] + [
            (0, 0.0)
        ] * 5
