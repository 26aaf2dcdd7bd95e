"""Test that row numbering and slicing jobs stay deterministic under repeated shuffle loss."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from plantilla.definitions import load_sql_definition
from plantilla.plans.history import backfill_employee_history
from plantilla.plans.serial_keys import surrogate_keys
from plantilla.reports.pay import salary_changes
from tests.builders import change, employee, write_source
from tests.comparison import assert_matches_sql
from tests.odd_company import generate_edge_case_company


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write edge-case data skewed by 3,000 changes to one employee across only 20 timestamps."""
    rng = Random(4)
    tables = generate_edge_case_company(seed=4)
    tables["empleados_cambios"] += [
        change(
            change_id,
            datetime(2024, 2, 1) + timedelta(days=rng.randrange(20)),
            rng.choice("UUUUD"),
            employee("E7", salario_actual=Decimal(rng.randrange(3))),
        )
        for change_id in range(1_000, 4_000)
    ]
    return write_source(tmp_path_factory.mktemp("lopsided"), tables)


@pytest.mark.usefixtures("many_partitions", "losing_shuffles")
@pytest.mark.parametrize(
    "job", [surrogate_keys, backfill_employee_history, salary_changes]
)
def test_result_is_correct_after_shuffle_output_loss(spark, lopsided_dir, job):
    assert_matches_sql(
        job(spark, lopsided_dir), load_sql_definition(job.__name__), lopsided_dir
    )
