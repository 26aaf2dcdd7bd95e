"""Test the hierarchy jobs on malformed org charts with deep chains and cycles."""

from datetime import datetime
from random import Random

import pytest

from plantilla.definitions import load_sql_definition
from plantilla.plans.staff_updates import reassign_orphaned_staff
from plantilla.reports import organisation
from tests.builders import absence, change, employee, review, write_source
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a 150-level reporting chain and cycles of length 1, 2, 8 and 37, with subtrees."""
    rng = Random(11)
    unassigned_ids = [f"P{number:03}" for number in rng.sample(range(1000), 400)]
    managers = {}
    for length, end in [
        (150, None),
        (3, "gone"),
        *((size, "loop") for size in (1, 2, 8, 37)),
    ]:
        chain = [unassigned_ids.pop() for _ in range(length)]
        managers |= dict(
            zip(chain, [*chain[1:], chain[0] if end == "loop" else end], strict=True)
        )
    for emp_id in unassigned_ids:
        managers[emp_id] = rng.choice(list(managers)[rng.choice([0, 150, -3]) :])

    emp_ids = list(managers)
    pairs = [(emp_id, rng.choice(emp_ids)) for emp_id in emp_ids * 5]
    pairs += [
        (emp_id, reviewer or emp_id)
        for emp_id in emp_ids
        for reviewer in (managers[emp_id], None)
    ]
    departed_ids = emp_ids[5:100] + emp_ids[153:164] + rng.sample(emp_ids, 120)
    tables = {
        "empleados": [
            employee(emp_id, jefe_id=manager) for emp_id, manager in managers.items()
        ],
        "ausencias": [
            absence(*entry) for entry in enumerate(rng.choices(emp_ids, k=200))
        ],
        "evaluaciones": [
            review(review_id, *pair) for review_id, pair in enumerate(pairs)
        ],
        "empleados_cambios": [
            change(change_id, datetime(2024, 5, 1), "D", employee(emp_id))
            for change_id, emp_id in enumerate(departed_ids)
        ],
    }
    return write_source(tmp_path_factory.mktemp("tangled"), tables)


@pytest.mark.parametrize(
    "job",
    [
        organisation.org_hierarchy,
        organisation.org_rollup,
        organisation.manager_cycles,
        organisation.reviewer_org_distance,
        reassign_orphaned_staff,
    ],
)
def test_deep_chains_and_cycles_match_sql_definition(spark, tangled_dir, job):
    assert_matches_sql(
        job(spark, tangled_dir), load_sql_definition(job.__name__), tangled_dir
    )
