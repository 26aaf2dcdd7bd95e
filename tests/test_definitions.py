"""Tests that jobs expressible in SQL match their SQL definitions on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plantilla.definitions import load_sql_definition
from plantilla.plans import (
    rebuild,
)
from plantilla.quality import warehouse
from plantilla.reports import absences
from tests.comparison import assert_matches_sql

FACT_JOBS = [
    (rebuild.fact_absences, "absence_facts", ()),
    (rebuild.fact_absences_natural, "natural_absence_facts", ("emp_sk",)),
    (rebuild.fact_reviews, "review_facts", ()),
    (rebuild.fact_training, "training_facts", ()),
]


@pytest.fixture(scope="module")
def results(request, spark, source_dir):
    """Run the selected tests' jobs concurrently, as each leaves most cores idle on small data."""
    selected_tests = (
        test for test in request.session.items if "results" in test.fixturenames
    )
    jobs = dict.fromkeys(test.callspec.params["job"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(job, spark, source_dir) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "definition", "not_shown"), FACT_JOBS)
def test_facts_match_sql_definition(results, source_dir, job, definition, not_shown):
    facts_df = results[job].result()
    ignored_columns = ("hecho_id", "load_ts", *not_shown)
    assert_matches_sql(
        facts_df, load_sql_definition(definition), source_dir, ignored_columns
    )
    fact_ids = [row.hecho_id for row in facts_df.select("hecho_id").collect()]
    assert len(set(fact_ids) - {None}) == len(fact_ids)


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        load_sql_definition("no_such_result")
