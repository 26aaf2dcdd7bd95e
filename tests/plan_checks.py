"""Checks on physical plans."""

import re

from pyspark.sql import DataFrame

from plantilla.model.schema import Table
from plantilla.sources.store import TableStore

_FORBIDDEN_OPERATORS = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((?:\w+#\w+ (?:ASC|DESC)|specifiedwindow)"
)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the plan as text. After an action on `rows`, it is the plan that really ran."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_distributed(rows: DataFrame) -> None:
    """Check that a plan has no cross join, no Python step and no window over a whole table."""
    plan = get_physical_plan(rows)
    assert not _FORBIDDEN_OPERATORS.search(plan), plan
    assert not _UNPARTITIONED_WINDOW.search(plan), plan


class PlanCheckingStore(TableStore):
    """A store that holds the plan of every write to `assert_distributed`."""

    def write_files(self, table: Table, rows: DataFrame, folder: str) -> None:
        assert_distributed(rows)
        super().write_files(table, rows, folder)
