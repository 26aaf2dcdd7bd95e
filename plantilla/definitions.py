"""Reference SQL definitions of job results.

Each package stores its definitions in a `sql` directory, one file per result. They are written in
DuckDB SQL against views named after the source tables. They specify the expected output without
regard to performance, and the tests validate the jobs against them. A definition can include
another with `${name}`.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Return the reference SQL query for the result `name`, with all includes expanded."""
    files = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(files) != 1:
        raise LookupError(f"expected one SQL definition of {name}, found {len(files)}")
    return expand_includes(files[0].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `${name}` placeholder in `sql` with the corresponding definition."""
    return _INCLUDE.sub(lambda match: load_sql_definition(match[1]), sql)
