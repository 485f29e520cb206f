"""Reference SQL definitions of the queries, in the DuckDB dialect.

Definitions live in each package's ``sql`` directory. They favour clarity over scalability, and the
tests validate the Spark queries against them. ``${name}`` expands to the definition of that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the SQL definition for ``name``, recursively expanding references to other definitions."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), sql)
