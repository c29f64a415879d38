"""Reference DuckDB SQL that defines the expected result of each query.

The statements are in the ``sql`` directory next to each query's code, and tests compare the results.
Within a statement, ``$name`` expands to the statement in ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, recursively inlining ``$name`` references as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_expected_sql(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
