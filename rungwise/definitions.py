"""Reference SQL queries that define the expected job output.

The ``.sql`` file next to each job uses the DuckDB dialect and favours clarity over performance.
Tests compare job output against these queries. ``${name}`` includes another file.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a reference query. Approximate and ML jobs do not."""
    return name in _SQL_FILES


@cache
def definition(name: str) -> str:
    """Load ``name.sql`` with includes expanded. It expects views named after the input tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: definition(ref) for ref in template.get_identifiers()}
    )
