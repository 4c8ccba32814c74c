"""Reference SQL implementations of the queries, for validating results on a second engine.

Each statement is stored in the ``sql`` folder of the package that implements the query. They are
written for DuckDB and favor simplicity over scalability. A ``${name}`` placeholder expands to the
text of another statement.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding references to other statements."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_plain_sql(ref) for ref in template.get_identifiers()}
    )
