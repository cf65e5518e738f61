"""Plain DuckDB statements of what the queries return, for readers and for the tests that compare the two.

``sql/<name>.sql`` defines the query of that name over the input tables. ``${part}`` in a file stands for the statement
in ``sql/<part>.sql`` or ``sql/shared/<part>.sql``.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    """Names of the queries that SQL can state."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The complete statement of a query or a shared part."""
    own = _SQL_DIR / f"{name}.sql"
    template = Template(
        (own if own.exists() else _SQL_DIR / "shared" / own.name).read_text(
            encoding="utf-8"
        )
    )
    return template.safe_substitute(
        {part: load_sql(part) for part in template.get_identifiers()}
    )
