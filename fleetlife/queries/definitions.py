"""Reference SQL implementations of the analyses, for validating results on a single machine.

`sql/{analysis}.sql` is a DuckDB query that computes the expected result of that analysis, with the
input tables registered as views. The queries share the CTEs in `sql/_steps.sql`.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_analyses() -> list[str]:
    """Return the names of the analyses that have a reference SQL query."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if not name.startswith("_")
    )


def load_analysis_sql(analysis: str) -> str:
    """Load an analysis's query as a self-contained SQL statement."""
    return prepend_common_ctes((_SQL_DIR / f"{analysis}.sql").read_text())


def prepend_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement that references them."""
    return f"{(_SQL_DIR / '_steps.sql').read_text()}\nSELECT * FROM (\n{statement})"
