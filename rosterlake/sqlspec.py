"""Reference SQL for validating query results with DuckDB.

Each package keeps one file per query in its ``sql`` directory. A statement references the source
tables by name and may use the views defined in ``shared_views.sql``.
"""

from importlib.resources import files


def load_specification(package: str, query: str) -> str:
    """Load the self-contained reference SQL for ``query`` from the given subpackage."""
    return with_shared_views(_read_resource(f"{package}/sql/{query}.sql"))


def list_specified_queries(package: str) -> list[str]:
    """Return the names of the subpackage's queries that have reference SQL."""
    folder = files("rosterlake") / package / "sql"
    return sorted(path.name.removesuffix(".sql") for path in folder.iterdir())


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to a SQL statement."""
    return f"{_read_resource('shared_views.sql')}SELECT * FROM (\n{statement})"


def _read_resource(path: str) -> str:
    return (files("rosterlake") / path).read_text(encoding="utf-8")
