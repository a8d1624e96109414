"""Reference SQL for validating selected corpus queries against DuckDB."""

from importlib.resources import files


def get_corpus_sql(query_name: str) -> str:
    """Return the SQL for ``query_name``, which references the corpus tables by name."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
