"""Reference DuckDB SQL for the corpus queries, used to validate the Spark implementations."""

from importlib import resources


def load_sql_definition(name: str) -> str:
    """Load the reference query from ``sql/<name>.sql``. It is not written to scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
