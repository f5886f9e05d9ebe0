"""Reference SQL definitions of the queries, in DuckDB's dialect, for validating the Spark plans.

Each ``sql/<name>.sql`` defines one result and is written for clarity rather than scale.
A ``-- uses: a, b`` header line lists the other definitions it depends on and reads as tables.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_sql_definition(name: str) -> str:
    """Return a standalone SQL statement for ``name``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _add_step(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_step(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _add_step(dependency.strip(), ctes)
    ctes[name] = sql
