"""Reference SQL queries that define the expected output of the jobs.

Each job with an exact result has a ``sql/<job>.sql`` file next to its code, written in DuckDB's
dialect against views named after the tables. The queries favor readability over scalability, and
the tests compare each job's output with its query. Shared views are in ``plans/sql/shared``.
"""

import re
from importlib.resources import files


def _read_sql_files(package: str, sql_dir: str) -> dict[str, str]:
    entries = sorted(
        files(package).joinpath(sql_dir).iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def with_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared views it depends on as CTEs."""
    views = _read_sql_files("stayscore.plans", "sql/shared")
    ctes = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def sql_definitions() -> dict[str, str]:
    """Return the self-contained reference query of each job that has one, keyed by job name."""
    queries = _read_sql_files("stayscore.plans", "sql") | _read_sql_files(
        "stayscore.streaming", "sql"
    )
    return {job: with_shared_views(statement) for job, statement in queries.items()}
