"""Reference SQL definitions of the named queries, in DuckDB's dialect.

The definitions specify expected results and are not optimized for scale. Tests validate the Spark plans against
them. A definition may reference another by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_definitions() -> set[str]:
    """Return the names of all SQL definitions, including shared steps."""
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def resolve_steps(name: str) -> dict[str, str]:
    """Return the SQL for a definition and its transitive dependencies, keyed by name in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    steps = {}
    for dependency in sorted(
        list_definitions().intersection(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
    ):
        steps |= resolve_steps(dependency)
    return steps | {name: sql}


def build_standalone_sql(name: str) -> str:
    """Build a single statement over the input tables, with the definition and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{sql})" for step, sql in resolve_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
