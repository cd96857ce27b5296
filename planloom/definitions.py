"""Reference SQL definitions of the jobs, in DuckDB's dialect, for validating results on small datasets.

Each package's ``sql`` directory has one file per job or shared intermediate table, written for clarity rather than
scale. A first line of ``-- uses: a, b`` declares the other files that a statement depends on.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the statement ``name`` and its transitive dependencies, in dependency order."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    statements = {}
    if sql.startswith(_USES_DIRECTIVE):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            statements |= _load_with_dependencies(dependency.strip())
    return statements | {name: sql}


def definition(name: str) -> str:
    """Build a self-contained query that computes the result of the job ``name`` from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
