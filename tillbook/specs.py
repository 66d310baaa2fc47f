"""Reference SQL that specifies each query's expected result, in the DuckDB dialect.

Each statement lives in the `sql` directory of its query's package and reads a data directory's tables as views.
They favor clarity over performance, and the tests validate the Spark jobs against them. A `-- uses: a, b` line
makes statements a and b available as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def spec_names() -> set[str]:
    """Return the names of all statements. A query's statement has the same name as the query."""
    return set(_load_statements())


def sql_spec(name: str) -> str:
    """Return statement `name` as self-contained SQL, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"
        if ctes
        else _load_statements()[name]
    )
