"""Reference SQL queries that specify each job's expected output.

Most jobs have a ``.sql`` file of the same name next to their code. It defines the result for the default
parameters in DuckDB's dialect, favouring clarity over scalability, and the tests compare the job's output
against it. A ``-- uses: a, b`` line includes other specs as CTEs under their own names.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a job has a SQL spec."""
    return name in _files()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the warehouse tables, inlining the spec's dependencies as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    dependencies = [
        dependency.strip()
        for line in _USES_PATTERN.findall(sql)
        for dependency in line.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{build_spec_sql(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
