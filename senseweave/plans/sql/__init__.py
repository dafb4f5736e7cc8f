"""Reference implementations of the jobs, written in DuckDB SQL over the input tables.

The queries are deliberately simple and often quadratic: they share no code or optimizations with
the Spark jobs that are tested against them. A ``-- uses: a, b as c`` directive lists other files in
this folder that a query reads as tables. Processing times are omitted.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str, alias: str | None = None) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            ctes |= _load_with_dependencies(*dependency.split(" as "))
    return ctes | {alias or name: sql}
