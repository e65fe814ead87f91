"""DuckDB SQL equivalents of the queries, defined over the input tables.

Each file is named after the result it defines and lists its dependencies on a
`-- uses:` line.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    files = [file.name for file in resources.files(__name__).iterdir()]
    return sorted(name.removesuffix(".sql") for name in files if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build the full SQL statement for a query, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct in direct_deps
                    for dep in _resolve_dependencies(direct)
                ),
                name,
            ]
        )
    )
