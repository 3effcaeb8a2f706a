"""Reference DuckDB SQL for the queries, written independently of the Spark implementation.

Each package has one ``sql/<name>.sql`` file per result. A file declares its dependencies in a
``-- uses:`` line. A ``{{name}}`` placeholder inlines another definition in full, which then reads
any source table the file has overridden. The tests compare every query with its definition.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name``."""
    dependencies = [
        dep
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    upstream
                    for dep in dependencies
                    for upstream in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a single SQL statement for ``name`` that depends only on the source tables."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: build_standalone_sql(match[1]), statement
    )
