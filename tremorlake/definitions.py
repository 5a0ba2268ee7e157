"""Reference DuckDB SQL that the tests use to validate query results.

Each query is defined in `sql/<query>.sql` in its package. A `-- uses: a, b` line declares its
dependencies: other statements or shared CTEs from `sql/blocks/`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Return self-contained SQL statements over the input tables, keyed by query name."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/**/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        match = re.search(r"^-- uses: (.+)$", sql_by_name[name], re.MULTILINE)
        return [
            cte
            for dep in (match[1].split(", ") if match else [])
            for cte in resolve_dependencies(dep)
        ] + [name]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        path.stem: build_statement(path.stem)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
