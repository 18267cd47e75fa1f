"""Reference SQL for each query, which the tests use to verify the Spark implementation.

Each package stores DuckDB SQL files in its ``sql`` directory. A file contains one SELECT over the
input tables. Its ``-- uses:`` line lists the other files it depends on, which are inlined as CTEs.
"""

import re
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load the SQL files under ``folders``, keyed by name, with dependencies inlined as CTEs."""
    paths = [
        path for folder in folders or [LIBRARY_FOLDER] for path in folder.rglob("*.sql")
    ]
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_deps(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in (*resolve_deps(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
