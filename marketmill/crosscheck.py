"""Reference implementations of the queries in plain DuckDB SQL, used as test oracles.

The `sql/` directory next to a package's queries holds one file per query, named after it. The statements
favour obvious correctness over speed and share no code with the jobs. They reference the source tables
by their original names, as well as the intermediate tables (CTEs) defined in `sql/parts/`.
"""

import re
from collections.abc import Mapping
from pathlib import Path
from types import ModuleType


def expected_sql(*query_modules: ModuleType) -> dict[str, str]:
    """Map each query name to a reference SQL statement that depends only on the source tables."""
    ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/parts/*.sql")
    }
    paths = (
        path
        for module in query_modules
        for path in sorted(Path(module.__file__).parent.glob("sql/*.sql"))
    )
    return {
        path.stem: _prepend_ctes(path.read_text(encoding="utf-8"), ctes)
        for path in paths
    }


def _prepend_ctes(statement: str, ctes: Mapping[str, str]) -> str:
    """Prepend the CTEs that the statement references, directly or transitively, in dependency order."""
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in ctes and token not in required_ctes:
                collect_dependencies(ctes[token])
                required_ctes[token] = f"{token} AS (\n{ctes[token]})"

    collect_dependencies(statement)
    definitions = ",\n".join(required_ctes.values())
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )
