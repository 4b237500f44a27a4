"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

The statements in ``sql/`` favour clarity and correctness over performance. A statement can reference
another by file name; :func:`statement` prepends these dependencies as common table expressions.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """List all statement names, including helper statements that are not queries."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def statement(name: str) -> str:
    """Build a self-contained SQL statement. Dataset tables must be registered as views of the same name."""
    ctes: dict[str, str] = {}
    known_names = names()

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in known_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
