"""Reference implementations of each query in plain DuckDB SQL, used by the tests to compute expected results.

Each file is one ``SELECT`` over the raw tables and other definitions, which it references by name as tables. The
SQL is written for clarity on a single machine and shares no logic with the Spark code.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def read_definition(name: str) -> str:
    """Return the SQL text of a definition."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def build_statement(name: str) -> str:
    """Build a statement that runs a definition over the raw tables, with its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(
                re.findall(r"\b(?:FROM|JOIN) (\w+)", read_definition(current))
            ).intersection(names())
        )
        pending.extend(
            source for source in dependencies[current] if source not in dependencies
        )
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{read_definition(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
