"""Reference SQL, in DuckDB's dialect, that defines the expected output of each job.

The statements live in `sql` folders next to the jobs and share no code with them, so they serve as an
independent test oracle. A statement can reference another by its file name, as if it were a view.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def list_statement_names() -> list[str]:
    return sorted(_load_statements())


def build_query(name: str) -> str:
    """Build a single query over the staging tables, with the named statement and its dependencies as CTEs."""
    statements = _load_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements.keys()
            & re.findall(r"\b(?:FROM|JOIN|UNPIVOT) (\w+)", statements[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
