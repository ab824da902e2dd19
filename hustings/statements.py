"""Load the reference SQL stored alongside the jobs, which computes their results independently.

The statements target DuckDB and query views named after the source tables. A statement may query
others as tables by declaring them in a comment: ``-- uses: result_rows, candidate_lines``.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

STATEMENT_PATHS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Build the query for ``<name>.sql``, including its transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        declarations = " ".join(
            re.findall(r"^-- uses:(.*)$", _read_sql_file(cte_name), re.MULTILINE)
        )
        dependencies[cte_name] = re.findall(r"\w+", declarations)
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = [
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return STATEMENT_PATHS[name].read_text(encoding="utf-8")
