"""Reference SQL definitions of the built-in queries, in DuckDB's dialect.

They are written for clarity, not speed, and serve to cross-check the Spark code on small data.
Each is stored in the ``sql`` folder of its query's package and reads the input tables by name. The
header ``-- uses: a, b of c`` adds two CTEs: ``a``, the statement of that name, and ``b_of_c``,
the statement ``b`` reading from ``c`` instead of the raw tickets table.
"""

import re
from pathlib import Path


def load_sql_definition(name: str, *extra_folders: Path) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return _assemble_query(
        name, {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    )


def _assemble_query(name: str, paths: dict[str, Path]) -> str:
    ctes = [
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_ctes(name, paths).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}\n"


def _collect_ctes(name: str, paths: dict[str, Path]) -> dict[str, str]:
    query_name, _, source_name = name.partition(" of ")
    if source_name:
        rewritten_sql = _assemble_query(query_name, paths).replace(
            "parking_tickets_raw", source_name
        )
        return {
            **_collect_ctes(source_name, paths),
            f"{query_name}_of_{source_name}": rewritten_sql,
        }
    sql = paths[name].read_text(encoding="utf-8")
    header = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    ctes = {}
    for dependency in header.group(1).split(", ") if header else []:
        ctes |= _collect_ctes(dependency, paths)
    return ctes | {name: sql}
