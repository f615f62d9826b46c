"""Reference implementations of the jobs, written in plain DuckDB SQL over the raw tables.

The SQL shares no code with the jobs and favours simple cell-by-cell logic over performance. A file
declares its dependencies on its first line: `-- uses: final_answers, codebook`. An entry such as
`last_takes as kept_responses` substitutes the first file for the second in all subsequent references.
"""

from __future__ import annotations

import json
from html.entities import name2codepoint
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def crosscheck_sql(name: str) -> str:
    """Build a self-contained reference query for `name`, with its dependencies included as CTEs."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        stem, _, alias = entry.strip().partition(" as ")
        if (alias or stem) not in ctes:
            sql = sql_files[stem].read_text(encoding="utf-8")
            if sql.startswith(_USES_DIRECTIVE):
                for dependency in (
                    sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
                ):
                    add_cte(dependency)
            ctes[alias or stem] = sql.replace(
                "{named_entities}", json.dumps(name2codepoint)
            )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
