"""Reference implementations of the queries in DuckDB SQL.

Statements are stored in the ``sql`` folder next to each query's code. They share no logic with the
Spark jobs, so the tests compare their results. ``${name}`` expands to the statement of that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def load_statement(name: str) -> str:
    template = Template(STATEMENT_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_statement(ref) for ref in template.get_identifiers()}
    )
