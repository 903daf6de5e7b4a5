"""Reference implementations of the jobs, in plain DuckDB SQL over the crawler's tables.

Each ``.sql`` file is stored next to the job it describes and is written for clarity, not speed.
The tests compare job output against these queries. ``${name}`` expands to another file's query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def sql(name: str) -> str:
    """Return a reference query as a self-contained statement, with placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql(match[1])})", template)
