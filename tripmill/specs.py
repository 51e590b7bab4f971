"""Reference SQL that specifies the expected result of each query.

Each ``queries.py`` has a sibling ``sql`` directory with one DuckDB statement per query, referencing the source
tables by name. The statements share no code with the jobs, so tests use them to verify each job independently.
A ``${name}`` placeholder expands to the statement with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether ``name`` has a SQL spec. Estimates and open-ended models cannot be specified in SQL."""
    return name in _SPEC_FILES


def spec_sql(name: str) -> str:
    """Return the SQL spec for ``name`` with all placeholders recursively expanded."""
    template = _SPEC_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: f"(\n{spec_sql(match[1])})", template)
