"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file lives beside the code of its job and is written
against the input tables registered as views under their own names. Files
that begin with ``-- model`` continue the shared ``WITH`` clause in
``plans/sql/encounter_model.sql``, which states the encounter model (typed
rosters, spawned creatures, the membership replay and the hit-point history)
as plain, step-by-step SQL: recursive folds rather than the closed forms the
Spark jobs use, so a match checks those forms.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = [_ROOT / "sources" / "sql", _ROOT / "operators" / "sql"]
_MODEL = _ROOT / "plans" / "sql" / "encounter_model.sql"
_CTE_START = re.compile(r"^\s*\w+\s+AS\s*\(", re.IGNORECASE)


def _assemble(body: str) -> str:
    lines = body.splitlines()
    if not lines or not lines[0].startswith("-- model"):
        return body
    rest = "\n".join(lines[1:]).strip()
    prefix = _MODEL.read_text().rstrip().rstrip(",")
    joiner = ",\n" if _CTE_START.match(rest) else "\n"
    return prefix + joiner + rest


def reference_sql() -> dict[str, str]:
    """Job name to a complete DuckDB query."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = _assemble(path.read_text())
    return out
