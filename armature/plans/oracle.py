"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is a DuckDB query over views named after the raw
tables (``app_events``, ``installs``, ``purchases``, ``user_activity``).  It
is written in the straightforward logical form (rank, join, group) rather
than in the rewritten form the Spark jobs use, so comparing the two checks
the rewrites.  A file may hold another one as ``${name}``; ``sql/parts`` has texts
that only others use.  Tests run these files and compare them with the jobs.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every job with a reference query."""
    texts = {f.stem: f.read_text(encoding="utf-8") for f in SQL_DIR.rglob("*.sql")}

    def full(name: str) -> str:
        inner = Template(texts[name])
        return inner.substitute({part: full(part) for part in inner.get_identifiers()})

    return {f.stem: full(f.stem) for f in sorted(SQL_DIR.glob("*.sql"))}
