"""DuckDB statements that state what a query returns, for cross-checking.

Each ``sql/<query>.sql`` file is a DuckDB query over the input tables,
registered as views under their table names.  The shared decoding steps
(``sql/_*.sql``) are prepended as common table expressions, so every
statement is self-contained.  They are a second, independent formulation
of the same rules and serve as test oracles; the jobs never run them.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_SHARED = ("_feed_events.sql", "_capture_events.sql", "_buffer_events.sql")
# Views each shared block reads; a block is only included when they exist.
_SHARED_INPUTS = {
    "_feed_events.sql": "feed_messages",
    "_capture_events.sql": "feed_captures",
    "_buffer_events.sql": "buffer_rows",
}


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as f:
        return f.read().strip()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def query_names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_SQL_DIR) if n.endswith(".sql") and not n.startswith("_"))


def query_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = _strip_comments(_read(f"{name}.sql")).strip()
    blocks = [
        _strip_comments(_read(shared)).strip()
        for shared in _SHARED
        if _SHARED_INPUTS[shared] in body or any(
            word in body for word in ("feed_events", "feed_classified", "feed_user_dates", "feed_clock", "capture_", "buffer_")
        )
    ]
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(blocks) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(blocks) + "\n" + body


def duckdb_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in query_names()}
