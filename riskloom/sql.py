"""Reference SQL that states what a query returns, for checking the Spark jobs.

Each ``.sql`` file under ``riskloom/plans/sql`` is written for DuckDB over the raw
tables registered as views under their own names. ``{name}`` placeholders pull in
shared fragments (``client_history_blocks`` holds the six per-client blocks).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_FRAGMENTS = ("client_history_blocks", "feature_table", "numeric_long", "numeric_long_rows", "label_pairs")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for frag in _FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            text = text.replace(token, reference_sql(frag))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _FRAGMENTS)
