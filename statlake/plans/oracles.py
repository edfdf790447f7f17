"""Plain-SQL statements of what some jobs return, for DuckDB over the same tables.

Each ``sql/<query>.sql`` states the result of the job of the same name over
tables registered as views under their own names. They serve as independent
checks of the Spark plans.

A statement that builds on another one's result starts with a line
``-- uses: <name>[, <name>...]``; the named statements are then bound as common
table expressions in front of it, so every returned statement stands alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


USES_PREFIX = "-- uses:"


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(USES_PREFIX):
        return []
    return [name.strip() for name in first[len(USES_PREFIX):].split(",") if name.strip()]


def oracle_statements() -> dict[str, str]:
    """Query name to SQL text, one per ``.sql`` file, with used statements bound in front."""
    raw = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
    out = {}
    for name, text in raw.items():
        uses = _uses(text)
        if uses:
            bound = ",\n".join(f"{used} AS (\n{raw[used]}\n)" for used in uses)
            text = f"WITH {bound}\nSELECT * FROM (\n{text}\n)"
        out[name] = text
    return out
