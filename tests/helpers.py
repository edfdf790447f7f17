import math

import duckdb


def duck_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), 9)
    except ImportError:
        pass
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
