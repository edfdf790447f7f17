"""Tables that several joins of a job share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

_kept: ContextVar[list[DataFrame] | None] = ContextVar("kept", default=None)


def kept(df: DataFrame) -> DataFrame:
    """Cache a table until the surrounding ``caches_released`` ends, or for the session if there is none."""
    df = df.cache()
    if (tables := _kept.get()) is not None:
        tables.append(df)
    return df


@contextmanager
def caches_released() -> Iterator[None]:
    """Release the tables cached by ``kept`` in this block when it ends, as each batch of a stream should."""
    before = _kept.set([])
    try:
        yield
    finally:
        for table in _kept.get():
            table.unpersist()
        _kept.reset(before)


def measured(dim: DataFrame) -> DataFrame:
    """Compute a dimension once and cache it, so that the planner knows its size in bytes.

    Joins then broadcast it only below ``spark.sql.autoBroadcastJoinThreshold``;
    beyond that they shuffle, and adaptive execution splits skewed keys.
    """
    dim = kept(dim)
    dim.count()
    return dim
