"""Publishing a job's whole output in one step.

Every run writes a version of its own below the output folder, and a mark once all of it is there. Readers
take the newest marked version. So a job that fails midway leaves the earlier output as it was, and tables
that were read from an older version stay readable. Old versions are never removed here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from statlake.session import entries

MARK = "_PUBLISHED"


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Names of all versions, the newest first; each starts with its number."""
    return sorted(entries(spark, f"{root}/versions"), reverse=True)


@contextmanager
def published(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder for a job's output, which readers see when the block has ended without an error."""
    newest = _versions(spark, root)[:1]
    folder = f"{root}/versions/{1 + int(newest[0].split('-')[0]) if newest else 1:08d}-{uuid.uuid4().hex[:8]}"
    yield folder
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARK}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def current(spark: SparkSession, root: str) -> str:
    """The folder of the newest version that is complete."""
    for name in _versions(spark, root):
        if MARK in entries(spark, f"{root}/versions/{name}"):
            return f"{root}/versions/{name}"
    raise FileNotFoundError(f"nothing has been published in {root}")
