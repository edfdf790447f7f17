"""Timestamped landing runs: writing a run under its source and snapshot, and
choosing which run to read back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNFINISHED_PREFIX = "tmp_"


def run_stamp() -> str:
    """Snapshot name of a run started now, ``YYYYMMDD_HHMMSS`` in UTC."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


def finished(snapshot_col: str = "snapshot") -> F.Column:
    """A run is finished unless its folder name starts with ``tmp_``."""
    return ~F.col(snapshot_col).startswith(UNFINISHED_PREFIX)


def pick_snapshots(landed: DataFrame, requested: dict[str, str] | None = None) -> DataFrame:
    """Per source: the requested snapshot, else the newest finished one (as text),
    with the number of inventory rows in it. A source with only unfinished runs
    gets a null snapshot and 0 files."""
    best = landed.groupBy("source").agg(F.max(F.when(finished(), F.col("snapshot"))).alias("latest"))
    if requested:
        pick = F.create_map(*[F.lit(x) for kv in requested.items() for x in kv])
        best = best.withColumn("latest", F.coalesce(F.try_element_at(pick, F.col("source")), F.col("latest")))
    counts = landed.groupBy(F.col("source"), F.col("snapshot").alias("latest")).agg(F.count(F.lit(1)).alias("n"))
    return (best.join(counts, ["source", "latest"], "left")
            .select("source", F.col("latest").alias("snapshot"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_files")))


def land_snapshot(df: DataFrame, root: str, source: str, snapshot: str) -> None:
    """Land one run of ``source`` under ``root/source=<source>/snapshot=<snapshot>``.

    Dynamic partition overwrite replaces only that run, so earlier runs stay."""
    (df.withColumn("source", F.lit(source)).withColumn("snapshot", F.lit(snapshot))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "snapshot").parquet(root))


def publish_runs(table: DataFrame, root: str, timestamp: str | None = None) -> None:
    """Write a landed table as a store with one folder per source and snapshot.

    With a ``timestamp``, unfinished runs are published under it, or join the
    run that has it. The landed table isn't touched, so its runs stay readable
    if the job fails midway."""
    name = F.col("snapshot") if timestamp is None else F.when(finished(), F.col("snapshot")).otherwise(F.lit(timestamp))
    table.withColumn("snapshot", name).write.mode("overwrite").partitionBy("source", "snapshot").parquet(root)


def read_store(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    """Read a store back with the columns and types of the landed ``table``."""
    return spark.read.schema(table.schema).parquet(root).select(table.columns)


def read_snapshot(spark: SparkSession, root: str, source: str, snapshot: str | None = None) -> DataFrame:
    """Read back one run: the named snapshot or the newest finished one.

    The partition filter prunes every other run's folders."""
    landed = spark.read.parquet(root).filter(F.col("source") == source)
    if snapshot is None:
        snapshot = landed.filter(finished()).agg(F.max("snapshot")).first()[0]
    return landed.filter(F.col("snapshot") == snapshot)
