"""Order-dependent computations expressed without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_sum(df: DataFrame, partition_cols: list[str], order_col: str, value_col: str,
               out_col: str, bucket_width: int = 1_000_000) -> DataFrame:
    """Exclusive running sum of ``value_col`` in ``order_col`` order per partition.

    A plain window would sort a whole partition in one task. Instead rows are
    cut into buckets of ``bucket_width`` units of ``order_col``: bucket totals
    are aggregated, their running sum is taken over the (few) buckets, and the
    remaining window runs per bucket. No task holds more than one bucket.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).alias("_bucket")
    rows = df.select("*", bucket)
    totals = rows.groupBy(*partition_cols, "_bucket").agg(F.sum(value_col).alias("_bt"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*partition_cols, "_bucket",
                           F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_bstart"))
    within = (Window.partitionBy(*partition_cols, "_bucket").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    # Null-safe keys keep rows whose partition or order value is null (they sort first).
    keys = [*partition_cols, "_bucket"]
    starts = starts.select(*[F.col(k).alias(f"_s{i}") for i, k in enumerate(keys)], "_bstart")
    on = [F.col(k).eqNullSafe(F.col(f"_s{i}")) for i, k in enumerate(keys)]
    return (rows.withColumn("_within", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
            .join(starts, on)
            .withColumn(out_col, (F.col("_bstart") + F.col("_within")).cast("bigint"))
            .drop("_bucket", "_within", "_bstart", *[f"_s{i}" for i in range(len(keys))]))
