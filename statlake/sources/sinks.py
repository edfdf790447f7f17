"""Writers for published outputs: per-slice CSV files, JSON documents, tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import plain_number_text
from statlake.operators.joins import measured

HEADER_PARTITIONS = 4


def csv_field(col: F.Column | str) -> F.Column:
    """Quote a text field when it holds a comma, a quote or a line break."""
    c = F.col(col) if isinstance(col, str) else col
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def write_sliced_csv(rows: DataFrame, headers: DataFrame, output_dir: str,
                     fields: list[F.Column], order_col: str = "line_no") -> None:
    """Write one CSV per slice under ``output_dir/file_name=<slice>/``.

    ``headers`` has one row per slice (``file_name``, ``header``), so a slice
    with no rows still gets a header-only file. Rows are range-partitioned on
    (slice, ``order_col``): a very large slice is spread over several
    part files, each with the header, so a CSV reader that skips headers gets
    every row. ``overwrite`` replaces the previous output.
    """
    (_sliced_text(rows, headers, fields, order_col)
     .write.mode("overwrite").partitionBy("file_name").text(output_dir))


def _sliced_text(rows: DataFrame, headers: DataFrame, fields: list[F.Column], order_col: str) -> DataFrame:
    """The CSV text of each row, with its slice's header before the first one of every part.

    The size of ``headers`` is known before they are joined. Otherwise Spark would shuffle the rows for
    the join, find the headers small, and let one task read all that one task had written.

    To find the ranges of the parts, Spark reads the rows once more than it shuffles them. So the text is
    made after the shuffle. Headers come in few partitions; among many small ones Spark would take those of
    the rows for skewed and read them yet again."""
    headers = measured(headers.repartition(HEADER_PARTITIONS))
    text = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    head = headers.select("file_name", F.lit(0).alias("_kind"))

    def with_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            first = batch["file_name"] != batch["file_name"].shift(fill_value=last)
            value = batch["value"].where(~first, batch["header"] + ("\n" + batch["value"]).fillna(""))
            yield pd.DataFrame({"file_name": batch["file_name"], "value": value})
            last = batch["file_name"].iloc[-1] if len(batch) else last

    return (head.unionByName(rows.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
            .join(headers.select("file_name", "header"), "file_name")
            .repartitionByRange("file_name", "_kind", order_col)
            .select("file_name", "header", "_kind", F.col(order_col).alias("_order"), F.when(F.col("_kind") == 1, text).alias("value"))
            .sortWithinPartitions("file_name", "_kind", "_order", "value")
            .select("file_name", "header", "value").mapInPandas(with_headers, "file_name string, value string"))


def number_field(col: F.Column | str) -> F.Column:
    """A double as CSV text without exponent notation."""
    return plain_number_text(col)


def write_json_document(document: DataFrame, path: str) -> None:
    """Write a one-row frame holding a ``json`` text column as one file."""
    document.select(F.col("json").alias("value")).coalesce(1).write.mode("overwrite").text(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a report that people read, such as rejects with their reasons, as JSON lines."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, most_rows: int = 0) -> None:
    """Write a Parquet table, replacing what was there. Files have at most ``most_rows`` rows, if it is given."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", most_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
