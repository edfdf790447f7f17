"""Sensor-reading clean-up jobs over ``station_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import readings as rd
from statlake.session import fresh_dir
from statlake.sources import sinks
from statlake.sources.tables import read_table


def canonicalize_readings(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Readings with place, day and value roles; files with a bad timestamp are rejected and reported."""
    good, bad = rd.canonicalize(read_table(spark, folder, "station_readings"))
    sinks.write_report(bad, output_dir or fresh_dir(spark, "rejected-readings"))
    return good


def daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reading per file, place and day, rounded to two decimals."""
    good, _ = rd.canonicalize(read_table(spark, folder, "station_readings"))
    return rd.daily_mean(good)


def daily_mean_run(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Whole clean-up job: one ``<stem>_processed.csv`` per accepted file, sorted by
    place and day; rejected files are listed beside them."""
    good, bad = rd.canonicalize(read_table(spark, folder, "station_readings"))
    means = rd.daily_mean(good).cache()
    out = output_dir or fresh_dir(spark, "readings-output")
    files = good.select("file_name").distinct()
    headers = files.select(
        F.regexp_replace("file_name", r"\.csv$", "_processed.csv").alias("file_name"),
        F.lit("place_id,date,mean").alias("header"))
    rows = means.select(F.regexp_replace("file_name", r"\.csv$", "_processed.csv").alias("file_name"),
                        "place_id", "date", "mean")
    ordered = rows.withColumn("line_key", F.concat_ws("\u0000", F.coalesce("place_id", F.lit("")),
                                                      F.date_format("date", "yyyy-MM-dd")))
    sinks.write_sliced_csv(ordered, headers, f"{out}/processed",
                           [sinks.csv_field("place_id"), F.date_format("date", "yyyy-MM-dd"),
                            sinks.number_field("mean")], order_col="line_key")
    bad.write.mode("overwrite").parquet(f"{out}/rejected")
    return means
