"""One report of everything that the jobs rejected or could not finish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import labels, readings
from statlake.plans import api, census, portal, series
from statlake.session import fresh_dir
from statlake.sources import sinks
from statlake.sources.tables import read_table


def report_failures(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Each failure once, with its area, item and reason; also written as JSON lines for people to read."""
    def failures(area: str, rows: DataFrame, item: str, reason: F.Column, detail: F.Column | None = None) -> DataFrame:
        return rows.select(F.lit(area).alias("area"), F.col(item).alias("item"),
                           (F.lit(None) if detail is None else detail).cast("string").alias("detail"), reason.alias("reason"))

    bad_files = readings.canonicalize(read_table(spark, folder, "station_readings"))[1]
    malformed = labels.parse_answers(labels.latest_answers(read_table(spark, folder, "responses")))[1]
    found = [
        failures("series", series.quarantine_series(spark, folder), "code", F.col("reason"), F.col("level")),
        failures("readings", bad_files, "file_name", F.lit("bad_date")),
        failures("portal", portal.failed_datasets(spark, folder), "dataset_name", F.col("reason")),
        failures("api", api.decisions(spark, folder).filter("action in ('fetch', 'refetch')"), "endpoint", F.col("action")),
        failures("census", census.census_requests_to_fetch(spark, folder), "url", F.lit("unanswered")),
        failures("labels", malformed, "code", F.lit("malformed")),
        failures("risk", read_table(spark, folder, "risk_specs").filter("path = ''"), "name", F.lit("empty_path")),
    ]
    out = output_dir or fresh_dir(spark, "failures")
    # Written once and read back, so that the jobs behind it run once.
    report = reduce(DataFrame.unionByName, found).distinct()
    sinks.write_report(report, out)
    return spark.read.schema(report.schema).json(out)
