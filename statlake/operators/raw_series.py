"""Series lines read from landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.sources.raw_files import csv_records

SERIES_PATH = r"^values/(.+)\.csv$"
COLUMNS = ["VALDATA", "VALVALOR", "NIVNOME", "TERCODIGO"]
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def series_lines(files: DataFrame) -> DataFrame:
    """``(code, line_no, raw_date, value, level, territory_code, reason)`` for every line of the series files.

    Columns are found by name. Empty fields are null, and so is a value that isn't a decimal number. A file
    that can't be read, or lacks the date or value column, gives one row with its ``reason`` instead.
    """
    wanted, required = (F.array(*map(F.lit, names)) for names in (COLUMNS, COLUMNS[:2]))
    lines = csv_records(files.filter(F.col("path").rlike(SERIES_PATH)).withColumn("wanted", wanted), required)
    date, value, level, territory = (F.nullif(F.get("fields", i), F.lit("")) for i in range(4))
    return lines.select(F.regexp_extract("path", SERIES_PATH, 1).alias("code"), "line_no", date.alias("raw_date"),
                        F.when(value.rlike(DECIMAL), value.try_cast("double")).alias("value"), level.alias("level"),
                        territory.alias("territory_code"), "reason")
