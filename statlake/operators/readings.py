"""Sub-daily sensor readings: minute timestamps and daily means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# year-month-day-hour-minute, each field padded or not ('2023-1-5-7-3' is valid).
MINUTE_PATTERN = "yyyy-M-d-H-m"
MINUTE_SHAPE = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_minute(col: F.Column) -> F.Column:
    """The minute timestamp of a reading, null when the text is not a valid one."""
    return F.when(col.rlike(MINUTE_SHAPE), F.try_to_timestamp(col, F.lit(MINUTE_PATTERN)))


def canonicalize(readings: DataFrame, place: str = "place_id", minute: str = "obs_date",
                 value: str = "reading") -> tuple[DataFrame, DataFrame]:
    """Rows of files whose every timestamp is valid, as ``file_name, place_id, date, reading``,
    and the rejected files. Files with other column names state them. Rejection is a grouped flag joined back, so no file is
    ever gathered in one task."""
    parsed = readings.select("file_name", F.col(place).alias("place_id"), F.col(value).alias("reading"),
                             parse_minute(F.col(minute)).alias("ts"))
    bad = (parsed.groupBy("file_name").agg(F.count_if(F.col("ts").isNull()).alias("n_invalid"))
           .filter(F.col("n_invalid") > 0))
    good = parsed.join(bad, "file_name", "left_anti").select(
        "file_name", "place_id", F.to_date("ts").alias("date"), "reading")
    return good, bad


def round_half_even(col: F.Column, digits: int = 2) -> F.Column:
    """Round to ``digits`` decimals, halves to even on the last digit."""
    scale = float(10 ** digits)
    return F.rint(col * scale) / scale


def daily_mean(canonical: DataFrame) -> DataFrame:
    """Mean reading per file, place and day; null and NaN readings are skipped and a
    group with none left has a null mean. Partial sums are combined map-side."""
    valid = F.nanvl(F.col("reading"), F.lit(None).cast("double"))
    return (canonical.filter(F.col("place_id").isNotNull())
            .groupBy("file_name", "place_id", "date")
            .agg(round_half_even(F.avg(valid)).alias("mean")))


def daily_partials(canonical: DataFrame) -> DataFrame:
    """Mergeable partial state of the daily mean: sum and count of valid readings."""
    valid = F.nanvl(F.col("reading"), F.lit(None).cast("double"))
    return (canonical.filter(F.col("place_id").isNotNull())
            .groupBy("file_name", "place_id", "date")
            .agg(F.sum(valid).alias("total"), F.count(valid).alias("n")))


def mean_from_partials(partials: DataFrame) -> DataFrame:
    """Combine partial states and finish the mean."""
    s = partials.groupBy("file_name", "place_id", "date").agg(F.sum("total").alias("total"),
                                                               F.sum("n").alias("n"))
    return s.select("file_name", "place_id", "date",
                    round_half_even(F.when(F.col("n") > 0, F.col("total") / F.col("n"))).alias("mean"))
