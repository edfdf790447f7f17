"""Incremental versions of the series, API and reading jobs with Structured Streaming.

Results depend on whole groups (a file's level count, an endpoint's page walk, a
file's validity), which later batches may still change. So every job follows one
pattern:

1. each micro-batch works on its own rows only, and stores their results under
   its batch id with ``overwrite``, so a batch replayed after a restart replaces
   itself instead of adding rows again;
2. beside them it stores a small summary of its groups (levels, page states,
   partial sums). Reading combines the summaries of all batches and keeps the
   results that they call for.

The streaming checkpoint records which batches are committed; together with
the idempotent writes above a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import api
from statlake.operators import readings as rd
from statlake.operators import series as se
from statlake.operators.joins import caches_released
from statlake.session import entries, fresh_dir
from statlake.sources.tables import read_table


def _stage(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write what a batch adds; if the batch is replayed it replaces this again."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, committing progress to ``checkpoint``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with caches_released():
            on_batch(batch, batch_id)

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def table_stream(spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Read a landed table (``<folder>/<name>.parquet``, a file or a folder of parts)
    as a stream of its Parquet files.

    A batch takes as many files as fit in ``bytes_per_batch``, at least one. So all cores share the work,
    and many small files don't mean many batches."""
    schema = read_table(spark, folder, name).schema
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if os.path.isfile(path.replace("file:", "", 1)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


# ------------------------------------------------------------------ series

def stream_series(spark: SparkSession, lines: DataFrame, landed_files: DataFrame, catalog: DataFrame,
                  themes: DataFrame, localities: DataFrame, place_ids: DataFrame, work: str,
                  policy: str = "compat") -> DataFrame:
    """Harmonise series lines as they arrive; returns the accumulated output.

    Whether a file has several levels, and so is split by level, depends on all
    its lines. Until it has shown a second level, its lines are stored both as
    national and as split rows; reading keeps the kind that its levels call
    for. So each line is harmonised once, however many batches follow."""
    snapshot = se.latest_run(landed_files)
    places = se.place_dimension(localities, place_ids)
    levels_path, out_path = f"{work}/levels", f"{work}/observations"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        run = se.prepare_run(landed_files, batch, catalog, themes, snapshot)
        if run.levels.isEmpty():
            return
        _stage(run.levels.join(run.files.filter("has_nivnome").select("file_name", "code"), "file_name").select("code", "nivnome"),
               levels_path, batch_id)
        if policy == "compat":
            kinds = {False: run.accepted.filter("not multi_level"), True: run.accepted.filter("has_nivnome")}
        else:
            kinds = {None: run.accepted}
        rows = [se.harmonize(replace(run, accepted=files if split is None else files.withColumn("multi_level", F.lit(split))), places, policy)
                .withColumn("split", F.lit(split).cast("boolean")) for split, files in kinds.items()]
        _stage(reduce(DataFrame.unionByName, rows), out_path, batch_id)

    run_until_caught_up(lines, on_batch, f"{work}/checkpoint")
    columns = ", ".join(f"{c} {'double' if c == 'value' else 'string'}" for c in se.OUTPUT_COLUMNS)
    out = read_output(spark, out_path, [*se.OUTPUT_COLUMNS, "split"], f"{columns}, split boolean")
    levels = read_output(spark, levels_path, ["code", "nivnome"], "code string, nivnome string").distinct()
    several = levels.groupBy("code").agg((F.count(F.lit(1)) > 1).alias("several"))
    return (out.join(several, "code", "left")
            .filter(F.col("split").isNull() | (F.col("split") == F.coalesce("several", F.lit(False)))).select(se.OUTPUT_COLUMNS))


def read_output(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """The accumulated output table, or an empty frame when no batch wrote any.

    The schema keeps text in partition names as text, leading zeros included."""
    if not entries(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(columns)


def stream_series_observations(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Series lines read as a stream; the accumulated output equals the batch harmonisation."""
    w = work or fresh_dir(spark, "series-stream")

    def t(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    return stream_series(spark, table_stream(spark, folder, "series_rows"), t("landed_files"),
                         t("series_catalog"), t("series_themes"), t("localities"), t("place_ids"), w)


# ------------------------------------------------------------------ API records

RECORD_COLUMNS = ["response_id", "snapshot", "endpoint", "page_offset", "position", "record"]


def stream_records(spark: SparkSession, responses: DataFrame, work: str) -> DataFrame:
    """Unwrap API pages into records as they land; returns the records of the pages that count.

    Each batch stores its pages' records once, and their states beside them.
    Which pages count depends on all pages of an endpoint, so that is decided
    from the states alone when the records are read, and a late page still counts."""
    pages_path, out_path = f"{work}/pages", f"{work}/records"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        pages = api.page_records(api.landed_pages(batch))
        _stage(pages.drop("body", "records"), pages_path, batch_id)
        _stage(api.explode_records(pages, RECORD_COLUMNS[:4]), out_path, batch_id)

    run_until_caught_up(responses, on_batch, f"{work}/checkpoint")
    page = "response_id long, snapshot string, endpoint string, page_offset long"
    fetched = responses.schema["fetched_at"].dataType.simpleString()
    records = read_output(spark, out_path, [*RECORD_COLUMNS, "batch_id"], f"{page}, position long, record string, batch_id long")
    pages = read_output(spark, pages_path, [*RECORD_COLUMNS[:4], "fetched_at", "page_state", "batch_id"],
                        f"{page}, fetched_at {fetched}, page_state string, batch_id long")
    kept = api.trim_pages(api.latest_fetch(pages))
    same = [records[c].eqNullSafe(kept[c]) for c in ("batch_id", "snapshot", "endpoint", "page_offset")]
    return records.join(kept, same, "left_semi").select(RECORD_COLUMNS)


def stream_api_records(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """API pages read as a stream; the accumulated records equal the batch result of kept pages."""
    w = work or fresh_dir(spark, "api-stream")
    return stream_records(spark, table_stream(spark, folder, "responses"), w)


# ------------------------------------------------------------------ daily mean

def stream_means(spark: SparkSession, readings: DataFrame, work: str) -> DataFrame:
    """Maintain daily means while readings arrive, late ones included.

    Each batch stages mergeable partial sums and counts plus its invalid
    timestamps per file; the current means combine all partials and leave out
    every file that has shown an invalid timestamp."""
    partial_path, invalid_path = f"{work}/partials", f"{work}/invalid"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("file_name", "place_id", "reading", rd.parse_minute(F.col("obs_date")).alias("ts"))
        valid = parsed.filter(F.col("ts").isNotNull()).withColumn("date", F.to_date("ts"))
        _stage(rd.daily_partials(valid), partial_path, batch_id)
        _stage(parsed.groupBy("file_name").agg(F.count_if(F.col("ts").isNull()).alias("n_invalid")),
               invalid_path, batch_id)

    run_until_caught_up(readings, on_batch, f"{work}/checkpoint")
    return current_means(spark, work)


def current_means(spark: SparkSession, work: str) -> DataFrame:
    """Daily means from the partial state accumulated so far."""
    partials = spark.read.parquet(f"{work}/partials")
    invalid = spark.read.parquet(f"{work}/invalid").groupBy("file_name").agg(F.sum("n_invalid").alias("bad")) \
        .filter(F.col("bad") > 0)
    return rd.mean_from_partials(partials.join(invalid, "file_name", "left_anti"))


def stream_daily_mean(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Readings read as a stream; the maintained means equal the batch daily mean."""
    w = work or fresh_dir(spark, "readings-stream")
    return stream_means(spark, table_stream(spark, folder, "station_readings"), w)
