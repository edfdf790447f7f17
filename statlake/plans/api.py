"""Open-API harvest jobs over the landed ``responses`` table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import api
from statlake.session import fresh_dir
from statlake.sources.snapshots import UNFINISHED_PREFIX, run_stamp
from statlake.sources.tables import read_table

RECORD_SCHEMA = "snapshot string, file_name string, position bigint, record string, status string"
SUMMARY_SCHEMA = ("snapshot string, endpoint string, summary string, tag string, download_date timestamp_ntz, "
                  "total_records bigint, pages_downloaded bigint, elapsed_seconds double, status string, "
                  "file_name string")


@dataclass
class Harvest:
    responses: DataFrame
    endpoints: DataFrame
    kept: DataFrame
    summaries: DataFrame


def harvest_tables(responses: DataFrame) -> Harvest:
    specs = responses.filter((F.col("source") == api.API_SOURCE) & F.col("endpoint").isNull())
    endpoints = api.extract_endpoints(specs).cache()
    kept = api.trim_pages(api.page_states(responses))
    return Harvest(responses, endpoints, kept, api.summarize(kept, endpoints))


def _harvest(spark: SparkSession, folder: str) -> Harvest:
    return harvest_tables(read_table(spark, folder, "responses"))


def extract_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Paged, unauthenticated GET endpoints listed by the landed API specs."""
    return _harvest(spark, folder).endpoints


def endpoints_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Number of eligible endpoints per tag, sorted by tag."""
    return api.endpoints_by_tag(_harvest(spark, folder).endpoints)


def unwrap_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every landed page, whatever its envelope."""
    pages = api.page_records(api.landed_pages(read_table(spark, folder, "responses")))
    return api.explode_records(pages, ["response_id", "snapshot", "endpoint", "page_offset"])


def trim_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages kept by the paging walk, with their state and record count."""
    return _harvest(spark, folder).kept.select(
        "snapshot", "endpoint", "page_offset", "response_id", "page_state", "n_records")


def summarize_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and endpoint: records, pages, elapsed time and status."""
    return _harvest(spark, folder).summaries


def reuse_complete_runs(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Keep, refetch, carry over or fetch, per endpoint; results to keep are stored in the current run."""
    h = _harvest(spark, folder)
    decisions = api.reuse_decisions(h.summaries, h.endpoints).cache()
    store_chosen(h, decisions, output_dir or fresh_dir(spark, "api-store"))
    return decisions


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    """What to do about each endpoint, without storing anything."""
    h = _harvest(spark, folder)
    return api.reuse_decisions(h.summaries, h.endpoints)


def store_chosen(h: Harvest, decisions: DataFrame, output_dir: str) -> None:
    """Store the complete results, carried ones too, as results of the current run."""
    chosen = decisions.filter(F.col("action").isin("keep", "carry_over")).select(
        F.col("source_snapshot").alias("snapshot"), "endpoint")
    summaries = h.summaries.join(chosen, ["snapshot", "endpoint"], "left_semi")
    run = F.lit(current_run(h.responses) or run_stamp())
    write_store(_records(h, summaries).withColumn("snapshot", run), summaries.withColumn("snapshot", run), output_dir)


def _records(h: Harvest, summaries: DataFrame) -> DataFrame:
    """Records of the given results."""
    pages = h.kept.join(summaries.filter("status != 'failed'"), ["snapshot", "endpoint"], "left_semi")
    return api.stored_records(api.with_records(pages, h.responses), summaries)


def write_store(records: DataFrame, summaries: DataFrame, output_dir: str) -> None:
    """Write records and summaries as strict JSON, one folder per stored file name."""
    records.write.mode("overwrite").partitionBy("snapshot", "file_name").json(f"{output_dir}/records")
    (summaries.filter(F.col("status") != "failed").withColumn("file_name", api.store_name())
     .write.mode("overwrite").partitionBy("snapshot", "file_name").json(f"{output_dir}/summaries"))


def read_store(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored records and summaries back with explicit schemas."""
    records = spark.read.schema(RECORD_SCHEMA).json(f"{output_dir}/records")
    summaries = spark.read.schema(SUMMARY_SCHEMA).json(f"{output_dir}/summaries")
    return records, summaries


def record_store(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Store every non-failed result's records with its summary, then read them back."""
    h = _harvest(spark, folder)
    out = output_dir or fresh_dir(spark, "api-store")
    write_store(_records(h, h.summaries), h.summaries, out)
    records, _ = read_store(spark, out)
    return records.select("snapshot", "file_name", "position", "record", "status")


def harvest_api_run(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Whole API harvest: endpoints, reuse decisions, stored records of kept and
    carried results, and the endpoints still to fetch."""
    h = _harvest(spark, folder)
    decisions = api.reuse_decisions(h.summaries, h.endpoints).cache()
    out = output_dir or fresh_dir(spark, "api-run")
    store_chosen(h, decisions, out)
    decisions.filter(F.col("action").isin("refetch", "fetch")).select("endpoint", "action") \
        .write.mode("overwrite").parquet(f"{out}/to_fetch")
    s = h.summaries.select(F.col("snapshot").alias("result_snapshot"), "endpoint", "total_records",
                           "pages_downloaded", "status")
    return (decisions.join(h.endpoints.select("endpoint", "tag"), "endpoint")
            .withColumnRenamed("source_snapshot", "result_snapshot")
            .join(s, ["result_snapshot", "endpoint"], "left")
            .select("endpoint", "tag", "action",
                    F.when(F.col("action").isin("keep", "carry_over"), F.col("result_snapshot"))
                     .alias("result_snapshot"),
                    "total_records", "pages_downloaded", "status"))


def current_run(responses: DataFrame) -> str | None:
    """The unfinished (``tmp_``) run of the API source, if any."""
    return (responses.filter((F.col("source") == api.API_SOURCE)
                             & F.col("snapshot").startswith(UNFINISHED_PREFIX))
            .agg(F.max("snapshot")).first()[0])


def endpoint_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per eligible endpoint: newest complete run and how many runs ago it was, to schedule refetches."""
    responses = read_table(spark, folder, "responses")
    h = harvest_tables(responses)
    runs = responses.filter((F.col("source") == api.API_SOURCE) & F.col("endpoint").isNotNull()).select("snapshot")
    return api.endpoint_freshness(h.summaries, h.endpoints, runs)
