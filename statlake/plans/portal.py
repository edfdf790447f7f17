"""Health-portal jobs: datasets, resources, download plans, verification and ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import incremental as inc
from statlake.operators import portal as po
from statlake.session import fresh_dir
from statlake.sources import sinks
from statlake.sources.snapshots import land_snapshot, run_stamp
from statlake.sources.tables import read_table


@dataclass
class Portal:
    facts: DataFrame
    datasets: DataFrame
    deduped: DataFrame
    resources: DataFrame
    pages: DataFrame


def portal_tables(pages: DataFrame) -> Portal:
    # Pages are parsed once; the facts are cached because every later step reads them.
    facts = po.page_facts(pages).cache()
    datasets = po.extract_datasets(pages, facts)
    return Portal(facts, datasets, po.dedupe_datasets(datasets), po.extract_resources(facts),
                  po.resource_pages(facts))


def _portal(spark: SparkSession, folder: str) -> Portal:
    return portal_tables(read_table(spark, folder, "portal_pages"))


def extract_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset entries of the landed listing pages."""
    return _portal(spark, folder).datasets


def dedupe_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """First listing of each cleaned dataset name."""
    return _portal(spark, folder).deduped


def extract_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Resources of the landed dataset pages."""
    return _portal(spark, folder).resources


def _best(p: Portal) -> DataFrame:
    return po.best_resource(p.deduped, p.resources)


def best_resource(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's highest-priority resource by format."""
    return _best(_portal(spark, folder)).select("dataset_name", "res_pos", "resource_name", "format",
                                                "priority", "href")


def _file_links(p: Portal) -> tuple[DataFrame, DataFrame]:
    return po.resolve_file_links(po.with_best_page(_best(p), p.pages), p.resources, p.pages)


def _api_links(p: Portal) -> tuple[DataFrame, DataFrame]:
    return po.resolve_api_links(po.with_best_page(_best(p), p.pages), p.pages)


def resolve_file_links(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Planned file downloads of datasets whose best resource is a file; writes the failed datasets."""
    links, failed = _file_links(_portal(spark, folder))
    sinks.write_report(failed, output_dir or fresh_dir(spark, "file-links"))
    return links


def resolve_api_links(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Download targets of datasets whose best resource is an API; writes the failed datasets."""
    links, failed = _api_links(_portal(spark, folder))
    sinks.write_report(failed, output_dir or fresh_dir(spark, "api-links"))
    return links


def _verify(spark: SparkSession, folder: str, p: Portal) -> DataFrame:
    return inc.verify(read_table(spark, folder, "landed_files"), p.deduped.select("name"))


def verify_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Which listed datasets are already present in landed runs."""
    return _verify(spark, folder, _portal(spark, folder))


def pending_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Listed datasets neither in the ledger nor present in landed runs."""
    p = _portal(spark, folder)
    ledger = read_table(spark, folder, "portal_ledger").select(F.col("dataset_name").alias("name"))
    present = _verify(spark, folder, p).filter("present").select(F.col("dataset_name").alias("name"))
    return (p.deduped.join(ledger, "name", "left_anti").join(present, "name", "left_anti")
            .select("name", "url"))


def advance_ledger(spark: SparkSession, folder: str, output_dir: str | None = None,
                   snapshot: str | None = None) -> DataFrame:
    """The finished set after this run; written as a new ledger snapshot."""
    p = _portal(spark, folder)
    ledger = read_table(spark, folder, "portal_ledger")
    new = inc.advance_ledger(ledger, _verify(spark, folder, p)).cache()
    out = output_dir or fresh_dir(spark, "portal-ledger")
    land_snapshot(new.select("dataset_name"), out, "portal_ledger", snapshot or run_stamp())
    return new


def replay_ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after each earlier run, replayed in snapshot order."""
    p = _portal(spark, folder)
    return inc.replay_history(read_table(spark, folder, "landed_files"),
                              read_table(spark, folder, "portal_ledger"), p.deduped.select("name"))


def portal_outcomes(spark: SparkSession, folder: str, p: Portal) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcome and planned file count per listed dataset, with the file and API plans."""
    ledger = read_table(spark, folder, "portal_ledger").select(F.col("dataset_name").alias("name")) \
        .distinct().withColumn("in_ledger", F.lit(True))
    present = _verify(spark, folder, p).select(F.col("dataset_name").alias("name"), "present")
    best = po.with_best_page(_best(p), p.pages).select(F.col("dataset_name").alias("name"),
                                                       po.page_ok().alias("best_ok"))
    files, _ = _file_links(p)
    apis, _ = _api_links(p)
    n_files = (files.select("dataset_name", F.lit(1).alias("one"))
               .unionByName(apis.filter(F.col("kind") == "api").select("dataset_name", F.lit(1).alias("one")))
               .groupBy(F.col("dataset_name").alias("name")).agg(F.count(F.lit(1)).alias("n")))
    open_api = apis.filter(F.col("kind") == "open_api").select(F.col("dataset_name").alias("name"),
                                                               F.lit(True).alias("is_open"))
    j = (p.deduped.select("name").join(ledger, "name", "left").join(present, "name", "left")
         .join(best, "name", "left").join(open_api, "name", "left").join(n_files, "name", "left"))
    outcome = (F.when(F.col("in_ledger"), "already_done")
               .when(F.col("present"), "verified")
               .when(~F.coalesce(F.col("best_ok"), F.lit(False)), "failed")
               .when(F.col("is_open"), "open_api")
               .otherwise("planned"))
    result = j.select(F.col("name").alias("dataset_name"), outcome.alias("outcome"),
                      F.when(outcome == "planned", F.coalesce("n", F.lit(0))).otherwise(F.lit(0))
                      .cast("bigint").alias("n_files"))
    return result, files, apis


def failed_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets that the portal job can't plan, and whether the resource, its page or the link is missing."""
    p = _portal(spark, folder)
    failed = portal_outcomes(spark, folder, p)[0].filter("outcome = 'failed'").select("dataset_name")
    best = po.with_best_page(_best(p), p.pages).select("dataset_name", "format", "has_button")
    reason = F.when(F.col("format").isNull(), "no_resource").when(F.col("has_button").isNull(), "no_page").otherwise("no_link")
    return failed.join(best, "dataset_name", "left").select("dataset_name", reason.alias("reason"))


def harvest_portal_run(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Whole portal job: outcome and planned file count per listed dataset. The
    download plan, the outcomes and the advanced ledger are written for the run."""
    p = _portal(spark, folder)
    result, files, apis = portal_outcomes(spark, folder, p)
    result = result.cache()
    out = output_dir or fresh_dir(spark, "portal-run")
    planned = result.filter(F.col("outcome") == "planned").select("dataset_name")
    plan = (files.select("dataset_name", "file_name", "url", F.lit("file").alias("kind"))
            .unionByName(apis.filter(F.col("kind") == "api").select("dataset_name", "file_name", "url",
                                                                    F.lit("api").alias("kind")))
            .join(planned, "dataset_name", "left_semi"))
    plan.write.mode("overwrite").parquet(f"{out}/plan")
    result.write.mode("overwrite").parquet(f"{out}/outcomes")
    sinks.write_report(result.groupBy("outcome").agg(F.count(F.lit(1)).alias("datasets"), F.sum("n_files").alias("files")), f"{out}/summary")
    new_ledger = inc.advance_ledger(read_table(spark, folder, "portal_ledger"), _verify(spark, folder, p))
    land_snapshot(new_ledger.select("dataset_name"), f"{out}/ledger", "portal_ledger", run_stamp())
    return result


def summarize_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Total, succeeded and failed items of the current run, for the portal and the API."""
    from statlake.plans.api import reuse_complete_runs
    portal = portal_outcomes(spark, folder, _portal(spark, folder))[0].select(
        F.lit("portal").alias("kind"), (F.col("outcome") != "failed").alias("ok"))
    api = reuse_complete_runs(spark, folder).select(
        F.lit("api").alias("kind"), F.col("action").isin("keep", "carry_over").alias("ok"))
    return (portal.unionByName(api).groupBy("kind")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("succeeded"),
                 F.count_if(~F.col("ok")).alias("failed")))


def ledger_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger names no listing page shows any more, with the run that added them, to prune retired datasets."""
    p = _portal(spark, folder)
    return po.ledger_drift(read_table(spark, folder, "portal_ledger"), p.deduped.select("name"))
