"""Disclosure-risk jobs over the vaccination microdata and the risk specifications."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from statlake.operators import release as rl
from statlake.operators import risk as rk
from statlake.operators.joins import caches_released, kept
from statlake.session import entries, fresh_dir
from statlake.sources import sinks
from statlake.sources.publishing import published
from statlake.sources.tables import read_table

QIDS = list(rk.VACCINATION_QIDS)
SENSITIVE = list(rk.VACCINATION_SENSITIVE)
GROUP = ["dataset"]


def read_microdata(spark: SparkSession, folder: str) -> DataFrame:
    """Only the dataset, QID and sensitive columns, as text and unchanged."""
    return read_table(spark, folder, "vaccinations").select(
        "dataset", *[F.col(c).cast("string").alias(c) for c in QIDS + SENSITIVE])


def prior_reidentification(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: record count ``n`` and prior re-identification ``1 / n``."""
    return rk.prior_reidentification(read_microdata(spark, folder), GROUP).select("dataset", "n", "prior_reid")


def prior_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and sensitive attribute: share of the most common value."""
    return rk.prior_inference(read_microdata(spark, folder), GROUP, SENSITIVE).select(
        "dataset", "attribute", "prior_ai")


def posterior_reidentification(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset with all seven QIDs known: classes and classes over records."""
    return rk.posterior(read_microdata(spark, folder), GROUP, QIDS, []).select("dataset", "n_classes", "posterior_reid")


def posterior_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and sensitive attribute with all seven QIDs known."""
    return rk.posterior(read_microdata(spark, folder), GROUP, QIDS, SENSITIVE).select("dataset", "attribute", "posterior_ai")


def _sweep(spark: SparkSession, folder: str, sizes: list[int] | None = None) -> DataFrame:
    subsets = rk.qid_subsets(QIDS, sizes)
    wide = rk.wide_sweep(read_microdata(spark, folder), GROUP, QIDS, SENSITIVE, subsets)
    return wide.select("dataset", "qids", "n_qids", "posterior_reid",
                       *[f"posterior_ai_{s}" for s in SENSITIVE])


def risk_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior risks for all 127 non-empty subsets of the seven QIDs, per dataset."""
    return _sweep(spark, folder)


def risk_sweep_by_size(spark: SparkSession, folder: str, sizes: list[int] | None = None) -> DataFrame:
    """The sweep restricted to subsets of the given sizes (default 1 and 2)."""
    return _sweep(spark, folder, sizes or [1, 2])


def approx_risk_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate posterior re-identification for all subsets in a single pass."""
    return rk.approx_reid_sweep(read_microdata(spark, folder), GROUP, QIDS, rk.qid_subsets(QIDS))


def riskiest_qid_subsets(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per dataset the ``top`` subsets by re-identification risk, smaller subsets first on ties."""
    sweep = _sweep(spark, folder)
    w = Window.partitionBy("dataset").orderBy(F.desc("posterior_reid"), "n_qids", "qids")
    return (sweep.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= top)
            .select("dataset", "rank", "qids", "n_qids", "posterior_reid"))


def risk_growth_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Worst and mean risk per number of known QIDs."""
    return (_sweep(spark, folder).groupBy("dataset", "n_qids")
            .agg(F.count(F.lit(1)).alias("n_subsets"), F.max("posterior_reid").alias("max_reid"),
                 F.avg("posterior_reid").alias("mean_reid"),
                 F.max("posterior_ai_co_vacina").alias("max_ai_co_vacina")))


# ------------------------------------------------------------------ whole job

RESULT_COLUMNS = ["spec_name", "path", "qids", "n_qids", "attribute", "posterior_reid", "posterior_ai",
                  "prior_reid", "prior_ai"]


@dataclass
class RiskAssessment:
    results: DataFrame
    report: list[dict] = field(default_factory=list)
    output_dir: str = ""


def _existing_results(spark: SparkSession, output_dir: str) -> set[str]:
    return {name.removeprefix("result_file=") for name in entries(spark, output_dir) if name.startswith("result_file=")}


def _fault(spec: Row, columns: list[str]) -> str | None:
    """Why a specification can't be measured, or None."""
    if not spec["path"]:
        return "empty path"
    unknown = sorted({*(spec["qids"] or []), *(spec["sensitive_attributes"] or [])} - set(columns))
    if unknown:
        return f"unknown columns: {', '.join(unknown)}"
    try:
        rk.qid_subsets(list(dict.fromkeys(spec["qids"] or [])))
    except rk.SubsetBudgetError as error:
        return str(error)
    return None


def _wanted(specs: DataFrame) -> DataFrame:
    """One row per specification, non-empty subset of its QIDs and sensitive attribute (null if it has none)."""
    mask = F.explode(F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), F.size("known")).cast("long") - 1))
    attributes = F.when(F.size("sensitive_attributes") > 0, F.array_distinct("sensitive_attributes")).otherwise(F.array(F.lit(None).cast("string")))
    subset = F.filter("known", lambda q, i: F.getbit(F.col("mask"), i) == 1)
    return (specs.withColumn("known", F.array_distinct("qids")).where(F.size("known") > 0)
            .select("name", "path", "known", attributes.alias("attributes"), mask.alias("mask"))
            .select(F.col("name").alias("spec_name"), "path", F.array_join(subset, ",").alias("qids"),
                    F.size(subset).cast("bigint").alias("n_qids"), F.explode("attributes").alias("attribute")))


def assess(spark: SparkSession, microdata: DataFrame, specs: DataFrame, output_dir: str) -> RiskAssessment:
    """Run every specification in ``spec_pos`` order and write one result per dataset.

    The spec table is a small control table read on the driver. Specs whose
    result already exists (from an earlier run, or an earlier spec with the
    same path) are skipped; one with an empty path, unknown columns or too many
    QIDs to enumerate fails alone. Specs sharing QID and attribute lists are
    measured together, over the records of their datasets only. Results go to
    ``results`` and what became of each spec to ``report`` in ``output_dir``.
    """
    done = _existing_results(spark, f"{output_dir}/results")
    report, todo = [], []
    for s in specs.orderBy("spec_pos").collect():
        fault = _fault(s, microdata.columns)
        if fault:
            status = "failed"
        elif f"{s['path']}_results.csv" in done:
            status, fault = "skipped", "result exists"
        else:
            status = "run"
            done.add(f"{s['path']}_results.csv")
            todo.append(s)
        report.append({"spec_name": s["name"], "path": s["path"], "status": status, "reason": fault})
    (spark.createDataFrame(report, "spec_name string, path string, status string, reason string")
     .write.mode("append").json(f"{output_dir}/report"))

    measured = spark.createDataFrame([], "path string, qids string, attribute string, posterior_reid double, posterior_ai double")
    def lists(s: Row) -> tuple[tuple[str, ...], tuple[str, ...]]:
        return tuple(dict.fromkeys(s["qids"] or [])), tuple(dict.fromkeys(s["sensitive_attributes"] or []))

    for (qids, sensitive), group in groupby(sorted(todo, key=lists), key=lists):
        if qids:
            rows = microdata.filter(F.col("dataset").isin([g["path"] for g in group]))
            measured = measured.unionByName(
                rk.sweep(rows, GROUP, list(qids), list(sensitive), rk.qid_subsets(qids))
                .select(F.col("dataset").alias("path"), "qids", "attribute", "posterior_reid", "posterior_ai"))
    scoped = microdata.filter(F.col("dataset").isin([s["path"] for s in todo]))
    priors = rk.prior_reidentification(scoped, GROUP).select(F.col("dataset").alias("path"), "prior_reid")
    prior_ai = (rk.prior_inference(scoped, GROUP, sorted({a for s in todo for a in lists(s)[1]}))
                .select(F.col("dataset").alias("path"), "attribute", "prior_ai"))

    wanted = _wanted(specs.filter(F.col("name").isin([s["name"] for s in todo]))).alias("w")
    same = ((F.col("w.path") == F.col("m.path")) & (F.col("w.qids") == F.col("m.qids"))
            & F.col("w.attribute").eqNullSafe(F.col("m.attribute")))
    result = (wanted.join(measured.alias("m"), same, "left").select("w.*", "posterior_reid", "posterior_ai")
              .join(priors, "path", "left").join(prior_ai, ["path", "attribute"], "left"))
    # One row per spec, subset and attribute: small, so it is cached for the
    # write and for the caller instead of being measured twice.
    result = result.select(RESULT_COLUMNS).cache()
    (result.withColumn("result_file", F.concat("path", F.lit("_results.csv")))
     .write.mode("append").partitionBy("result_file").option("header", True).csv(f"{output_dir}/results"))
    return RiskAssessment(result, report, output_dir)


def run_risk_assessment(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Whole disclosure-risk job: every spec's sweep with priors, one result file per dataset, and a report of the specs."""
    out = output_dir or fresh_dir(spark, "risk")
    return assess(spark, read_microdata(spark, folder), read_table(spark, folder, "risk_specs"), out).results


def greedy_risk_path(spark: SparkSession, folder: str) -> DataFrame:
    """Per specification, the order in which knowing one more QID exposes people most, and the risk after each step."""
    microdata = read_microdata(spark, folder)
    specs = read_table(spark, folder, "risk_specs").filter("path != ''").orderBy("spec_pos").collect()
    paths: dict[tuple, list] = {}
    for s in specs:
        qids = tuple(dict.fromkeys(s["qids"] or []))
        if (s["path"], qids) not in paths:
            paths[s["path"], qids] = rk.greedy_path(microdata.filter(F.col("dataset") == s["path"]), list(qids))
    rows = [(s["name"], step, *measures) for s in specs
            for step, measures in enumerate(paths[s["path"], tuple(dict.fromkeys(s["qids"] or []))], 1)]
    return spark.createDataFrame(rows, "spec_name string, step bigint, qid string, n_classes bigint, posterior_reid double")


AREA_QID = "co_municipio_paciente"


def risk_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and patient municipality, re-identification risk when the other six QIDs are known.

    Locates small-area disclosure hot spots: a municipality where few records
    share each combination of the remaining QIDs is riskier to release. A null
    municipality is an area of its own."""
    others = [q for q in QIDS if q != AREA_QID]
    return rk.reidentification_by_area(read_microdata(spark, folder), GROUP, AREA_QID, others).select(
        "dataset", F.col(AREA_QID).alias("municipality"), "n", "n_classes", "posterior_reid")


@caches_released()
def release_microdata(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Coarsen each dataset as little as possible until few records stand out, and withhold those that still do.

    Writes the released records without their id and date, and a report of the levels chosen, in the order
    of the QIDs, and the records withheld. A dataset that can't be made safe is reported with null levels.
    """
    records = read_table(spark, folder, "vaccinations").dropDuplicates(["record_id"]).select("dataset", *QIDS, *SENSITIVE)
    levels = rl.vaccination_levels()
    choices = rl.safe_levels(records, levels)
    with published(spark, output_dir or fresh_dir(spark, "released-microdata")) as out:
        judged = kept(rl.release(records, levels, choices))
        digits = 1 + max(map(len, levels.values()))
        chosen = F.transform(F.sequence(F.lit(len(QIDS) - 1), F.lit(0), F.lit(-1)), lambda place: F.floor(F.col("choice") / F.pow(F.lit(digits), place)) % digits)
        counts = judged.groupBy("dataset", "choice").agg(F.count_if("withheld").alias("n_withheld"))
        report = records.select("dataset").distinct().join(counts, "dataset", "left").select(
            "dataset", F.when(F.col("choice").isNotNull(), chosen).alias("levels"), "n_withheld")
        sinks.write_report(report, f"{out}/report")
        sinks.write_table(judged.filter("not withheld").select("dataset", *QIDS, *SENSITIVE), f"{out}/records")
    return spark.read.parquet(f"{out}/records")
