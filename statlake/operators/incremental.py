"""Resuming interrupted harvests: which datasets are already landed, and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.sources.snapshots import UNFINISHED_PREFIX

HEALTH_SOURCE = "health"


def name_prefixes(file_name: str = "file_name") -> F.Column:
    """Every prefix of a file name that ends in '_' (``a_b_c.csv`` gives ``a_`` and ``a_b_``).

    Matching a dataset name ``n`` against ``n_`` prefixes turns the
    starts-with test into an equi-join."""
    parts = F.split(F.col(file_name), "_", -1)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda i: F.when(F.size(parts) > 1,
                                        F.concat(F.array_join(F.slice(parts, 1, i), "_"), F.lit("_"))))


def run_verification(landed_files: DataFrame, names: DataFrame, source: str = HEALTH_SOURCE) -> DataFrame:
    """Per run and dataset name: whether the run verifies it and its matching file count.

    A run verifies a name when it holds at least one file ``<name>_*`` and every
    such ``.json`` file has status complete (a null status does not)."""
    files = (landed_files.filter(F.col("source") == source)
             .select("snapshot", "file_name", "status").dropDuplicates(["snapshot", "file_name", "status"]))
    keyed = files.select("snapshot", "file_name", "status", F.explode(name_prefixes()).alias("prefix")) \
        .filter(F.col("prefix").isNotNull())
    wanted = names.select(F.col("name"), F.concat("name", F.lit("_")).alias("prefix"))
    matched = keyed.join(wanted, "prefix")
    bad = F.col("file_name").endswith(".json") & ~F.coalesce(F.col("status") == "complete", F.lit(False))
    return (matched.groupBy("snapshot", "name")
            .agg(F.count_distinct("file_name").alias("n_files"), F.max(bad).alias("any_bad"))
            .withColumn("verifies", ~F.col("any_bad")).drop("any_bad"))


def verify(landed_files: DataFrame, names: DataFrame, source: str = HEALTH_SOURCE) -> DataFrame:
    """Per dataset name: present in the current or an earlier finished run, which
    run (current first, else the newest earlier one) and its file count."""
    per_run = run_verification(landed_files, names, source).filter("verifies")
    current = F.col("snapshot").startswith(UNFINISHED_PREFIX)
    best = per_run.groupBy("name").agg(
        F.max_by(F.struct("snapshot", "n_files"),
                 F.struct(current.alias("is_current"), F.col("snapshot"))).alias("b"))
    return (names.select("name").join(best, "name", "left")
            .select(F.col("name").alias("dataset_name"), F.col("b").isNotNull().alias("present"),
                    F.col("b.snapshot").alias("snapshot"),
                    F.coalesce(F.col("b.n_files"), F.lit(0)).cast("bigint").alias("n_files")))


def advance_ledger(old: DataFrame, verified: DataFrame) -> DataFrame:
    """New finished set: the old set plus the datasets found present."""
    old_names = old.select("dataset_name").distinct().withColumn("old", F.lit(True))
    found = verified.filter("present").select("dataset_name").distinct()
    return (old_names.join(found, "dataset_name", "full")
            .select("dataset_name", F.col("old").isNull().alias("newly_added")))


def replay_history(landed_files: DataFrame, ledger: DataFrame, names: DataFrame,
                   source: str = HEALTH_SOURCE) -> DataFrame:
    """The ledger after each earlier (finished) run, replayed in snapshot order.

    Each name's ``added_in`` is the first run whose ledger holds it; the ledger
    after run ``k`` is every name added in a run up to ``k``. Runs are few (one
    per harvest), so every name unfolds the runs from its first one on."""
    runs = (landed_files.filter((F.col("source") == source) & ~F.col("snapshot").startswith(UNFINISHED_PREFIX))
            .select("snapshot").distinct())
    first_run = runs.agg(F.min("snapshot").alias("first_run"))
    initial = ledger.join(first_run, ledger.snapshot == first_run.first_run).select(
        "dataset_name", F.col("first_run").alias("run"))
    verified = (run_verification(landed_files, names, source)
                .filter(F.col("verifies") & ~F.col("snapshot").startswith(UNFINISHED_PREFIX))
                .select(F.col("name").alias("dataset_name"), F.col("snapshot").alias("run")))
    added = initial.unionByName(verified).groupBy("dataset_name").agg(F.min("run").alias("added_in"))
    held = F.filter("_runs", lambda run: run >= F.col("added_in"))
    return (added.withColumn("_runs", runs.agg(F.collect_set("snapshot")).scalar())
            .select(F.explode(held).alias("snapshot"), "dataset_name", "added_in"))
