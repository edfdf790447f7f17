"""Harvest bookkeeping on small made-up landings: what is still to fetch, what is bundled, and the ledger."""

import json

import pytest
from statlake.operators import incremental as inc
from tests.conftest import data_dir
BASE = "https://dados.estatistica.example/api/v3/agregados"


def values_url(aggregate, variable, level):
    return f"{BASE}/{aggregate}/periodos/-100/variaveis/{variable}?localidades={level}"


def test_ledger_grows_by_datasets_found_complete(spark):
    files = spark.createDataFrame([("health", "1", "Flu_a.csv", None), ("health", "2", "Flu_b.json", "in_progress"), ("health", "2", "Flu_b.csv", None),
                                   ("health", "2", "Dengue_x.json", "complete"), ("health", "2", "Zika_x.json", None), ("health", "tmp_3", "Late_x.csv", None),
                                   ("series", "2", "Other_x.csv", None)], "source string, snapshot string, file_name string, status string")
    ledger = spark.createDataFrame([("1", "Old"), ("1", "Old")], "snapshot string, dataset_name string")
    names = spark.createDataFrame([(n,) for n in ("Flu", "Dengue", "Zika", "Late", "Other", "Fl")], "name string")
    verified = inc.verify(files, names)
    assert {r.dataset_name: r.snapshot for r in verified.collect() if r.present} == {"Flu": "1", "Dengue": "2", "Late": "tmp_3"}
    grown = {(r.dataset_name, r.newly_added) for r in inc.advance_ledger(ledger, verified).collect()}
    assert grown == {("Old", False), ("Flu", True), ("Dengue", True), ("Late", True)}
    history = {(r.snapshot, r.dataset_name, r.added_in) for r in inc.replay_history(files, ledger, names).collect()}
    assert history == {("1", "Old", "1"), ("2", "Old", "1"), ("1", "Flu", "1"), ("2", "Flu", "1"), ("2", "Dengue", "2")}


def test_portal_run_accounts_for_every_dataset(spark, tmp_path):
    from statlake.plans import portal
    folder = data_dir("odd")
    outcomes = {r.dataset_name: (r.outcome, r.n_files) for r in portal.harvest_portal_run(spark, folder, f"{tmp_path}/run").collect()}
    assert set(outcomes) == {r.name for r in portal.dedupe_datasets(spark, folder).collect()}
    pending = {r.name for r in portal.pending_datasets(spark, folder).collect()}
    assert pending == {name for name, (outcome, _) in outcomes.items() if outcome not in ("already_done", "verified")}
    planned = spark.read.parquet(f"{tmp_path}/run/plan").groupBy("dataset_name").count().collect()
    assert {r.dataset_name: r["count"] for r in planned} == {name: n for name, (_, n) in outcomes.items() if n}
    summary = {r.kind: r for r in portal.summarize_outcomes(spark, folder).collect()}["portal"]
    assert (summary.total, summary.failed) == (len(outcomes), sum(outcome == "failed" for outcome, _ in outcomes.values()))
