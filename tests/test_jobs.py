"""Whole jobs: what they leave in their output folder, and their laws on the small table copy with odd rows."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from statlake.operators import series as se
from statlake.operators.doses import dose_places
from statlake.plans import api, doses, failures, readings, risk, series
from statlake.sources.publishing import current, published
from statlake.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def slice_names(folder):
    return {p.name.removeprefix("file_name=") for p in folder.glob("file_name=*")}


def output(spark, folder):
    """Where the newest output of a job lies."""
    return Path(current(spark, str(folder)))


def manifest(folder):
    return json.loads(next(folder.glob("part-*")).read_text())


def test_repair_replaces_files_and_manifest(spark, odd, tmp_path):
    series.write_observations(spark, odd, f"{tmp_path}/out")
    before = slice_names(output(spark, tmp_path / "out") / "observations")
    inputs = {r.input_file for r in series.repair_published_output(spark, odd, f"{tmp_path}/out").collect()}
    survivors = {r.file_name for r in series.drop_unresolved_files(spark, odd, f"{tmp_path}/dropped").collect()}
    assert inputs <= survivors and slice_names(output(spark, tmp_path / "out") / "observations") == survivors < before
    assert set(manifest(output(spark, tmp_path / "out") / "manifest")["inputFiles"]) == inputs
    assert set(manifest(output(spark, tmp_path / "dropped") / "manifest")["inputFiles"]) == survivors


def test_complete_results_land_in_the_current_run(spark, odd, tmp_path):
    decisions = api.reuse_complete_runs(spark, odd, f"{tmp_path}/store").collect()
    chosen = {(r.source_snapshot, r.endpoint) for r in decisions if r.action in ("keep", "carry_over")}
    assert any(r.action == "carry_over" for r in decisions)
    records, summaries = api.read_store(spark, f"{tmp_path}/store")
    found = summaries.collect()
    assert {r.endpoint for r in found} == {endpoint for _, endpoint in chosen}
    assert {r.snapshot for r in found} == {api.current_run(read_table(spark, odd, "responses"))}
    assert records.count() == sum(r.total_records for r in found)


def test_rejected_readings_are_reported(spark, tmp_path):
    # Made-up readings: the second file has a time with an extra field.
    rows = [("a.csv", "p", "2023-1-5-7-3", 1.0), ("b.csv", "p", "2023-1-5-7-3", 1.0), ("b.csv", "p", "2023-1-5-7-3-9", 2.0)]
    spark.createDataFrame(rows, "file_name string, place_id string, obs_date string, reading double").write.parquet(f"{tmp_path}/station_readings.parquet")
    good = readings.canonicalize_readings(spark, str(tmp_path), f"{tmp_path}/bad").collect()
    assert [r.file_name for r in good] == ["a.csv"]
    assert [(r.file_name, r.n_invalid) for r in spark.read.json(f"{tmp_path}/bad").collect()] == [("b.csv", 1)]


def test_landing_leaves_no_unfinished_run(spark, odd, tmp_path):
    found = series.land_run(spark, odd, "20990101_000000", f"{tmp_path}/runs").collect()
    for table in ("responses", "landed_files"):
        rows = read_table(spark, odd, table)
        assert sum(r.n_rows for r in found if r.table_name == table) == rows.count()
        unfinished = rows.filter(F.col("snapshot").startswith("tmp_")).count()
        assert sum(r.n_rows for r in found if r.table_name == table and r.snapshot == "20990101_000000") == unfinished
    assert not any(r.snapshot.startswith("tmp_") for r in found)


def test_changed_points(spark):
    nan = float("nan")
    schema = "code string, snapshot string, line_no long, valdata string, valvalor double, nivnome string, tercodigo string"
    lines = [("a", "1", 1, "2020-01-01T00", 1.0, None, None), ("a", "2", 1, "2020-01-01T00", 1.0, None, None),
             ("a", "2", 2, "2020-01-01T09", 2.0, None, None),  # the later line of a day counts
             ("a", "1", 3, "2020-01-02", nan, None, "0"), ("a", "2", 3, "2020-01-02", nan, None, "0"),
             ("a", "1", 4, "2020-01-03", 5.0, "x", "0"), ("a", "2", 5, None, None, "x", "0")]
    rows = spark.createDataFrame(lines, schema)
    got = {(r.date, r.change, r.old_value, r.new_value) for r in se.changed_points(rows, "2", "1").collect()}
    assert got == {("2020-01-01", "revised", 1.0, 2.0), ("2020-01-03", "removed", 5.0, None), (None, "added", None, None)}
    assert {r.change for r in se.changed_points(rows, "1", None).collect()} == {"added"}
    assert se.changed_points(rows.filter("snapshot = '1'").unionByName(rows.filter("snapshot = '1'").withColumn("snapshot", F.lit("2"))),
                             "2", "1").count() == 0


def test_greedy_path_ends_at_the_risk_of_all_attributes(spark, odd):
    steps = risk.greedy_risk_path(spark, odd).collect()
    whole = {r.posterior_reid for r in risk.posterior_reidentification(spark, odd).collect()}
    assert steps and {r.posterior_reid for r in steps if r.step == len(risk.QIDS)} <= whole


def test_monthly_doses_add_up(spark, odd, tmp_path):
    found = doses.process_vaccinations_run(spark, odd, f"{tmp_path}/out")
    keys = [(r.level, r.local_code, r.month, r.co_vacina) for r in found.collect()]
    assert len(keys) == len(set(keys))
    totals = {r.level: r.n for r in found.groupBy("level").agg(F.sum("n_doses").alias("n")).collect()}
    assert totals["Country"] == read_table(spark, odd, "vaccinations").select("record_id").distinct().count()
    assert totals["City"] == totals["AdministrativeArea1"] <= totals["Country"]
    assert slice_names(tmp_path / "out/observations") == set(manifest(tmp_path / "out/manifest")["inputFiles"]) == {f"{x}.csv" for x in doses.LEVELS}


def test_dose_places_need_one_match(spark):
    # Made-up towns: two share a name, one has two place IDs.
    schema = "collection string, id long, nome string"
    towns = spark.createDataFrame([("municipios", 1100011, "Alta"), ("municipios", 1100022, "Alta"), ("municipios", 1100033, "Boa"),
                                   ("municipios", 1100044, "Cruz")], schema)
    ids = spark.createDataFrame([("state", "11", "Q1"), ("city", "Alta", "Q2"), ("city", "Boa", "Q3"), ("city", "BOA", "Q4"), ("city", "Cruz", "Q5"),
                                 ("city", "Cruz", "Q5")], "kind string, local_key string, place_id string")
    got = {(r.code, r.town_entity, r.state_entity) for r in dose_places(towns, ids).collect()}
    assert got == {("110001", None, "Q1"), ("110002", None, "Q1"), ("110003", None, "Q1"), ("110004", "Q5", "Q1")}


def test_failures_are_reported_once(spark, odd, tmp_path):
    rows = failures.report_failures(spark, odd, f"{tmp_path}/report").collect()
    assert len({(r.area, r.item, r.detail) for r in rows}) == len(rows)
    assert {"series", "labels", "risk"} <= {r.area for r in rows}


def test_store_keeps_the_last_line_of_each_point(spark):
    # Made-up lines of one series; line 3 was landed twice.
    rows = spark.createDataFrame([("a", "BRA", "2020-01-01", 1, 1.0, "Country"), ("a", "BRA", "2020-01-01", 3, float("nan"), "Country"),
                                  ("a", "BRA", "2020-01-01", 3, float("nan"), "Country"), ("a", "Q1", "2020-01-01", 2, 5.0, "Estados")],
                                 "code string, entity string, date string, line_no long, value double, level string")
    entries = spark.createDataFrame([("a", "v", "https://u.example")], "code string, variable string, source_url string")
    stored = se.current_observations(rows, entries)
    got = {(r.entity, r.entity_type, str(r.value), r.n_lines, r.variable, r.provenance) for r in stored.collect()}
    assert not re.search(r"hashpartitioning\([^)]*line_no#", stored._jdf.queryExecution().executedPlan().toString())
    assert got == {("BRA", "Country", "nan", 2, "v", "https://u.example"), ("Q1", "AdministrativeArea1", "5.0", 1, "v", "https://u.example")}


def test_store_leaves_out_uncertain_places_and_reports_them(spark, odd, tmp_path):
    first = series.load_observation_store(spark, odd, f"{tmp_path}/store").collect()
    assert len({(r.code, r.entity, r.date) for r in first}) == len(first) > 0
    left_out = spark.read.json(str(output(spark, tmp_path / "store") / "ambiguous"))
    assert {r.reason for r in left_out.select("reason").distinct().collect()} == {"national_row_with_territory", "ambiguous_municipality"}
    points = {(r.code, r.level, r.entity, r.date) for r in series.harmonize_series_by_level(spark, odd).collect()}
    lost = {(r.code, r.entity, r.date) for r in left_out.collect()}
    assert {(c, e, d) for c, _, e, d in points} == {(r.code, r.entity, r.date) for r in first} | lost
    again = series.load_observation_store(spark, odd, f"{tmp_path}/store").collect()
    assert sorted(map(str, again)) == sorted(map(str, first))


def test_daily_means_are_written_per_file(spark, tmp_path):
    # Made-up readings: two on one day, one missing, and a day without any.
    rows = [("a.csv", "p", "2023-01-05-07-03", 1.0), ("a.csv", "p", "2023-01-05-09-00", 2.005), ("a.csv", "p", "2023-01-05-10-00", None),
            ("a.csv", "q", "2023-01-04-00-00", None), ("b.csv", "p", "2023-01-06-00-00", 4.0)]
    spark.createDataFrame(rows, "file_name string, place_id string, obs_date string, reading double").write.parquet(f"{tmp_path}/station_readings.parquet")
    readings.daily_mean_run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    written = {name: "".join(p.read_text() for p in (tmp_path / "out/processed").glob(f"file_name={name}/part-*")).splitlines()
               for name in slice_names(tmp_path / "out/processed")}
    assert written == {"a_processed.csv": ["place_id,date,mean", "p,2023-01-05,1.5", "q,2023-01-04,"],
                       "b_processed.csv": ["place_id,date,mean", "p,2023-01-06,4.0"]}


def test_series_lines_come_from_readable_files(spark, odd):
    lines, files = series.read_series_with_files(spark, odd)
    readable = {r.code for r in files.collect()}
    latest = se.latest_run(read_table(spark, odd, "landed_files"))
    landed = read_table(spark, odd, "series_rows").filter(F.col("snapshot") == latest).select(F.regexp_extract("file_name", "values/(.+).csv", 1).alias("code"))
    assert lines.count() == landed.filter(F.col("code").isin(list(readable))).count() > 0
    typed = {r.input_file for r in series.prune_untyped_inputs(spark, odd).collect()}
    kept = {r.file_name for r in series.split_by_level(spark, odd).collect() if r.supported}
    assert kept <= typed


def test_unfinished_series_runs_are_only_inspected(spark, odd, tmp_path):
    before = sorted(map(str, series.series_slice_coverage(spark, odd).collect()))
    for name in ("landed_files", "series_rows", "series_catalog", "series_themes", "localities", "place_ids"):
        table = read_table(spark, odd, name)
        if name in ("landed_files", "series_rows"):  # a made-up run that is still being landed, with one file
            run = table.filter(F.col("file_name").startswith("values/") & (F.col("snapshot") == se.latest_run(read_table(spark, odd, "landed_files"))))
            first = F.col("file_name") == run.agg(F.min("file_name")).first()[0]
            table = table.unionByName(run.filter(first).withColumn("snapshot", F.lit("tmp_1")))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(map(str, series.series_slice_coverage(spark, str(tmp_path)).collect())) == before
    assert series.profile_levels(spark, str(tmp_path)).count() <= 1 < series.profile_levels(spark, odd).count()


def test_a_job_that_fails_midway_leaves_the_old_output(spark, odd, tmp_path, monkeypatch):
    series.process_series_run(spark, odd, f"{tmp_path}/out")
    before = output(spark, tmp_path / "out")
    found = manifest(before / "manifest"), slice_names(before / "observations")
    monkeypatch.setattr(series.sinks, "write_json_document", lambda *_: 1 / 0)  # the last step fails
    with pytest.raises(ZeroDivisionError):
        series.process_series_run(spark, odd, f"{tmp_path}/out")
    assert len(list((tmp_path / "out/versions").iterdir())) == 2 and output(spark, tmp_path / "out") == before
    assert found == (manifest(before / "manifest"), slice_names(before / "observations"))


def test_nothing_is_current_before_the_first_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current(spark, str(tmp_path))
    for i in range(2):
        with published(spark, str(tmp_path)) as out:
            spark.range(i).write.parquet(f"{out}/t")
    assert spark.read.parquet(f"{current(spark, str(tmp_path))}/t").count() == 1
