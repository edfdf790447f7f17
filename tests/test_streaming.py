"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

import os
import shutil

from statlake.operators import readings as rd
from statlake.streaming import incremental as inc

from .conftest import data_dir
from .helpers import as_bag


def _split_table(spark, source, name, target, parts):
    """Copy one landed table into a folder of several Parquet files (arrival order)."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    df.repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_daily_mean_stream_survives_restart(spark, tmp_path):
    landed = str(tmp_path / "landed")
    _split_table(spark, data_dir("odd"), "station_readings", landed, 4)
    work = str(tmp_path / "work")
    schema = spark.read.parquet(f"{landed}/station_readings.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        f"{landed}/station_readings.parquet")
    # First run: only the files present now; later files arrive after a stop.
    files = sorted(f for f in os.listdir(f"{landed}/station_readings.parquet") if f.endswith(".parquet"))
    held = str(tmp_path / "held")
    os.makedirs(held)
    for f in files[2:]:
        shutil.move(f"{landed}/station_readings.parquet/{f}", f"{held}/{f}")
    inc.stream_means(spark, stream, work)
    for f in files[2:]:
        shutil.move(f"{held}/{f}", f"{landed}/station_readings.parquet/{f}")
    again = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        f"{landed}/station_readings.parquet")
    got = inc.stream_means(spark, again, work).collect()
    good, _ = rd.canonicalize(spark.read.parquet(f"{data_dir('odd')}/station_readings.parquet"))
    want = {tuple(r[:3]): r[3] for r in rd.daily_mean(good).collect()}
    assert len(got) == len(want)
    for r in got:
        w = want[tuple(r[:3])]
        assert (w is None and r[3] is None) or abs(w - r[3]) <= 0.01 + 1e-9


def test_series_stream_equals_batch(spark, tmp_path):
    from statlake.plans.series import harmonize_series
    folder = data_dir("sf0.001")
    got = inc.stream_series_observations(spark, folder, str(tmp_path / "w")).collect()
    assert as_bag(got) == as_bag(harmonize_series(spark, folder).collect())


def test_series_stream_in_several_batches_equals_batch(spark, tmp_path):
    from statlake.plans.series import harmonize_series
    landed, folder = str(tmp_path / "landed"), data_dir("odd")
    _split_table(spark, folder, "series_rows", landed, 3)
    for name in ("landed_files", "series_catalog", "series_themes", "localities", "place_ids"):
        os.symlink(f"{folder}/{name}.parquet", f"{landed}/{name}.parquet")
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    got = inc.stream_series_observations(spark, landed, str(tmp_path / "w")).collect()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    assert as_bag(got) == as_bag(harmonize_series(spark, folder).collect())


def test_streams_store_files_by_batch_not_by_key(spark, tmp_path):
    for stream, name in ((inc.stream_series_observations, "series"), (inc.stream_api_records, "api")):
        stream(spark, data_dir("sf0.001"), str(tmp_path / name))
        folders = [d for d, _, files in os.walk(tmp_path / name) if any(f.endswith(".parquet") for f in files)]
        assert 0 < len(folders) <= 2, "many series or endpoints must not mean many small files"


def test_api_stream_in_several_batches_equals_kept_pages(spark, tmp_path):
    folder, landed = data_dir("odd"), str(tmp_path / "landed")
    _split_table(spark, folder, "responses", landed, 3)
    got = inc.stream_api_records(spark, landed, str(tmp_path / "several")).collect()
    assert got and as_bag(got) == as_bag(inc.stream_api_records(spark, folder, str(tmp_path / "one")).collect())


def test_small_files_share_a_batch(spark, tmp_path):
    landed, work = str(tmp_path / "landed"), str(tmp_path / "work")
    _split_table(spark, data_dir("odd"), "responses", landed, 5)
    assert inc.stream_api_records(spark, landed, work).count() > 0
    assert [d for d in os.listdir(f"{work}/pages") if d.startswith("batch_id=")] == ["batch_id=0"]
    files = inc.table_stream(spark, landed, "responses", bytes_per_batch=1)
    inc.stream_records(spark, files, f"{work}/single")
    assert len([d for d in os.listdir(f"{work}/single/pages") if d.startswith("batch_id=")]) == 5


def test_api_stream_equals_kept_pages(spark, tmp_path):
    from statlake.plans.api import _harvest
    from statlake.operators import api
    folder = data_dir("odd")
    got = inc.stream_api_records(spark, folder, str(tmp_path / "w")).collect()
    harvest = _harvest(spark, folder)
    kept = api.with_records(harvest.kept, harvest.responses)
    want = api.explode_records(kept, ["response_id", "snapshot", "endpoint", "page_offset"]).collect()
    assert as_bag(got) == as_bag(want)
