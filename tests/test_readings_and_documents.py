import datetime as dt
import json

import pytest

from statlake.functions.json_merge import deep_merge
from statlake.operators import readings as rd


def test_daily_mean_worked_case(spark):
    rows = [("f.csv", "A", "2020-01-02-03-04", 0.0), ("f.csv", "A", "2020-01-02-23-59", 0.25),
            ("f.csv", "A", "2020-01-02-12-00", float("nan")), ("f.csv", "B", "2020-01-02-00-00", None),
            ("f.csv", None, "2020-01-02-00-00", 5.0), ("g.csv", "C", "2020-1-2-3-4", 1.0),
            ("bad.csv", "D", "2020-01-02-00-00", 1.0), ("bad.csv", "D", "2020-01-02-00-00-07", 1.0)]
    df = spark.createDataFrame(rows, "file_name string, place_id string, obs_date string, reading double")
    good, bad = rd.canonicalize(df)
    assert [r["file_name"] for r in bad.collect()] == ["bad.csv"]
    got = {(r["file_name"], r["place_id"]): (r["date"], r["mean"]) for r in rd.daily_mean(good).collect()}
    day = dt.date(2020, 1, 2)
    assert got == {("f.csv", "A"): (day, 0.12), ("f.csv", "B"): (day, None), ("g.csv", "C"): (day, 1.0)}


@pytest.mark.parametrize("value, rounded", [(0.125, 0.12), (2.675, 2.68), (1.015, 1.01), (1.005, 1.0),
                                            (0.545, 0.55), (0.575, 0.57)])
def test_rounding(spark, value, rounded):
    from pyspark.sql import functions as F
    got = spark.createDataFrame([(value,)], "v double").select(rd.round_half_even(F.col("v"))).first()[0]
    assert got == rounded


def test_partials_give_the_same_mean(spark):
    rows = [("f", "A", dt.date(2023, 1, 1), float(v)) for v in range(10)] + [("f", "A", dt.date(2023, 1, 1), None)]
    df = spark.createDataFrame(rows, "file_name string, place_id string, date date, reading double")
    halves = rd.daily_partials(df.limit(5)).unionByName(rd.daily_partials(df.subtract(df.limit(5))))
    assert rd.mean_from_partials(halves).first()["mean"] == rd.daily_mean(df).first()["mean"] == 4.5


@pytest.mark.parametrize("left, right, merged", [
    ({"a": {"x": 1, "y": 2}}, {"a": {"y": 3}}, {"a": {"x": 1, "y": 3}}),
    ({"a": [1, 2]}, {"a": [3]}, {"a": [3]}),
    ({"a": {"x": 1}}, {"a": None}, {"a": None}),
    ({"a": {"x": 1}}, {"a": {}}, {"a": {"x": 1}}),
    ({"a": 1}, {"a": {}}, {"a": {}}),
])
def test_deep_merge_cases(left, right, merged):
    assert deep_merge(left, right) == merged
    assert deep_merge(left, left) == left and deep_merge(left, {}) == left


def census(spark, rows):
    return spark.createDataFrame(
        [(i, s, u, dt.datetime(2024, 3, 1), b, k, a) for i, (s, u, b, k, a) in enumerate(rows)],
        "response_id long, snapshot string, url string, fetched_at timestamp, body string, kind string, "
        "aggregate_id string")
