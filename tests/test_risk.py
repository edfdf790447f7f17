import itertools
import random
import re
from collections import Counter

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statlake.operators import release as rl
from statlake.plans import risk as plans
from statlake.sources.publishing import current

QIDS = ["sex", "age"]
ROWS = [("d", "F", "30", "flu"), ("d", "F", "30", "flu"), ("d", "F", "30", "cold"), ("d", "F", "40", "cold"),
        ("d", "M", "30", "flu"), ("d", "M", "40", "none"), ("d", "M", "40", "none"), ("d", "M", None, "flu")]
SCHEMA = "dataset string, sex string, age string, dx string"


def brute_force(rows, qids, subset, attr_index):
    """Reference measures computed directly in Python."""
    idx = [qids.index(q) for q in subset]
    classes = Counter(tuple(r[1 + i] for i in idx) for r in rows)
    by_value = Counter((tuple(r[1 + i] for i in idx), r[attr_index]) for r in rows)
    top = {}
    for (cls, _), c in by_value.items():
        top[cls] = max(top.get(cls, 0), c)
    n = len(rows)
    return len(classes) / n, sum(top.values()) / n


values = st.sampled_from(["a", "b", " b", None])


def plan_nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from plan_nodes(plan.children().apply(i))


def test_assessed_records_are_not_multiplied_by_subsets(spark, tmp_path):
    specs = spark.createDataFrame([("good", "d", QIDS, ["dx"], 1)], "name string, path string, qids array<string>, sensitive_attributes array<string>, spec_pos long")
    found = plans.assess(spark, spark.createDataFrame(ROWS, SCHEMA), specs, f"{tmp_path}/out").results
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" in plan and not re.search(r"Generate.*_subset", plan)


def test_one_bad_specification_fails_alone(spark, tmp_path):
    wide = [f"q{i}" for i in range(20)]
    df = spark.createDataFrame(ROWS, SCHEMA).select("*", *[F.lit("x").alias(q) for q in wide])
    specs = spark.createDataFrame([("wide", "d", wide, ["dx"], 1), ("none", "", QIDS, ["dx"], 2), ("odd", "d", ["shoe"], [], 3),
                                   ("good", "d", QIDS, ["dx"], 4), ("again", "d", QIDS, [], 5), ("gone", "e", ["sex"], [], 6)],
                                  "name string, path string, qids array<string>, sensitive_attributes array<string>, spec_pos long")
    found = plans.assess(spark, df, specs, f"{tmp_path}/out")
    got = {(r.spec_name, r.qids, r.attribute): (r.posterior_reid, r.posterior_ai, r.prior_reid, r.prior_ai) for r in found.results.collect()}
    assert got == {("good", "sex", "dx"): (0.25, 0.5, 0.125, 0.5), ("good", "age", "dx"): (0.375, 0.75, 0.125, 0.5),
                   ("good", "sex,age", "dx"): (0.625, 0.875, 0.125, 0.5), ("gone", "sex", None): (None, None, None, None)}
    report = {r.spec_name: r.status for r in spark.read.json(f"{tmp_path}/out/report").collect()}
    assert report == {"wide": "failed", "none": "failed", "odd": "failed", "good": "run", "again": "skipped", "gone": "run"}
    again = plans.assess(spark, df, specs, f"{tmp_path}/out")
    assert again.results.count() == 0 and [r["status"] for r in again.report] == ["failed"] * 3 + ["skipped"] * 3


def test_choices_finer_than_an_unsafe_one_are_not_measured(spark, monkeypatch):
    records = spark.range(40).select(F.lit("d").alias("dataset"), F.col("id").cast("string").alias("a"), *[F.lit("x").alias(q) for q in "bcd"])
    measured, plain = [], rl._with_class
    monkeypatch.setattr(rl, "_with_class", lambda rows, *args: measured.extend(r.choice for r in rows.select("choice").distinct().collect()) or plain(rows, *args))
    assert rl.safe_levels(records, {q: [F.col(q)] for q in "abcd"}) == {"d": 8}
    assert [choice for choice in measured if choice < 8] == [7], "everyone has a value of their own in a"
