import datetime as dt
import json

from pyspark.sql import functions as F

from statlake.operators import api

T0 = dt.datetime(2024, 3, 1, 2, 0, 0)


def pages(spark, endpoint, bodies, limit_step=2, snapshot="20240301_020000", start_id=0):
    rows = [(start_id + i, "saude_api", snapshot, f"https://x/{endpoint}?offset={i * limit_step}", endpoint,
             i * limit_step, T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, source string, snapshot string, url string, "
                                       "endpoint string, page_offset long, fetched_at timestamp_ntz, body string")


def summary(spark, endpoint, bodies):
    p = api.page_records(api.landed_pages(pages(spark, endpoint, bodies)), limit=2)
    kept = api.trim_pages(p)
    eps = spark.createDataFrame([(endpoint, "s", "t")], "endpoint string, summary string, tag string")
    return api.summarize(kept, eps, limit=2).first()


def test_page_walks(spark):
    r = summary(spark, "/a", ["[1,2]", "[3]", "[4,5]"])
    assert (r["total_records"], r["pages_downloaded"], r["status"]) == (3, 2, "complete")
    r = summary(spark, "/b", ['{"z":[1,2],"a":[9]}', "[]"])
    assert (r["total_records"], r["pages_downloaded"], r["status"]) == (2, 2, "complete")
    r = summary(spark, "/c", ["[1,2]", None])
    assert (r["total_records"], r["pages_downloaded"], r["status"]) == (2, 2, "in_progress")
    r = summary(spark, "/d", ["[]"])
    assert (r["total_records"], r["pages_downloaded"], r["status"]) == (0, 1, "failed")


def test_envelopes(spark):
    # Made-up page bodies covering every envelope shape.
    bodies = ['[1,"1",{"a":2},null]', '{"z":[1,2],"a":[9]}', "{}", '{"x":5}', "7", "0", '""', '"s"', "true",
              "null", "not json", None, '{"k":"[1]"}']
    p = api.page_records(api.landed_pages(pages(spark, "/e", bodies, limit_step=100)), limit=100)
    recs = api.explode_records(p, ["page_offset"]).collect()
    by_page = {}
    for r in recs:
        by_page.setdefault(r["page_offset"] // 100, []).append(json.loads(r["record"]))
    assert by_page[0] == [1, "1", {"a": 2}, None]
    assert by_page[1] == [1, 2]
    assert by_page[4] == [7] and by_page[7] == ["s"] and by_page[8] == [True]
    for empty in (2, 5, 6, 9):
        assert empty not in by_page
    states = {r["page_offset"] // 100: r["page_state"] for r in p.collect()}
    assert states[3] == "failed" and states[10] == "failed" and states[11] == "failed" and states[12] == "failed"
    assert states[2] == "empty" and states[0] == "short"


def test_refetched_page_latest_wins(spark):
    base = pages(spark, "/f", ["[1]"])
    later = base.withColumn("response_id", F.lit(9)).withColumn("fetched_at", F.lit(T0 + dt.timedelta(hours=1))) \
        .withColumn("body", F.lit("[1,2,3]"))
    landed = api.landed_pages(base.unionByName(later).unionByName(base))
    assert [r["response_id"] for r in landed.collect()] == [9]


def test_extract_endpoints(spark):
    # A made-up OpenAPI document covering the eligibility rules.
    params = [{"name": "limit"}, {"name": "offset"}]
    spec = {"paths": {
        "/ok": {"get": {"summary": "S", "tags": ["T"], "parameters": params}},
        "/no-tags": {"get": {"parameters": params}},
        "/a/{id}": {"get": {"parameters": params}},
        "/post": {"post": {"parameters": params}},
        "/sec-empty": {"get": {"security": [], "parameters": params}},
        "/sec-null": {"get": {"security": None, "parameters": params}},
        "/only-limit": {"get": {"parameters": [{"name": "limit"}]}},
    }}
    df = spark.createDataFrame([(1, json.dumps(spec))], "response_id long, body string")
    got = {r["endpoint"]: (r["summary"], r["tag"], r["limit"]) for r in api.extract_endpoints(df).collect()}
    assert got == {"/ok": ("S", "T", 100), "/no-tags": ("", "Unknown", 100)}


def test_store_name_and_positions(spark):
    p = api.page_records(api.landed_pages(pages(spark, "/x/y", ["[1,2]", "[3]"])), limit=2)
    kept = api.trim_pages(p)
    eps = spark.createDataFrame([("/x/y", "s", "t")], "endpoint string, summary string, tag string")
    s = api.summarize(kept, eps, limit=2)
    rows = api.stored_records(kept, s).orderBy("position").collect()
    assert [r["file_name"] for r in rows] == ["x_y.json"] * 3
    assert [(r["position"], json.loads(r["record"])) for r in rows] == [(0, 1), (1, 2), (2, 3)]


def test_reuse_decisions(spark):
    rows = [("20240101_000000", "/a", "complete"), ("20240201_000000", "/a", "complete"),
            ("tmp_1", "/a", "in_progress"), ("20240101_000000", "/b", "complete"), ("tmp_1", "/c", "complete"),
            ("20240101_000000", "/d", "failed")]
    s = spark.createDataFrame(rows, "snapshot string, endpoint string, status string")
    eps = spark.createDataFrame([(e,) for e in "/a /b /c /d".split()], "endpoint string")
    got = {r["endpoint"]: (r["action"], r["source_snapshot"]) for r in api.reuse_decisions(s, eps).collect()}
    assert got == {"/a": ("refetch", None), "/b": ("carry_over", "20240101_000000"),
                   "/c": ("keep", "tmp_1"), "/d": ("fetch", None)}


def test_endpoint_freshness(spark):
    rows = [("20240101_000000", "/a", "complete"), ("20240201_000000", "/a", "failed"),
            ("tmp_1", "/a", "in_progress"), ("20240201_000000", "/b", "complete"), ("tmp_1", "/c", "complete"),
            ("20240101_000000", "/d", "failed"), (None, "/d", "complete")]
    s = spark.createDataFrame(rows, "snapshot string, endpoint string, status string")
    eps = spark.createDataFrame([(e, "t") for e in "/a /b /c /d /d".split()], "endpoint string, tag string")
    runs = s.select("snapshot").filter("snapshot is not null")
    got = {r["endpoint"]: (r["newest_complete"], r["runs_since"], r["n_runs"])
           for r in api.endpoint_freshness(s.filter("snapshot is not null"), eps, runs).collect()}
    assert got == {"/a": ("20240101_000000", 2, 3), "/b": ("20240201_000000", 1, 3),
                   "/c": ("tmp_1", 0, 3), "/d": (None, None, 3)}
