"""Published files read back whole, and finished work is found on any file system."""

from pyspark.sql import functions as F

from statlake.functions import html, text
from statlake.sources import sinks
from statlake.streaming import incremental


def test_every_part_of_a_slice_has_its_header(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit("big.csv").alias("file_name"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("v"))
    headers = spark.createDataFrame([("big.csv", "number"), ("none.csv", "nothing")], "file_name string, header string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the slice in several parts
    try:
        sinks.write_sliced_csv(rows, headers, f"{tmp_path}/out", [F.col("v")])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(list((tmp_path / "out/file_name=big.csv").glob("part-*"))) > 1
    back = spark.read.csv(f"{tmp_path}/out/file_name=big.csv", header=True)
    assert back.columns == ["number"] and back.count() == back.distinct().count() == 20_000
    assert spark.read.csv(f"{tmp_path}/out/file_name=none.csv", header=True).columns == ["nothing"]


def test_late_failed_page_empties_the_endpoint(spark, tmp_path):
    # Made-up landed pages: the page at offset 100 arrives first, then a failed one at offset 0.
    schema = "response_id long, source string, snapshot string, url string, endpoint string, page_offset long, fetched_at timestamp_ntz, body string"
    pages = [(2, "saude_api", "20240101_000000", "u", "/a", 100, None, '[{"x": 1}]'), (1, "saude_api", "20240101_000000", "u", "/a", 0, None, None)]
    for page in pages:
        spark.createDataFrame([page], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        found = incremental.stream_records(spark, stream, f"{tmp_path}/work").count()
    assert found == 0


def test_codes_keep_leading_zeros(spark, tmp_path):
    spark.createDataFrame([("a", "007")], "x string, code string").write.partitionBy("code").parquet(f"{tmp_path}/out")
    assert incremental.read_output(spark, f"{tmp_path}/out", ["code"], "x string, code string").first().code == "007"


def test_deeply_nested_page_is_read():
    builder = html._TreeBuilder()
    builder.feed("<div>" * 5000 + "deep" + "</div>" * 10 + "<p>end</p>")
    assert builder.root.text() == "deepend" and sum(1 for _ in builder.root.elements()) == 5001


def test_folding_covers_later_scripts(spark):
    row = spark.createDataFrame([("が", "が")], "a string, b string").select(text.fold_accents("a").alias("a"), text.fold_accents("b").alias("b")).first()
    assert row.a == row.b == "か"


def test_rows_of_sliced_csv_are_shuffled_once(spark):
    rows = spark.createDataFrame([("a.csv", 1, "x"), ("b.csv", 2, "y")], "file_name string, line_no long, value string")
    headers = spark.createDataFrame([("a.csv", "v"), ("b.csv", "v")], "file_name string, header string")
    text = sinks._sliced_text(rows, headers, [F.col("value")], "line_no")
    assert "SortMergeJoin" not in text._jdf.queryExecution().executedPlan().toString()
    assert sorted(line for r in text.collect() for line in r.value.split("\n") if line != "v") == ["x", "y"]


def test_text_of_sliced_csv_is_made_after_the_shuffle(spark):
    rows = spark.createDataFrame([("a.csv", 2, "y"), ("a.csv", 1, "x"), ("a.csv", 1, None)], "file_name string, line_no long, value string")
    headers = spark.createDataFrame([("a.csv", "v"), ("none.csv", "w")], "file_name string, header string")
    text = sinks._sliced_text(rows, headers, [F.col("value"), F.col("line_no").cast("string")], "line_no")
    plan = text._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("concat_ws") < plan.index("RepartitionByExpression") and plan.count("concat_ws") == 1
    found = "\n".join(r.value for r in text.filter("file_name = 'a.csv'").collect())
    assert found.replace("v\n", "").split("\n") == [",1", "x,1", "y,2"]
