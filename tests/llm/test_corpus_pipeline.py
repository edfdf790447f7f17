"""Each stage of the corpus pipeline on a small table with odd rows."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, copies string"
# Made-up documents: nulls, repeated rows, exact and near copies, clashing column names.
LONG = " ".join(f"word{i}" for i in range(400))
ROWS = [(1, "same text", None, "s", 9, "a", "b"), (2, "same  text", None, None, None, None, None), (3, None, None, None, None, None, None),
        (4, LONG, "en", "s", 1, "a", "b"), (5, LONG + " end", "en", "s", 1, "a", "b"), (None, "no id", None, None, None, None, None), (7, "7th", "x", "s", 1, "a", "b"), (7, "7th", "x", "s", 1, "a", "b")]


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0), (4, 0, 0), (7, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("stage, stay", [("toxicity", [None, 1, 2, 3, 4, 5, 7, 7]), ("exact_dedup", [None, 2, 3, 4, 5, 7]), ("near_dedup", None), ("mixing", None)])
def test_stage(spark, folder, stage, stay):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns == docs.columns
    ids = sorted((r.doc_id for r in found.collect()), key=lambda i: (i is not None, i))
    if stay:
        assert ids == stay
    elif stage == "near_dedup":
        assert len(ids) == len(set(ids)) and 4 in ids and 5 not in ids
    else:
        assert set(ids) == {r[0] for r in ROWS}
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} <= {r[0] for r in ROWS} and sum(p.length for p in pieces if p.doc_id == 4) % [p for p in pieces if p.doc_id == 4][0].doc_tokens == 0


def test_copies_are_dropped_alike_when_files_are_split_anew(spark, folder):
    rows = [(i, f"text {i % 500}", "en", "s", 1, None, None) for i in range(1000)]
    spark.createDataFrame(rows, COLUMNS).repartition(7).write.parquet(f"{folder}/many")
    docs = spark.read.parquet(f"{folder}/many")
    kept = corpus_pipeline.drop_copies(spark, docs, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")  # as if the cluster had grown in between
    try:
        assert sorted(r.doc_id for r in kept.collect()) == list(range(500))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
