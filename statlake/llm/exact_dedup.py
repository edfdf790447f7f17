"""Exact duplicates: rows grouped by a 128-bit content hash, with the texts compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.staging import staged
from statlake.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def content_hash(digest: Column) -> Column:
    """The first 128 bits of a hexadecimal SHA-256 digest."""
    return F.substring(digest, 1, 32)


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     key_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``(id, keep_id, group_size, kept, digest)`` for every row.

    Texts are equal when they are identical without their ASCII white space; a null text is empty.
    Of equal texts, the one with the most characters stays, then the smallest id; rows without an
    id come last. Rows that repeat an id count in ``group_size``, and all rows with the staying id
    are marked as kept. ``digest`` is the SHA-256 of the text without white space. ``key_of`` derives
    the grouping key from it.

    Distinct texts cross the network once, to find keys shared by different texts. There are none
    in practice; if there are, the texts themselves tell their groups apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.char_length(text).alias("length"),
                            F.translate(text, WHITE_SPACE, "").alias("content"))
    rows = rows.withColumn("digest", F.sha2(F.col("content").cast("binary"), 256)).withColumn("key", key_of(F.col("digest")))
    shared = staged(rows.groupBy("key", "content").agg(F.count("*").alias("n")).groupBy("key")
                    .agg(F.count("*").alias("texts")).where("texts > 1").select("key"), "shared-keys")
    if shared.isEmpty():
        rows = rows.withColumn("content", F.lit(""))
    else:
        apart = shared.select("key", F.lit(True).alias("apart"))
        rows = rows.join(apart, "key", "left").withColumn("content", F.when(F.col("apart"), F.col("content")).otherwise(""))
    rows = staged(rows.select("id", "length", "digest", "key", "content"), "content-hashes")
    best = F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id"))
    groups = rows.groupBy("key", "content").agg(best.alias("best"), F.count("*").alias("group_size"))
    # Read back, the groups are a plain side of the join, so Spark can split a text with very many copies.
    groups = staged(groups.select("key", "content", F.col("best.id").alias("keep_id"), "group_size"), "content-groups")
    return rows.join(groups, ["key", "content"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text, the number of copies and its text's digest."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
