"""From raw documents to packed training sequences, in stages that are written as Parquet one after the other.

Every stage takes the documents that the one before kept. Rows without an id and rows that repeat one are
documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.exact_dedup import exact_duplicates
from statlake.llm.mixing import QUALITY_TARGETS, mix_to_targets, quality_labels
from statlake.llm.packing import pack_documents
from statlake.llm.simhash import near_duplicates
from statlake.llm.staging import staged
from statlake.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from statlake.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows as ``row``, with ``no``, a number of their own, and ``id``, which sorts by document id and then number.

    The numbers depend on how Spark splits the files, so they are stored with the rows and never made twice.
    """
    numbered = staged(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("no")), "corpus-numbered")
    return numbered.select("row", "no", F.struct(F.col("row.doc_id").isNull().alias("without"), F.col("row.doc_id").alias("doc_id"), "no").alias("id"),
                           F.col("row.text").alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    model = fit_toxicity(labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(rows, model).where("predicted = 0").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    rows = _numbered(docs)
    gone = exact_duplicates(rows, id_col="id").where("not kept").select(F.col("id.no").alias("no"))
    return rows.join(gone, "no", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = _numbered(docs)
    gone = near_duplicates(rows, id_col="id").where("id != component").select(F.col("id.no").alias("no"))
    return rows.join(gone, "no", "left_anti").select("row.*")


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, good ones more than once where that brings good text to its target share."""
    rows = _numbered(docs)
    mixed = mix_to_targets(rows, quality_labels(docs, read_table(spark, sf_dir, "labels")), QUALITY_TARGETS, least=1.0, id_col="no")
    more = mixed.where("copies > 1").select(F.col("id").alias("no"), "copies")
    times = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))).alias("time")
    return rows.join(more, "no", "left").select("row", times).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_quality),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
