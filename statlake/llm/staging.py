"""Intermediate tables in the shared work folder, and small column helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.session import work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    The result is computed once, survives lost executors and has a short plan.
    """
    path = f"{work_dir(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: Column | str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``. A null id is in fold 0."""
    value = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(value.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(rows: DataFrame, label: str, per_label: int, order: str = "text") -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of column ``order``.

    Labels with fewer rows are taken whole. Rows without a label are left out. The
    choice depends on the rows alone, so a rerun trains on the same sample.
    """
    known = rows.where(F.col(label).isNotNull())
    shares = known.groupBy(F.col(label).alias("_label")).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(order), F.lit(1_000_003)) / 1_000_003.0
    return (known.join(F.broadcast(shares) if shares.count() <= 1000 else shares, F.col(label) == F.col("_label"))
            .where(place < F.col("_share")).drop("_label", "_share"))


def sampled_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text`` and ``label`` of about ``per_label`` documents of each label.

    ``labels`` has the columns ``doc_id`` and ``label``, with few different labels. The sample is taken
    from it before any text is read; its bounded size makes it safe to broadcast.
    """
    chosen = labelled_sample(labels, "label", per_label, order="doc_id")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
