"""Applying labelling answers (new display name, category, deprecation) to series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEPRECATED_PREFIX = "[deprecated] "


def latest_answers(responses: DataFrame, source: str = "rotulos") -> DataFrame:
    """Latest answer per series code (latest fetch, then greatest response id)."""
    return (responses.filter(F.col("source") == source)
            .select(F.regexp_extract("url", r"[?&]codigo=([^&#]*)", 1).alias("code"),
                    "body", "fetched_at", "response_id")
            .groupBy("code")
            .agg(F.max_by("body", F.struct("fetched_at", "response_id")).alias("body")))


def parse_answers(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split answers into well-formed ``name|category|flag`` triples and rejects."""
    fields = F.split("body", r"\|", -1)
    parsed = answers.withColumn("fields", fields)
    ok = F.col("body").isNotNull() & (F.size("fields") == 3)
    good = parsed.filter(ok).select(
        "code",
        F.when(F.col("fields")[2] == "True", F.concat(F.lit(DEPRECATED_PREFIX), F.col("fields")[0]))
         .otherwise(F.col("fields")[0]).alias("label_name"),
        F.col("fields")[1].alias("label_category"), F.lit(True).alias("labelled"))
    rejects = parsed.filter(~ok).select(
        "code", "body",
        F.when(F.col("body").isNull(), "no_answer").otherwise(
            F.format_string("expected 3 fields, got %d", F.size("fields"))).alias("reason"))
    return good, rejects


def apply_labels(entries: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled name and category per catalog code, else the original name and theme."""
    good, rejects = parse_answers(answers)
    out = (entries.join(good, "code", "left")
           .select("code",
                   F.when(F.col("labelled"), F.col("label_name")).otherwise(F.col("name")).alias("name"),
                   F.when(F.col("labelled"), F.col("label_category")).otherwise(F.col("theme")).alias("category"),
                   F.coalesce("labelled", F.lit(False)).alias("labelled")))
    return out, rejects
