"""Mixing documents of uncertain domain so that expected token totals match target weights.

A classifier learns domains from a labelled table and gives every document a share in each. Projected
gradient steps then fit one rate for each document. A step needs only the domains' current totals, which
Spark sums over all documents; a rate follows from its document's shares and the steps so far.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.classifier import fit_softmax, softmax, text_features
from statlake.llm.staging import labelled_sample, sampled_texts, staged
from statlake.sources.tables import read_table

GRAM, BITS = 3, 11
SAMPLE = 1000  # labelled documents of each domain that the classifier learns from
#: Share of all tokens that each quality label should have.
QUALITY_TARGETS = {"0": 0.1, "1": 0.9}


def domain_shares(rows: DataFrame, labelled: DataFrame, domains: list[str], per_label: int = SAMPLE) -> DataFrame:
    """Add ``shares``, the probability of each domain, to rows with a column ``text``.

    The classifier learns from the columns ``text`` and ``label``, about ``per_label`` rows of each label.
    Domains without a labelled row get no share; if no domain has one, all get the same.
    """
    sample = labelled_sample(labelled.where(F.col("label").isin(domains)).select("text", "label"), "label", per_label).toPandas()
    known = [d for d in domains if d in set(sample["label"])]
    if known:
        x = np.array([text_features(t, GRAM, BITS) for t in sample["text"]])
        weights = fit_softmax(x, sample["label"].map(known.index).to_numpy(int), len(known))

    @F.pandas_udf("array<double>")
    def shares(texts: pd.Series) -> pd.Series:
        out = np.zeros((len(texts), len(domains)))
        if known:
            places = [domains.index(d) for d in known]
            for i, text in enumerate(texts):  # one row at a time: a batch's features would fill the memory
                out[i, places] = softmax(np.r_[text_features(text, GRAM, BITS), 1.0][None] @ weights)[0]
        else:
            out[:] = 1 / len(domains)
        return pd.Series(list(out))

    return rows.withColumn("shares", shares("text"))


def rates_after(shares: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates that started at one and followed ``steps``, never falling below ``least``."""
    rates = np.full(len(shares), max(1.0, least))
    for step in steps:
        rates = np.maximum(least, rates - shares @ step)
    return rates


def fit_steps(rows: DataFrame, targets: np.ndarray, least: float, tolerance: float = 1e-3, most: int = 40) -> list[np.ndarray]:
    """Gradient steps that bring the expected totals of ``rows`` (``tokens``, ``shares``) to the targets.

    With ``least`` at 1 no document may shrink, so the common scale grows until every target can be met.
    Steps are scaled by the inverse of the active documents' second moments, which keeps their number small.
    Targets that can't be met, or not within ``most`` steps, are told in a warning with the shares reached.
    """
    k = len(targets)

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out = np.zeros(k * k + 2 * k)
            for batch in batches:
                if len(batch):
                    p, w = np.stack(batch["shares"]), batch["tokens"].to_numpy(float)
                    r = rates_after(p, steps, least)
                    free = w * ((r > least) | (least >= 1))
                    out += np.concatenate([w @ p, (w * r) @ p, ((p * free[:, None]).T @ p).ravel()])
            yield pd.DataFrame({"place": np.arange(len(out)), "value": out})

        found = {r["place"]: r["value"] for r in rows.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()}
        out = np.array([found.get(i, 0.0) for i in range(k * k + 2 * k)])
        return out[:k], out[k:2 * k], out[2 * k:].reshape(k, k)

    steps: list[np.ndarray] = []
    while True:
        plain, now, moments = totals(steps)
        total = plain.sum()
        if not total:
            break
        can = (plain > 0) & (targets > 0)
        aim = np.where(can, targets, 0) / max(targets[can].sum(), 1e-300)
        scale = max([1.0, *(plain[can] / total / aim[can])]) if least >= 1 else 1.0
        miss = now / total - aim * scale
        met = np.abs(miss).max() <= tolerance * scale
        if met or len(steps) == most:
            if not met or not can[targets > 0].all():
                warnings.warn(f"Target shares {targets.tolist()} were missed: {(now / max(now.sum(), 1e-300)).round(4).tolist()} reached after {len(steps)} steps", stacklevel=2)
            break
        steps.append(np.linalg.solve(moments / total + 1e-6 * np.eye(k), miss))
    return steps


def mix_to_targets(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens, shares, rate, copies)`` for every row.

    ``rate`` is how often a document should appear on average, at least ``least``; ``copies`` is a whole
    number with that mean, chosen by a hash of the id. ``tokens`` counts words; a null text has none and
    keeps the rate of its shares. ``shares`` follows the order of ``targets``.
    """
    domains = list(targets)
    words = F.size(F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"))
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), words.cast("long").alias("tokens"))
    rows = rows.withColumn("tokens", F.when(F.trim("text") == "", 0).otherwise(F.col("tokens")))
    known = staged(domain_shares(rows, labelled, domains).drop("text"), "domain-shares")
    steps = fit_steps(known.select("tokens", "shares"), np.array([targets[d] for d in domains], float), least)

    @F.pandas_udf("double")
    def rate(shares: pd.Series) -> pd.Series:
        return pd.Series(rates_after(np.stack(shares), steps, least) if len(shares) else [], dtype=float)

    place = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0
    return known.withColumn("rate", rate("shares")).withColumn("copies", F.floor(F.col("rate") + place).cast("int"))


def quality_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts to learn from, with their quality label as text."""
    known = labels.select("doc_id", F.col("quality").cast("string").alias("label")).where(F.col("label").isin(list(QUALITY_TARGETS)))
    return sampled_texts(documents, known, SAMPLE)


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling rate that gives good text its target share of all tokens."""
    documents = read_table(spark, folder, "documents")
    mixed = mix_to_targets(documents, quality_labels(documents, read_table(spark, folder, "labels")), QUALITY_TARGETS)
    return mixed.withColumnRenamed("id", "doc_id")
