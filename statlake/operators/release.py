"""Coarsening microdata as little as possible until few records stand out.

Each quasi-identifier (QID) has levels: its values in ever coarser form, the last one the same for all
records. Choosing a level for every QID sorts records into classes of equal values. Choices are measured in
the order of the sum of their levels, all those of one sum in one pass, until one of them is safe.

Coarser levels only ever join classes. So if few QIDs are unsafe while all others are hidden, every choice
that shows as much of them is unsafe too, and isn't measured.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import le, lt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.operators.joins import measured
from statlake.operators.risk import VACCINATION_QIDS

HIDDEN = "*"
SHOWN_FIRST = 2  # measure choices that show up to so many QIDs before all others


def vaccination_levels() -> dict[str, list[Column]]:
    """The levels of each QID of the vaccination records but the last, which hides the value."""
    levels = {q: [F.col(q)] for q in VACCINATION_QIDS}
    town, age = "co_municipio_paciente", F.trim("nu_idade_paciente")
    band = (F.floor(age.try_cast("bigint") / 10) * 10).cast("string")
    levels[town].append(F.substring(town, 1, 2))
    levels["nu_idade_paciente"] = [age, F.when(age.rlike(r"\A[0-9]+\z"), band).otherwise(age)]
    return levels


def _chosen(code: Column, place: int, base: int) -> Column:
    """The level of the QID at ``place``, counted from the last, in a choice written as one number."""
    return F.floor(code / base ** place) % base


def _with_class(rows: DataFrame, qids: list[str], levels: dict[str, list[Column]], base: int) -> DataFrame:
    """Add ``k0`` and ``k1``, two hashes of the coarsened values that ``choice`` stands for; null is a value of its own."""
    def key(k: int) -> Column:
        parts = []
        for i, q in enumerate(qids):
            level = _chosen(F.col("choice"), len(qids) - 1 - i, base)
            hashes = [F.when(level == j, F.xxhash64(F.lit(k), F.lit(i), c)) for j, c in enumerate(levels[q])]
            parts.append(F.coalesce(*hashes, F.lit(0).cast("long")))
        return reduce(lambda a, b: a.bitwiseXOR(b), parts)

    return rows.withColumns({"k0": key(0), "k1": key(1)})


def safe_levels(records: DataFrame, levels: dict[str, list[Column]], least_class: int = 5, percent: float = 1.0) -> dict[str, int]:
    """The choice of levels for each value of ``dataset``; one without a safe choice is left out.

    A choice is safe if classes under ``least_class`` records hold at most ``percent`` of the records. The least
    sum of levels wins, then the most other classes, then lower levels of earlier QIDs. A choice is a number
    whose digits, in the base of the highest number of levels, are the levels.
    """
    qids = list(levels)
    base = 1 + max(map(len, levels.values()))
    distinct = measured(records.groupBy("dataset", *qids).agg(F.count("*").alias("w")))
    choices = sorted(product(*[range(len(levels[q]) + 1) for q in qids]), key=sum)
    top = choices[-1]
    open_, found = {r["dataset"] for r in distinct.select("dataset").dropna().distinct().collect()}, {}
    unsafe: dict[str, list[tuple[int, ...]]] = {d: [] for d in open_}
    unsafe_part = 100 * F.col("small") > percent * F.col("n")

    def judged(wanted: list[tuple[int, ...]]) -> DataFrame | None:
        """Class sizes of the wanted choices, for each dataset without those that are finer than an unsafe one."""
        by_code = {(d, reduce(lambda code, level: code * base + level, c, 0)) for d in open_ for c in wanted
                   if not any(all(map(le, c, coarser)) for coarser in unsafe[d])}
        if not by_code:
            return None
        codes = {d: np.array(sorted(code for of, code in by_code if of == d), np.int64) for d in open_}
        which = F.coalesce(*[F.when(F.col("dataset") == d, F.lit(c)) for d, c in codes.items() if len(c)])
        classes = (_with_class(distinct.withColumn("choice", F.explode(which)), qids, levels, base)
                   .groupBy("dataset", "choice", "k0", "k1").agg(F.sum("w").alias("n")))
        small = F.col("n") < least_class
        return classes.groupBy("dataset", "choice").agg(F.sum("n").alias("n"), F.sum(F.when(small, F.col("n")).otherwise(0)).alias("small"), F.count_if(~small).alias("classes"))

    for shown in range(1, min(SHOWN_FIRST, len(qids) - 1) + 1):
        if (sums := judged([c for c in choices if sum(map(lt, c, top)) == shown])) is not None:
            for r in sums.filter(unsafe_part).collect():
                unsafe[r["dataset"]].append(tuple(r["choice"] // base ** place % base for place in reversed(range(len(qids)))))
    for total in range(sum(top) + 1):
        if (sums := judged([c for c in choices if sum(c) == total])) is None:
            continue
        best = sums.filter(~unsafe_part).groupBy("dataset").agg(F.min(F.struct(-F.col("classes"), "choice"))["choice"].alias("choice"))
        found |= {r["dataset"]: r["choice"] for r in best.collect()}
        open_ -= found.keys()
    return found


def release(records: DataFrame, levels: dict[str, list[Column]], choices: dict[str, int], least_class: int = 5) -> DataFrame:
    """The ``records`` with coarsened QIDs and ``withheld``, true for those in a class under ``least_class`` records."""
    qids, base = list(levels), 1 + max(map(len, levels.values()))
    chosen = records.sparkSession.createDataFrame(list(choices.items()), "dataset string, choice long")
    rows = _with_class(records.join(chosen, "dataset"), qids, levels, base)
    # Kept in memory, the small classes are a plain side of the join, so Spark can split a class with very many records.
    small = measured(rows.groupBy("dataset", "k0", "k1").agg(F.count("*").alias("n")).filter(F.col("n") < least_class).select("dataset", "k0", "k1", F.lit(True).alias("small")))
    coarse = {}
    for i, q in enumerate(qids):
        level = _chosen(F.col("choice"), len(qids) - 1 - i, base)
        coarse[q] = reduce(lambda rest, jc: F.when(level == jc[0], jc[1]).otherwise(rest), enumerate(levels[q]), F.lit(HIDDEN))
    return rows.join(small, ["dataset", "k0", "k1"], "left").withColumns(coarse).withColumn("withheld", F.coalesce("small", F.lit(False))).drop("k0", "k1", "small")
