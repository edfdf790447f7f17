"""Approximate nearest neighbours by learned partitions.

A sample's neighbour graph is cut into balanced parts, so that most neighbours share a part. A small
classifier learns to tell a vector's part. Every vector is indexed under its most probable part; a query
visits several parts and its candidates there are compared exactly. The number of parts that a query
visits is measured on the sample against brute force.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statlake.llm.classifier import fit_softmax, softmax
from statlake.llm.staging import staged
from statlake.sources.tables import read_table

BLOCK_ROWS = 8192
FOUND = "query_id {id}, vec_id {id}, score double"


def balanced_labels(votes: np.ndarray, capacity: int) -> np.ndarray:
    """The best-voted part of each row that still has room; clear cases choose first."""
    order = np.argsort(-votes, axis=1)
    room, labels = [capacity] * votes.shape[1], np.zeros(len(votes), int)
    for i in np.argsort(-votes.max(1), kind="stable"):
        labels[i] = next(part for part in order[i] if room[part])
        room[labels[i]] -= 1
    return labels


def cut_graph(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Balanced parts of the neighbour graph: rows join the part where most of their neighbours are."""
    capacity = -(-len(vectors) * 11 // (10 * parts))
    seeds = vectors[np.linspace(0, len(vectors) - 1, parts).astype(int)]
    labels = balanced_labels(vectors @ seeds.T, capacity)
    rows = np.repeat(np.arange(len(vectors)), near.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (rows, labels[near.ravel()]), 1)
        np.add.at(votes, (near.ravel(), labels[rows]), 1)
        votes[np.arange(len(vectors)), labels] += 0.5
        labels = balanced_labels(votes, capacity)
    return labels


@dataclass
class PartRouter:
    """``weights`` of the classifier, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-softmax(np.c_[scaled, np.ones(len(scaled))] @ self.weights), axis=1, kind="stable")

    def visited(self, vectors: np.ndarray, held: dict[int, int], least: int) -> list[np.ndarray]:
        """The parts that each query visits: ``visits`` of them, and further ones until they hold ``least`` rows."""
        order = self.parts(vectors)
        rows = np.array([held.get(part, 0) for part in range(order.shape[1])])[order].cumsum(axis=1)
        return [parts[:max(self.visits, 1 + n)].astype("int32") for parts, n in zip(order, (rows < least).sum(axis=1))]


def fit_router(sample: np.ndarray, parts: int, k: int, recall: float = 0.97) -> PartRouter:
    """Cut the sample's neighbour graph, learn the parts and measure how many a query must visit for ``recall``."""
    parts = max(1, min(parts, len(sample) // (2 * k)))
    if parts == 1:
        return PartRouter(np.zeros((sample.shape[1] + 1 if sample.size else 1, 1)), 1)
    nearest = np.concatenate([np.argsort(-_without_self(sample[a:a + 1024] @ sample.T, a), axis=1)[:, :k] for a in range(0, len(sample), 1024)])
    scaled = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    router = PartRouter(fit_softmax(scaled, cut_graph(scaled, nearest, parts), parts), parts)
    ranked = router.parts(sample)
    home = ranked[:, 0]
    place = np.argsort(ranked, axis=1)  # where each part stands in a query's order
    reached = place[np.arange(len(sample))[:, None], home[nearest]]
    router.visits = next(n for n in range(1, parts + 1) if n == parts or (reached < n).mean() >= recall)
    return router


def _without_self(scores: np.ndarray, first: int) -> np.ndarray:
    scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
    return scores


def rerank(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows by exact inner product, equal ones by smaller id."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": queries["id"][:0], "vec_id": rows["id"][:0], "score": np.zeros(0)})
    ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(float)
    out = []
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        wanted = np.stack(part["vector"]).astype(float)
        for query_id, query, rough in zip(part["id"], wanted, wanted @ vectors.T):
            rough[ids == query_id] = -np.inf
            least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            chosen = np.flatnonzero((rough >= least - 1e-9 * max(1.0, abs(least))) & (rough > -np.inf)) if least > -np.inf else np.flatnonzero(rough > -np.inf)
            score = (vectors[chosen] * query).sum(1)  # the same sum for equal vectors, wherever they stand
            best = np.lexsort((ids[chosen], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen[best]], "score": score[best]}))
    return pd.concat(out, ignore_index=True)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 8192,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` rows with the largest inner product found.

    Both tables have the columns ``id_col`` and ``vector_col``. Vectors that are null or zero, or hold a
    null or non-finite component, take no part, nor do rows without an id. A row is never its own
    neighbour. Every query gets ``k`` rows, or all candidates if there are fewer. A query that is repeated counts once; a repeated candidate counts each time. The router
    learns from about ``sample_rows`` vectors; every vector is indexed.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    total = rows.count()
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0
    taken = rows.where(place < sample_rows / max(1, total)).orderBy("id").select("vector").toPandas()["vector"]
    router = fit_router(np.stack(taken).astype(float) if len(taken) else np.zeros((0, 0)), min(256, max(16, total // BLOCK_ROWS)), k)

    @F.pandas_udf("int")
    def home(values: pd.Series) -> pd.Series:
        return pd.Series(router.parts(np.stack(values).astype(float))[:, 0] if len(values) else [], dtype="int32")

    homes = staged(rows.withColumn("part", home("vector")), "vector-parts")
    held = {r["part"]: r["count"] for r in homes.groupBy("part").count().collect()}
    # Rows with the query's own id are no candidates, so a query looks for that many more.
    copies = homes.groupBy("id").count().agg(F.max("count")).first()[0] or 0

    @F.pandas_udf("array<int>")
    def visited(values: pd.Series) -> pd.Series:
        return pd.Series(router.visited(np.stack(values).astype(float), held, k + copies) if len(values) else [], dtype=object)

    visits = staged(asked.withColumn("part", F.explode(visited("vector"))), "query-parts")
    # Large parts are compared in blocks of rows and blocks of queries.
    blocks = {part: -(-n // BLOCK_ROWS) for part, n in held.items()}
    turns = {r["part"]: -(-r["count"] // BLOCK_ROWS) for r in visits.groupBy("part").count().collect()}
    both = sorted(set(blocks) & set(turns))
    id_type = rows.schema["id"].dataType.simpleString()
    sizes = homes.sparkSession.createDataFrame([(p, blocks[p], turns[p]) for p in both], "part int, blocks int, turns int")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(F.broadcast(sizes), "part").withColumn(f"{own}_no", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("part", "blocks_no", "turns_no", "id", "vector"))

    keys = ["part", "blocks_no", "turns_no"]
    found = dealt(visits, "turns", "blocks").groupBy(*keys).cogroup(dealt(homes, "blocks", "turns").groupBy(*keys)).applyInPandas(
        lambda left, right: rerank(left, right, k), FOUND.format(id=id_type))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
