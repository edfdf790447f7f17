"""A Merkle manifest of a table: one digest that vouches for every row, and a short proof for each of them.

Each source has a tree of its own over the digests of its rows, and one more tree joins the sources' roots.
Sixteen nodes make the one above them. Only every second level is stored. The nodes between are computed
anew from the 256 stored ones below when their part of the tree is needed, for its parent or for proofs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statlake.llm.staging import staged

FAN_OUT = 16
SUBTREE = FAN_OUT * FAN_OUT


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes so that no two rows read alike; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """Rows ``(tree, id, digest, ...)`` with ``place``, counted from 0 in each tree by id, and ``n``, the tree's rows.

    Rows are dealt out by range, so a tree of any size spreads over many tasks.
    """
    order = ["tree", "id", "digest"]
    ranged = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("at", 33).alias("part")
    pieces = ranged.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = staged(pieces.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("n")), "manifest-pieces")
    return (ranged.withColumn("part", part).join(pieces, ["tree", "part"])
            .withColumn("place", F.col("before") + F.col("at") - F.col("first")).drop("at", "part", "first", "before"))


def _subtrees(nodes: DataFrame, *more: str) -> DataFrame:
    """Aligned parts of at most 256 stored nodes, with the nodes between them and their parent computed anew."""
    parts = nodes.groupBy("tree", "n", F.floor(F.col("place") / SUBTREE).alias("parent")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", *more))).alias("nodes"))
    parts = parts.withColumn("low", F.col("nodes.digest"))
    runs = F.sequence(F.lit(0), F.floor((F.size("low") - 1) / FAN_OUT).cast("int"))
    return parts.withColumn("high", F.transform(runs, lambda r: _joined(F.slice("low", r * FAN_OUT + 1, F.lit(FAN_OUT)))))


def _checkpoints(nodes: DataFrame) -> list[DataFrame]:
    """Stored levels ``(tree, n, place, digest)`` of all trees, the roots last. A tree that has only its root is carried on."""
    levels = [nodes]
    while (levels[-1].agg(F.max("n")).first()[0] or 1) > 1:
        digest = F.when(F.col("n") == 1, F.col("low")[0]).when(F.col("n") <= FAN_OUT, F.col("high")[0]).otherwise(_joined(F.col("high")))
        above = _subtrees(levels[-1]).select("tree", F.ceil(F.col("n") / SUBTREE).alias("n"), F.col("parent").alias("place"), digest.alias("digest"))
        levels.append(staged(above, "manifest-level"))
    return levels


def _siblings(level: Column, place: Column) -> Column:
    """The other nodes of the run of sixteen that holds ``place``, as text before and after it."""
    start = place - place % FAN_OUT
    return F.struct(F.array_join(F.slice(level, start + 1, place - start), "").alias("before"),
                    F.array_join(F.slice(level, place + 2, start + FAN_OUT - 1 - place), "").alias("after"))


def _proofs(levels: list[DataFrame], above: DataFrame, *more: str) -> DataFrame:
    """Add ``proof`` to the lowest level; ``above`` has the roots' ``(tree, place, proof, ...)``."""
    for at in reversed(range(len(levels) - 1)):
        carried = [] if at else list(more)
        parts = _subtrees(levels[at], *carried).join(above.withColumnRenamed("place", "parent"), ["tree", "parent"])
        each = parts.select("*", F.posexplode("nodes").alias("i", "node"))
        own = F.when(F.col("n") == 1, F.array().cast("array<struct<before:string,after:string>>"))
        own = own.when(F.col("n") <= FAN_OUT, F.array(_siblings(F.col("low"), F.col("i"))))
        own = own.otherwise(F.array(_siblings(F.col("low"), F.col("i")), _siblings(F.col("high"), F.floor(F.col("i") / FAN_OUT).cast("int"))))
        above = each.select("tree", "node.*", F.concat(own, "proof").alias("proof"), *[c for c in above.columns if c not in ("tree", "place", "proof")])
        above = staged(above.drop("digest"), "manifest-proofs") if at else above
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def manifest_proofs(rows: DataFrame, columns: Sequence[str], source_col: str = "source", id_col: str = "doc_id",
                    carry: Sequence[str] = ()) -> DataFrame:
    """``(id, source, leaf, subroot, root, proof, *carry)`` for every row.

    ``leaf`` is the digest of the row's ``columns``, ``subroot`` that of its source and ``root`` that of the
    table. ``proof`` lists, level by level, the digests that ``folded`` needs to get from the leaf to the
    root. ``carry`` names further columns to keep. Rows are ordered by id and sources by their bytes, nulls
    first; rows with equal ids are ordered by digest. A table without rows has no proofs.
    """
    source = F.struct(F.col(source_col).isNotNull().alias("named"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"))
    kept = [F.col(c).alias(f"carried{i}") for i, c in enumerate(carry)]
    names = [f"carried{i}" for i in range(len(carry))]
    leaves = _placed(rows.select(source.alias("tree"), F.col(id_col).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"), *kept))
    trees = _checkpoints(leaves)
    roots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("id"), "digest")
    joined = _checkpoints(_placed(roots))
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    top = joined[-1].select("tree", "place", no_proof.alias("proof"), F.col("digest").alias("root"))
    if len(joined) > 1:
        top = _proofs(joined, top, "id")
        top = top.withColumnRenamed("digest", "subroot")
    else:
        top = joined[0].select("id", F.col("digest").alias("subroot"), no_proof.alias("proof"), F.col("digest").alias("root"))
    top = staged(top.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "root", "subroot"), "manifest-roots")
    if len(trees) > 1:
        found = _proofs(trees, top, "id", *names)
    else:
        found = leaves.join(top.drop("place"), "tree")
    return found.select("id", F.when(F.col("tree.named"), F.col("tree.name")).alias("source"), F.col("digest").alias("leaf"),
                        "subroot", "root", "proof", *[F.col(n).alias(c) for n, c in zip(names, carry)])
