"""The Merkle manifest against a plain tree on small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from statlake.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string, id string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The root, and for each leaf its siblings from the lowest level up."""
    proofs, spans = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, joined = [], []
        for at in range(0, len(digests), 16):
            run = digests[at:at + 16]
            for k, span in enumerate(spans[at:at + 16]):
                for leaf in span:
                    proofs[leaf] += "".join(run[:k] + run[k + 1:])
            above.append(sha("".join(run)))
            joined.append([leaf for span in spans[at:at + 16] for leaf in span])
        digests, spans = above, joined
    return digests[0], proofs


def plain_manifest(rows):
    """(id, source, leaf, subroot, root, digest of the siblings) of every row."""
    mark = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = {}
    for i, source, text, *_ in rows:
        sources.setdefault(source, []).append(((i is not None, i), sha(mark(i) + mark(source) + mark(text))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        sources[source].sort()
        trees.append(plain_tree([leaf for _, leaf in sources[source]]))
    root, above = plain_tree([subroot for subroot, _ in trees]) if trees else (None, [])
    return [(i, source, leaf, subroot, root, sha(own + rest))
            for source, (subroot, proofs), rest in zip(order, trees, above) for ((_, i), leaf), own in zip(sources[source], proofs)]


def check(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.manifest_proofs(table, ["doc_id", "source", "text"], carry=["digest"])
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    found = found.select("id", "source", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof"),
                         manifest.folded(F.col("leaf"), F.col("proof")).alias("folded"),
                         manifest.folded(F.lit("0" * 64), F.col("proof")).alias("wrong"), "digest").collect()
    assert sorted(str(tuple(r)[:6]) for r in found) == sorted(map(str, plain_manifest(rows)))
    assert all(r.folded == r.root and r.wrong != r.root and r.digest == "d" for r in found)


@pytest.mark.parametrize("sizes", [[], [1], [2], [17], [1, 1], [256, 1, 16], [257, 300, 17, 3], [1] * 40, [4200, 5]])
def test_proofs_equal_a_plain_tree(spark, sizes):
    check(spark, [(i * 7, f"s{k}", f"text {i}", "t", "i", "d") for k, n in enumerate(sizes) for i in range(n)])


def test_odd_rows(spark):
    # Made-up rows: nulls, repeated rows and ids, sources that differ in case and accents.
    rows = [(1, None, "a"), (2, "", "a"), (2, "é", None), (2, "é", None), (None, "z", "x"), (3, "z", ""), (4, "Z", "w " * 50_000), (4, "Z", "v"), (None, None, None)]
    check(spark, [(*r, "t", "i", "d") for r in rows])
