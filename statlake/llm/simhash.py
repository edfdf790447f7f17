"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``max_distance`` bits are linked. The index has three levels. Its top nodes
are bit patterns under a mask that leaves two of ``max_distance + 2`` blocks: any two close
fingerprints agree in at least two blocks, so they meet under some top node with no difference
so far. Below a top node, fingerprints are sorted by Gray rank, which puts those with equal upper
bits side by side; each such run is a middle node that holds the shared bits once. Two middle
nodes whose shared bits already differ too much are pruned with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.components import connected_components
from statlake.llm.staging import staged
from statlake.sources.tables import read_table

SEED = 42
NODE_ROWS = 4096  # a top node with more fingerprints is dealt out in blocks of about this size
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    spans = list(zip(starts, ends[shingle_words - 1:])) or [(0, len(joined))]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at:at + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select(F.col(id_col).alias("id"), of_text(F.col(text_col)).alias("fingerprint"))


def _masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks, one for each pair of blocks that may agree."""
    bounds = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(bounds, bounds[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _gray_rank(value: Column) -> Column:
    """The position of a bit string in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of ``i`` and ``j``; each set is named by its smallest member."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, up := label[label]):
            label = up
    return label


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def link_sorted(group: np.ndarray, value: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the first one of its linked set.

    ``group`` numbers the top nodes; ``value`` is in Gray order within each of them.
    """
    label = np.arange(len(value))
    upper = value >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (upper[1:] != upper[:-1])])
    size = np.diff(np.r_[first, len(value)])
    last_of_group = np.searchsorted(group[first], group[first], "right")
    near, step = np.flatnonzero(size > 1), 0
    while True:
        # ``near`` holds middle nodes whose shared bits are close to those of the node ``step`` further on.
        node = np.repeat(near, size[near])
        row, n = first[node] + _ramp(size[near]), size[node + step]
        for part in np.split(np.arange(len(row)), np.searchsorted(np.cumsum(n), np.arange(PAIRS_AT_ONCE, n.sum(), PAIRS_AT_ONCE))):
            i = np.repeat(row[part], n[part])
            j = np.repeat(first[node[part] + step], n[part]) + _ramp(n[part])
            close = np.bitwise_count(value[i] ^ value[j]) <= max_distance
            label = merge_labels(label, i[close], j[close])
        step += 1
        if step == 1:
            reach = np.arange(len(first))
        reach = reach[reach + step < last_of_group[reach]]
        if not len(reach):
            return label
        near = reach[np.bitwise_count(upper[first[reach]] ^ upper[first[reach + step]]) <= max_distance]


def hamming_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_distance`` bits into the same components.

    ``values`` has one column ``fingerprint`` without repeats. A set that is linked under one top
    node is returned as a star, so the result has at most a few rows for each fingerprint.
    """
    nodes = values.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks(max_distance)])).alias("mask", "pattern"))
    blocks = (nodes.groupBy("mask", "pattern").agg(F.count("*").alias("n")).where("n > 1")
              .select("mask", "pattern", F.ceil(F.col("n") / NODE_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (nodes.join(blocks, ["mask", "pattern"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("mask", "pattern", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
                     "fingerprint", _gray_rank(F.col("fingerprint")).alias("rank")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"node": [], "fingerprint": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            whole = np.searchsorted(rows["node"], rows["node"].iloc[-1]) if len(rows) else 0
            yield stars(rows[:whole])
            rest = rows[whole:]
        yield stars(rest)

    def stars(rows: pd.DataFrame) -> pd.DataFrame:
        value = rows["fingerprint"].to_numpy(np.int64)
        label = link_sorted(rows["node"].to_numpy(), value.view(np.uint64), max_distance) if len(rows) else np.arange(0)
        linked = label != np.arange(len(value))
        return pd.DataFrame({"a": value[linked], "b": value[label[linked]]})

    return (dealt.repartition("node").sortWithinPartitions("node", "rank").select("node", "fingerprint")
            .mapInPandas(link, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component)`` for every row; the component is the smallest id that links reach.

    A null or blank text has the fingerprint zero and is linked like any other. Repeated rows stay.
    A row without an id gets its component's smallest id, or null if the component has none.
    """
    rows = staged(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    least = staged(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprint-ids")
    roots = connected_components(hamming_links(least.select("fingerprint"), max_distance))
    member = least.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = member.groupBy("root").agg(F.min("least").alias("component"))
    components = staged(member.join(smallest, "root").select("fingerprint", "component"), "fingerprint-components")
    return rows.join(components, "fingerprint").select("id", "fingerprint", "component")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id among its near duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
