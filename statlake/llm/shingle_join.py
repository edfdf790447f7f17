"""Documents whose sets of word shingles overlap, found by a grouped prefix join.

Two sets that overlap by a given share have a shingle in common among the first few of each, in any
order that all sets follow. These first shingles are a set's prefix. Rare shingles come first, so
prefixes seldom meet by chance. The join works on ever smaller tables:

1. Equal sets become one node, and nodes of the same size and prefix become one group.
2. Groups are listed under each shingle of their prefix. Where two groups meet, their sizes and the
   shingle's places bound the overlap; pairs below the limit are dropped.
3. The pairs that are left are expanded to the groups' members. A short bitmap of each set shows most of
   those that can't overlap enough; of the others, the whole sets are compared.

Under each shingle, all groups are first compared with the one that looks most typical. Only nodes that
this hasn't joined are then compared with each other, so a text with thousands of edited copies doesn't
yield all their pairs. Shingles are told apart by 64-bit hashes, sets by 128-bit ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statlake.llm.components import connected_components
from statlake.llm.staging import staged
from statlake.sources.tables import read_table

MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well-spread bits
COUNTER_BITS = 20  # shingles share 2**20 counters, whatever the size of the corpus
SLICES = 64
BLOCK_ROWS = 1024  # a shingle with more groups is dealt out in blocks of about this size


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles.

    A text with fewer words than a shingle has one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    keys = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        keys = (keys ^ (keys >> np.uint64(31))) * MIX + hashes[at:at + len(keys)]
    keys.sort()
    return keys[np.r_[True, keys[1:] != keys[:-1]]]


def _counters(keys: np.ndarray) -> np.ndarray:
    """The counter of each hash."""
    return (keys >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def tally(rows: DataFrame, hashes: Callable[[object], np.ndarray]) -> np.ndarray:
    """How many of all values' ``hashes`` fall to each counter. ``rows`` has one column.

    Each task adds up its own counters first, so what is shuffled and collected doesn't grow with the rows of a task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        waiting, n = [], 0
        for batch in batches:
            for value in batch.iloc[:, 0]:
                waiting.append(_counters(hashes(value)))
                n += len(waiting[-1])
                if n > len(total):
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, n = [], 0
        if n:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        yield pd.DataFrame({"slice": range(SLICES), "counts": [zlib.compress(part.tobytes(), 1) for part in np.split(total, SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"], batch["counts"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        yield pd.DataFrame({"slice": list(totals), "counts": [t.tobytes() for t in totals.values()]})

    schema = "slice int, counts binary"
    parts = rows.mapInPandas(count, schema).repartition("slice").mapInPandas(add, schema).orderBy("slice").collect()
    found = [np.frombuffer(p["counts"], np.int64) for p in parts]
    return np.concatenate(found) if found else np.zeros(1 << COUNTER_BITS, np.int64)


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set must be looked at to meet every set that overlaps by ``percent``."""
    return size - -(-size * percent // 100) + 1 if size else 0


def parity(keys: np.ndarray) -> np.ndarray:
    """A bitmap that says for each class of shingles if a set has an odd number of them; larger sets have more classes.

    Every shingle that only one of two sets has changes one bit, so two bitmaps of the same length never
    differ in more bits than the sets do in shingles.
    """
    classes = max(64, 1 << len(keys).bit_length())
    odd = np.bincount((keys % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd).view(np.int64)


def parity_distance(a: str, b: str) -> Column:
    """How many bits of two ``parity`` columns differ; null if one has over twice as many as the other."""
    def both(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))

    def halved(x: str, other: str) -> Column:
        half = F.floor(F.size(x) / 2).cast("int")
        return F.when(F.size(x) > F.size(other), both(F.slice(x, 1, half), F.slice(x, half + 1, half))).otherwise(F.col(x))

    return F.aggregate(both(halved(a, b), halved(b, a)), F.lit(0), lambda total, bits: total + F.bit_count(bits))


def profiles(documents: DataFrame, shingle_words: int, percent: int, rarity: Broadcast, id_col: str, text_col: str) -> DataFrame:
    """A set's ``size``, its hash ``digest``, that of size and prefix, ``front``, its ``parity`` and the ``prefix``, rare shingles first."""
    schema = "size long, digest binary, front binary, parity array<long>, prefix array<long>"

    @F.pandas_udf(schema)
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            keys = shingle_set(text, shingle_words)
            ranks = rarity.value[_counters(keys)] << np.uint64(56) | keys >> np.uint64(8)
            first = prefix_length(len(keys), percent)
            if first < len(keys):
                ranks = np.partition(ranks, first)
            prefix = np.sort(ranks[:first])
            rows.append((len(keys), xxhash.xxh128_digest(keys.tobytes()),
                         xxhash.xxh128_digest(prefix.tobytes(), len(keys)), parity(keys), prefix.view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "digest", "front", "parity", "prefix"])

    return documents.select(F.col(id_col).alias("id"), profile(F.col(text_col)).alias("p")).select("id", "p.*")


def _may_overlap(size, place, other_size, other_place, percent: int):
    """Whether two sets that first meet at these places of their prefixes can overlap enough; for columns and arrays."""
    rest, other_rest = size - place, other_size - other_place
    least = F.least if isinstance(size, Column) else np.minimum
    return (100 + percent) * least(rest, other_rest) >= percent * (size + other_size)


def pairs_apart(rows: pd.DataFrame, percent: int) -> Iterator[pd.DataFrame]:
    """Pairs ``(a, b)`` of nodes in the same bucket that may overlap and aren't joined yet.

    ``rows`` is sorted by ``bucket`` and ``size``; the label of joined nodes is equal. A bucket holds one
    block of rows, to be compared among themselves, or two, to be compared with each other.
    """
    bucket, size, place, node, label, block, single = (
        rows[c].to_numpy() for c in ("bucket", "size", "place", "node", "label", "block", "single"))
    reach, step = np.arange(len(rows)), 0
    while True:
        step += 1
        reach = reach[reach + step < len(rows)]
        other = reach + step
        # Sizes grow within a bucket: once the next set is too large, all further ones are.
        near = (bucket[reach] == bucket[other]) & (100 * size[reach] >= percent * size[other])
        reach, other = reach[near], other[near]
        if not len(reach):
            return
        good = (label[reach] != label[other]) & (single[reach] | (block[reach] != block[other]))
        good &= _may_overlap(size[reach], place[reach], size[other], place[other], percent)
        if good.any():
            a, b = node[reach[good]], node[other[good]]
            yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def overlapping(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, shingle_words: int, percent: int, text_col: str) -> DataFrame:
    """Those of the ``pairs`` whose whole sets overlap by ``percent``."""
    left, right = (nodes.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size"), F.col("parity").alias(f"{side}_parity")) for side in "ab")
    alike = (100 + percent) * parity_distance("a_parity", "b_parity") <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    pairs = staged(pairs.join(left, "a").join(right, "b").where(F.coalesce(alike, F.lit(True))).select("a", "b"), "shingle-alike")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = staged(nodes.join(wanted, "node", "left_semi").select("digest", "node"), "shingle-wanted")

    # Most sets aren't wanted; a table of fixed size tells nearly all of them before they leave their task.
    some = documents.sparkSession.sparkContext.broadcast(tally(wanted.select("digest"), lambda digest: np.frombuffer(digest, np.uint64)[:1]) > 0)

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                keys = shingle_set(text, shingle_words).tobytes()
                digest = xxhash.xxh128_digest(keys)
                if some.value[_counters(np.frombuffer(digest, np.uint64)[:1])[0]]:
                    found.append((digest, keys))
            yield pd.DataFrame(found, columns=["digest", "keys"])

    @F.pandas_udf("boolean")
    def enough(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]), kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            found.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(found, dtype=bool)

    sets = (documents.select(F.col(text_col).alias("text")).mapInPandas(whole, "digest binary, keys binary").join(wanted, "digest")
            .groupBy("digest").agg(F.first("node").alias("node"), F.first("keys").alias("keys")))
    sets = staged(sets, "shingle-sets")
    left, right = (sets.select(F.col("node").alias(side), F.col("keys").alias(f"{side}_keys")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").where(enough("a_keys", "b_keys")).select("a", "b")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the label of their component."""
    return members.join(connected_components(links).withColumnRenamed("root", "label"), "node", "left").withColumn(
        "label", F.coalesce("label", "node"))


def overlap_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, component)`` for every row: the size of its shingle set and the smallest id that links reach.

    Two rows are linked when their sets share at least ``percent`` of their union. Case is ignored for
    A-Z, and words are separated by ASCII white space. A null or blank text has no shingles and no links;
    its component is its own id. Repeated rows stay. A row without an id gets its component's smallest
    id, or null if the component has none.
    """
    counts = tally(documents.select(text_col), lambda text: shingle_set(text, shingle_words))
    classes = np.floor(4 * np.log2(1 + counts)).astype(np.uint64)
    rarity = documents.sparkSession.sparkContext.broadcast(classes)
    rows = profiles(documents, shingle_words, percent, rarity, id_col, text_col)
    rows = staged(rows.withColumn("node", F.monotonically_increasing_id()), "shingle-profiles")

    # Equal sets are one node, nodes of equal size and prefix one group; both are named by their smallest row.
    nodes = staged(rows.where("size > 0").groupBy("digest", "front", "size", "parity").agg(F.min("node").alias("node"), F.min("id").alias("least")), "shingle-nodes")
    groups = staged(nodes.groupBy("front").agg(F.min("node").alias("group")), "shingle-groups")
    members = staged(nodes.join(groups, "front").select("node", "group", "size"), "shingle-members")

    # Groups under each shingle that several of them have in their prefix, with the most typical one: edited copies have rare
    # shingles of their own, which push the common ones back.
    fronts = rows.where("size > 0").groupBy("front").agg(F.min("node").alias("node"), F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    listed = fronts.select("node", "size", F.posexplode("prefix").alias("place", "shingle"))
    under = Window.partitionBy("shingle").orderBy("place", "size", "node")
    first = F.first(F.struct("node", "size", "place")).over(under)
    entries = listed.select("*", first.alias("typical"), F.lead("node").over(under).alias("next"))
    entries = staged(entries.where((F.col("node") != F.col("typical.node")) | F.col("next").isNotNull()).drop("next"), "shingle-entries")

    # First each group with the most typical one that it meets, and each member with its group.
    typical = F.col("typical.node")
    stars = entries.where((F.col("node") != typical) & _may_overlap(F.col("size"), F.col("place"), F.col("typical.size"), F.col("typical.place"), percent)
                          ).select(F.greatest("node", typical).alias("a"), F.least("node", typical).alias("b"))
    stars = staged(stars.unionAll(members.where("node != group").select(F.col("node").alias("a"), F.col("group").alias("b"))).distinct(), "shingle-stars")
    links = staged(overlapping(stars, nodes, documents, shingle_words, percent, text_col), "shingle-links")

    # Then whatever still lies apart, in blocks, so that no task holds all rows of a frequent shingle.
    labels = staged(_labelled(members, links), "shingle-labels")
    pairs = staged(_pairs_left(entries, labels, percent).join(stars, ["a", "b"], "left_anti"), "shingle-pairs")
    if not pairs.isEmpty():
        links = links.unionAll(overlapping(pairs, nodes, documents, shingle_words, percent, text_col))
        labels = staged(_labelled(members, links), "shingle-labels")

    named = nodes.select("digest", "node", "least").join(labels.select("node", "label"), "node")
    smallest = named.groupBy("label").agg(F.min("least").alias("component"))
    named = staged(named.join(smallest, "label").select("digest", "component"), "shingle-components")
    found = rows.select("id", "size", "digest").join(named, "digest", "left")
    return found.select("id", "size", F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component")).alias("component"))


def _pairs_left(entries: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of nodes in groups that meet, may overlap and have different labels."""
    spread = labels.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("members"))
    whole = spread.select(F.col("group").alias("node"), "members", F.when(F.col("low") == F.col("high"), F.col("low")).alias("label"))
    known = staged(entries.select("shingle", "node", "place").join(whole, "node"), "shingle-labelled")
    open_ = known.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.sum("members").alias("n"),
                                         F.bool_or(F.col("label").isNull()).alias("mixed"))
    # Two lone nodes have been compared already.
    open_ = staged(open_.where("n > 2 and (mixed or low != high)").select("shingle", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")), "shingle-open")
    # The members of each group meet under all shingles of their prefix.
    opened = (known.select("shingle", F.col("node").alias("group"), "place").join(open_, "shingle")
              .join(labels.select("group", "node", "size", "label"), "group"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (opened.withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("shingle", F.least("block", "with"), F.greatest("block", "with")).alias("bucket"),
                     "block", (F.col("block") == F.col("with")).alias("single"), "node", "size", "place", "label"))

    def apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = np.searchsorted(rows["bucket"], rows["bucket"].iloc[-1]) if len(rows) else 0
            yield from pairs_apart(rows[:last], percent)
            rest = rows[last:]
        if rest is not None:
            yield from pairs_apart(rest, percent)

    return dealt.repartition("bucket").sortWithinPartitions("bucket", "size").mapInPandas(apart, "a long, b long").distinct()


def overlap_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its set of 4-word shingles and the smallest document id linked to it.

    Documents are linked when they share at least 85% of their shingles.
    """
    found = overlap_components(read_table(spark, folder, "documents"), shingle_words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
