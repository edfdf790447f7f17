"""Balanced label propagation: documents with equal texts gather in the same shard while shards stay even."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statlake.llm.staging import staged
from statlake.sources.tables import read_table

BUCKET_ROWS = 50_000
#: Groups with at least this part of a shard's rows are placed one by one; there are at most as many times the shards.
LARGE = 100


def accepted_shares(flows: dict[tuple[int, int], int], loads: list[int], quota: float) -> list[float]:
    """The share of its would-be arrivals that each shard takes, so that none exceeds ``quota``.

    ``flows`` counts the rows that want to move from one shard to another. A shard has room for what
    leaves it, which in turn depends on the other shards' shares.
    """
    shares = [1.0] * len(loads)
    for _ in range(100):
        for t in range(len(loads)):
            wanted = sum(n for (_, to), n in flows.items() if to == t)
            left = sum(n * shares[to] for (of, to), n in flows.items() if of == t)
            shares[t] = min(1.0, max(0.0, quota - loads[t] + left) / wanted) if wanted else 1.0
    return shares


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), index + 1)


def _loads(rows: DataFrame, shards: int) -> list[int]:
    counts = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def planned_places(sizes: dict, quotas: list[int]) -> list[tuple]:
    """``(group, first, end, shard)``: the rows of each large group, from ``first`` up to ``end``, that a shard takes.

    Larger groups choose first. A group goes whole to the fullest shard that has room for it. If there
    is none, it fills the roomiest shards one after the other.
    """
    room, places = list(quotas), []
    for group, size in sorted(sizes.items(), key=lambda one: (-one[1], one[0])):
        at = 0
        while at < size:
            fits = [s for s in range(len(room)) if room[s] >= size - at]
            s = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            taken = min(size - at, room[s])
            places.append((group, at, at + taken, s))
            room[s] -= taken
            at += taken
    return places


def propagate(linked: DataFrame, held: list[int], quota: float) -> DataFrame:
    """Give all rows ``(row, group, shard)`` of a group the same shard: the one that holds most of them, if it has room.

    ``held`` counts the rows that shards hold already, and ``quota`` bounds a shard. Equal texts are all
    neighbours of each other, so their labels agree after one round. Groups that their shard can't take
    are dealt to the others in proportion to the room that is left.
    """
    shards = len(held)
    cells = staged(linked.groupBy("group", "shard").agg(F.count("*").alias("n")), "shard-cells")
    best = cells.groupBy("group").agg(F.sum("n").alias("rows"), F.max(F.struct("n", F.xxhash64("group", "shard"), "shard")).alias("best"))
    wishes = staged(best.select("group", "rows", F.col("best.shard").alias("target")), "shard-wishes")
    moves = cells.join(wishes, "group").where("shard != target").groupBy("shard", "target").agg(F.sum("n").alias("n"))
    loads = [a + b for a, b in zip(held, _loads(linked, shards))]
    shares = accepted_shares({(r["shard"], r["target"]): r["n"] for r in moves.collect()}, loads, quota)

    def place(seed: int) -> Column:
        return F.pmod(F.xxhash64("group", F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0

    goes = place(0) < _pick(shares, F.col("target"))
    taken = {r["target"]: r["n"] for r in wishes.where(goes).groupBy("target").agg(F.sum("rows").alias("n")).collect()}
    room = [max(0.0, quota - held[s] - taken.get(s, 0)) for s in range(shards)]
    bounds = [sum(room[:s + 1]) / (sum(room) or 1.0) for s in range(shards)]
    other = F.lit(max(range(shards), key=room.__getitem__))
    for s in reversed(range(shards)):
        if room[s]:
            other = F.when(place(1) < bounds[s], s).otherwise(other)
    homes = wishes.select("group", F.when(goes, F.col("target")).otherwise(other).alias("shard"))
    return linked.drop("shard").join(homes, "group")


def numbered(rows: DataFrame, within: str, buckets: int) -> DataFrame:
    """Add ``slot``, the number from 0 of each row ``(row, rank, key)`` in its ``within``: by rank, equal keys side by side."""
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    before = Window.partitionBy(within).orderBy("rank", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(within, "rank", "bucket").agg(F.count("*").alias("n")).select(
        within, "rank", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy(within, "rank", "bucket").orderBy("key", "row"))
    return (dealt.withColumn("number", number).join(starts, [within, "rank", "bucket"])
            .withColumn("slot", F.col("start") + F.col("number") - 1).drop("bucket", "number", "start"))


def even_slots(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """Give rows ``(row, rank, key, shard)`` gapless slots in shards of exactly ``quotas`` rows.

    Rows beyond a shard's quota fill the free slots of others. Those of the highest rank go first, and
    rows with equal keys go together.
    """
    shards = len(quotas)
    loads = _loads(rows, shards)
    slots = numbered(rows, "shard", max(1, sum(loads) // (shards * BUCKET_ROWS)))
    over, free, spare = [], [], 0
    for s in range(shards):
        over.append(sum(max(0, loads[k] - quotas[k]) for k in range(s)))
        if loads[s] < quotas[s]:
            free.append((spare, s))
            spare += quotas[s] - loads[s]
    excess = _pick(over, F.col("shard")) + F.col("slot") - _pick(quotas, F.col("shard"))
    target = F.struct(F.col("shard").alias("shard"), F.col("slot").alias("slot"))
    moved = None
    for start, s in reversed(free):  # the last free range that starts at or before the excess row's number
        place = F.struct(F.lit(s).alias("shard"), (excess - start + loads[s]).alias("slot"))
        moved = (F.when(excess >= start, place) if moved is None else moved.when(excess >= start, place))
    if moved is not None:
        target = F.when(F.col("slot") >= _pick(quotas, F.col("shard")), moved).otherwise(target)
    return slots.withColumn("_to", target).select("row", F.col("_to.shard").cast("int").alias("shard"), F.col("_to.slot").cast("long").alias("slot"))


def balanced_shards(documents: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row.

    Row counts of shards differ by one at most; slots count from 0 in each shard. Rows with equal
    texts are linked (null counts as empty) and share a shard as far as that allows; a text with more
    rows than a shard holds fills several. ``size`` is the text's UTF-8 bytes and eight. Rows that
    repeat an id or have none are placed one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("group"))
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    # Read back, the groups are a plain side of the join, so Spark can split a text with very many copies.
    groups = staged(rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "rank", F.when(F.col("n") * shards * LARGE >= total, 0).otherwise(1)), "shard-groups")
    known = staged(rows.select("row", "group", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
                   .join(groups.drop("n"), "group", "left").withColumn("rank", F.coalesce("rank", F.lit(2))), "shard-links")
    places = planned_places({bytes(r["group"]): r["n"] for r in groups.where("rank = 0").collect()}, quotas)
    held = [sum(end - first for _, first, end, shard in places if shard == s) for s in range(shards)]
    plan = documents.sparkSession.createDataFrame(places, "group binary, first long, end long, shard int")
    large = numbered(known.where("rank = 0").select("row", "group", "rank", F.col("row").alias("key")), "group", shards * (1 + total // (shards * BUCKET_ROWS)))
    large = large.join(F.broadcast(plan), "group").where("slot >= first and slot < end").select("row", "rank", "key", "shard")
    small = propagate(known.where("rank = 1").select("row", "group", "shard"), held, total / shards)
    small = small.select("row", F.lit(1).alias("rank"), F.xxhash64("group").alias("key"), "shard")
    alone = known.where("rank = 2").select("row", "rank", F.col("row").alias("key"), "shard")
    slots = even_slots(staged(large.unionByName(small).unionByName(alone), "shard-labels"), quotas)
    return rows.join(slots, "row").select("id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, with equal texts side by side."""
    placed = balanced_shards(read_table(spark, folder, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
