"""Packing documents into fixed-length token sequences of balanced attention cost."""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import read_table

POOL_TOKENS = 4 << 20
PIECES = "id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
END_OF_TEXT = "<|endoftext|>"
#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file. The end-of-text mark is one token, also inside a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(tokenizer: tiktoken.Encoding, text: str | None) -> list[int]:
    """The ids of a text; a null text has none."""
    return tokenizer.encode(text or "", allowed_special="all")


def attention_cost(tokens: int, linear: float = 1.0, quadratic: float = 1.0 / 512) -> float:
    """Estimated cost of a piece that attends to itself alone."""
    return linear * tokens + quadratic * tokens * tokens


def balanced_pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of these lengths.

    Full sequences are cut off long documents first. The rests are dealt out in descending cost,
    each to the sequence with the lowest cost so far that still has room for it. There are just
    enough sequences for all tokens; when none has room for a whole rest, it fills the emptiest
    one and goes on with what is left. So all sequences but one sequence's worth are full.
    """
    pieces, rests, sequence = [], [], 0
    for k, length in enumerate(lengths):
        whole = length // capacity
        pieces += [(k, i * capacity, capacity, sequence + i, 0) for i in range(whole)]
        sequence += whole
        if length % capacity:
            rests.append((length % capacity, k, whole * capacity))
    rests.sort(key=lambda rest: (-attention_cost(rest[0]), rest[1]))
    count = -(-sum(r[0] for r in rests) // capacity)
    heaps = [[] for _ in range(capacity + 1)]  # open sequences by free tokens: cost, sequence, free tokens
    heaps[capacity] = [(0.0, sequence + i, capacity) for i in range(count)]
    leaves, none = capacity + 1, (float("inf"), 0, 0)
    cheapest = [none] * (2 * leaves)  # a binary tree over the heaps' heads, for the cheapest in a range

    def update(free: int) -> None:
        at = free + leaves
        cheapest[at] = heaps[free][0] if heaps[free] else none
        while at > 1:
            at >>= 1
            cheapest[at] = min(cheapest[2 * at], cheapest[2 * at + 1])

    def with_room(length: int) -> tuple[float, int, int]:
        low, high, found = length + leaves, 2 * leaves, none
        while low < high:
            if low & 1:
                found = min(found, cheapest[low])
                low += 1
            if high & 1:
                high -= 1
                found = min(found, cheapest[high])
            low, high = low >> 1, high >> 1
        return found

    update(capacity)
    for length, k, start in rests:
        while length:
            cost, at, free = with_room(length)
            if not free:
                cost, at, free = next(heaps[n][0] for n in range(length - 1, 0, -1) if heaps[n])
            heapq.heappop(heaps[free])
            update(free)
            part = min(length, free)
            pieces.append((k, start, part, at, capacity - free))
            if part < free:
                heapq.heappush(heaps[free - part], (cost + attention_cost(part), at, free - part))
                update(free - part)
            start, length = start + part, length - part
    return pieces


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    A document's tokens are its text's ids and ``end_id``; a null text has none of its own. Pieces
    cover each token once. Rows that repeat an id are separate documents. Each Spark partition packs
    its rows in pools of a few million tokens, so nothing is shuffled and one sequence in a pool is
    left partly empty at most. ``tokenizer_path`` is a file of
    token ranks that the executors can read.
    """
    id_type = documents.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        names, tokens, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                names.append(name)
                tokens.append(array("I", [*token_ids(tokenizer, text), end_id]).tobytes())
                held += len(tokens[-1]) // 4
                if held >= POOL_TOKENS:
                    yield placed(names, tokens, sequence)
                    sequence += held // capacity + 1
                    names, tokens, held = [], [], 0
        if names:
            yield placed(names, tokens, sequence)

    def placed(names: list, tokens: list[bytes], sequence: int) -> pd.DataFrame:
        pieces = balanced_pack([len(t) // 4 for t in tokens], capacity)
        return pd.DataFrame({
            "id": pd.Series([names[k] for k, *_ in pieces], dtype="object"),
            "start": [p[1] for p in pieces], "length": [p[2] for p in pieces],
            "ids_crc32": [zlib.crc32(tokens[k][4 * a:4 * (a + n)]) for k, a, n, *_ in pieces],
            "doc_tokens": [len(tokens[p[0]]) // 4 for p in pieces],
            "sequence_id": [sequence + p[3] for p in pieces], "offset": [p[4] for p in pieces]})

    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(pack, PIECES.format(id=id_type))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 1024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumnRenamed("id", "doc_id")
