"""Periodic runs in texts: stretches of words that repeat the same few words over and over.

A run's repeating unit, turned so that it starts at its smallest rotation, is the longest Lyndon word at
its place, in one of the two orders of the alphabet. The first phase of Baier's suffix sorting groups
suffixes by exactly that word. So both groupings give all candidates, at most two for each place, and
comparing the text with itself from there on tells how far the run reaches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.shingle_join import MIX


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    ``ranks`` uses all numbers from 0 to its largest. Groups are taken from the highest down. Each
    member points to the nearest place before it that lies in a lower group. That place's word goes on
    with the words of the members pointing to it, and it rises above those of its group with fewer.
    """
    group = list(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    taken = [False] * len(members)
    length, pointer = [1] * len(ranks), [-1] * len(ranks)
    current = len(members) - 1
    while current >= 0:
        taken[current] = True
        pointed: dict[int, int] = {}
        width = 0
        for place in members[current]:
            if group[place] != current:
                continue  # it has risen since
            width = length[place]
            target = place - 1
            while target >= 0 and taken[group[target]]:
                target = pointer[target]
            pointer[place] = target
            if target >= 0:
                pointed[target] = pointed.get(target, 0) + 1
        rising: dict[tuple[int, int], list[int]] = {}
        for target, times in pointed.items():
            rising.setdefault((times, group[target]), []).append(target)
        for times, old in sorted(rising, reverse=True) if len(rising) > 1 else rising:
            # The new group lies right above the old one, and below those that rose by more words.
            new = len(members)
            members.append(rising[times, old])
            taken.append(False)
            lower.append(old)
            upper.append(upper[old])
            lower[upper[old]] = upper[old] = new
            for target in members[new]:
                group[target] = new
                length[target] += times * width
        current = lower[current]
    return length


def common_length(data: bytes, i: int, j: int) -> int:
    """How many four-byte words are equal from places ``i`` and ``j`` on; ``i`` comes first."""
    found, step = 0, 4
    while data[4 * (i + found):4 * (i + found + step)] == data[4 * (j + found):4 * (j + found + step)]:
        found += step
        step *= 2
    while step := step // 2:
        if data[4 * (i + found):4 * (i + found + step)] == data[4 * (j + found):4 * (j + found + step)]:
            found += step
    return found


def _runs_within(words: np.ndarray, shortest: int) -> set[tuple[int, int, int]]:
    """Runs ``(start, period, length)`` of one stretch of word numbers."""
    size = len(words)
    alphabet, ranks = np.unique(words, return_inverse=True)
    data, mirrored = words.astype(np.int32).tobytes(), words[::-1].astype(np.int32).tobytes()
    found = set()
    for order in (ranks, len(alphabet) - 1 - ranks):
        periods = np.array(lyndon_lengths(order.tolist()))
        place = np.flatnonzero(np.arange(size) + periods <= size)
        period = periods[place]
        # The unit must go on at one of its ends.
        after = (place + period < size) & (words[place] == words[np.minimum(place + period, size - 1)])
        ahead = (place > 0) & (words[place - 1] == words[place + period - 1])
        near = (after | ahead) & (2 * period <= size)
        reached: dict[int, int] = {}
        for i, p in zip(place[near].tolist(), period[near].tolist()):
            if reached.get(p, 0) >= i + p:
                continue  # the unit lies in a run that is known
            back = common_length(mirrored, size - i - p, size - i)
            length = back + p + common_length(data, i, i + p)
            if length >= 2 * p:
                reached[p] = i - back + length
                if length >= shortest:
                    found.add((i - back, p, length))
    return found


def word_runs(words: list[bytes], shortest: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of at least ``shortest`` words, by start and period.

    A run repeats at least twice, its period is the smallest, and it can't be extended. All its words
    lie in stretches of half the least length that occur again, so only such parts of a text are searched.
    """
    if len(words) < shortest:
        return np.empty((0, 3), np.int64)
    first: dict[bytes, int] = {}
    numbers = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
    half = (shortest + 1) // 2
    stretch = np.zeros(len(words) - half + 1, np.uint64)
    for at in range(half):
        stretch = (stretch ^ (stretch >> np.uint64(31))) * MIX + numbers[at:at + len(stretch)].view(np.uint64)
    order = np.argsort(stretch, kind="stable")
    same = np.diff(stretch[order]) == 0
    again = np.zeros(len(words) + 1, np.int64)
    for places in (order[1:][same], order[:-1][same]):
        np.add.at(again, places, 1)
        np.add.at(again, places + half, -1)
    inside = np.diff(np.cumsum(again) > 0, prepend=False).nonzero()[0]
    runs = [(start + a, length, period) for a, b in zip(inside[::2].tolist(), inside[1::2].tolist()) if b - a >= shortest
            for start, period, length in _runs_within(numbers[a:b], shortest)]
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run holds beyond its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(documents: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for every row: the text's runs, and the text without its repeats.

    ``runs`` is an array of ``(start, length, period)``, counted in words from 0 and sorted by start and
    period. Words are separated by ASCII white space, and ``collapsed`` joins those that stay by one
    blank. A null or blank text has no runs and an empty ``collapsed``. Every row is a text of its own,
    also if it repeats another or has no id.
    """
    @F.pandas_udf("runs array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = word_runs(words, shortest)
            rows.append((runs.ravel(), b" ".join(without_repeats(words, runs)).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = documents.select(F.col(id_col).alias("id"), search(F.col(text_col)).alias("found"))
    run = lambda i: F.struct(*(F.get("found.runs", 3 * i + k).alias(name) for k, name in enumerate(("start", "length", "period"))))
    places = F.sequence(F.lit(0), (F.size("found.runs") / 3).cast("int") - 1)
    runs = F.when(F.size("found.runs") > 0, F.transform(places, run)).otherwise(F.array().cast("array<struct<start:long,length:long,period:long>>"))
    return found.select("id", runs.alias("runs"), "found.collapsed")
