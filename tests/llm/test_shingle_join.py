"""The shingle join against a comparison of all pairs, on small made-up tables."""

import random
import re

import numpy as np
import pytest

from statlake.llm import shingle_join

DOCS = "doc_id long, text string, size string, component string, node string, label string"


def plain_set(text, k):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_components(rows, k, percent):
    """(id, size, component) by comparing all pairs of rows."""
    sets = [plain_set(text, k) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    least = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            least[x] = min(i, least.get(x, i))
    return [(i, len(s), least.get(x) if s else i) for (i, _), s, x in zip(rows, sets, label)]


def edited_texts(seed, originals, copies):
    """Made-up texts over a small vocabulary, each with copies in which some words are changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(originals):
        words = [f"w{rng.randrange(40)}" for _ in range(rng.choice([3, 4, 7, 9, 30, 80, 200]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(copies)):
            other = list(words)
            for _ in range(rng.randrange(1, 2 + len(words) // 25)):
                other[rng.randrange(len(other))] = f"w{rng.randrange(60)}"
            texts.append(" ".join(other[rng.randrange(3):]))
    return texts


def check(spark, texts, k, percent):
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in rows], DOCS)
    found = shingle_join.overlap_components(table, k, percent).collect()
    assert sorted(map(tuple, found)) == sorted(plain_components(rows, k, percent))


@pytest.mark.parametrize("seed, k, percent", [(1, 4, 85), (2, 5, 80), (3, 1, 60)])
def test_components_equal_all_pairs(spark, seed, k, percent):
    check(spark, edited_texts(seed, 40, 8), k, percent)


def test_frequent_shingles_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 5)
    # All shingles look equally rare, so prefixes meet often.
    monkeypatch.setattr(shingle_join, "tally", lambda *_: np.ones(1 << shingle_join.COUNTER_BITS))
    check(spark, edited_texts(4, 6, 40), 4, 85)


def test_odd_rows(spark):
    # Made-up texts: nulls, blanks, odd white space, repeats, one very long text.
    texts = [None, "", " \t\n", "a", "A", "a b c", "a  b\x0bc", "a b c d e", "Ä b c d", "ä b c d", "w " * 40_000, "a b c d"]
    rows = [*enumerate(texts), (3, "a"), (None, "a b c"), (None, "q r s t u"), (None, None)]
    table = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], DOCS)
    found = shingle_join.overlap_components(table, 4, 85).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_components(rows, 4, 85)))


def test_no_rows(spark):
    assert shingle_join.overlap_components(spark.createDataFrame([], DOCS)).count() == 0


def test_bitmaps_differ_in_no_more_bits_than_sets_in_shingles(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (1, 60, 64, 70, 500, 3000):
        a = np.unique(rng.integers(0, 1 << 63, size, np.int64)).view(np.uint64)
        b = np.unique(np.r_[a[size // 10:], rng.integers(0, 1 << 63, size // 5 + 1, np.int64).view(np.uint64)])
        rows.append((shingle_join.parity(a).tolist(), shingle_join.parity(b).tolist(), len(np.setxor1d(a, b))))
    table = spark.createDataFrame(rows, "a array<long>, b array<long>, differ long")
    found = table.select(shingle_join.parity_distance("a", "b").alias("bits"), "differ").collect()
    assert all(0 < r.bits <= r.differ for r in found)
