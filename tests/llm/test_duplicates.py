"""Near and exact duplicates against brute force on small, partly odd tables."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from statlake.llm import exact_dedup, simhash
from statlake.llm.components import connected_components

DOCS = "doc_id long, text string, component string, key string, fingerprint string"
# Made-up texts: nulls, blanks, odd white space, repeats, one very long text.
TEXTS = [None, "", " \t\n", "a", "A", "a b c", "a b  c", "a\x0bb c", "a b c d e", "x y", "Ä b c d", "ä b c d", "w " * 40_000, "ab c"]


def plain_fingerprint(text, k):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(values, distance):
    """Smallest reachable position for each value, by comparing all pairs."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if ((a ^ values[j]) & (2 ** 64 - 1)).bit_count() <= distance and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_match_the_definition():
    for text in TEXTS[:-2]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_components_equal_all_pairs(spark):
    rng = random.Random(5)
    values = [0, -1]
    for _ in range(12):  # made-up groups of close fingerprints, chains among them
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 30])):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.append(value - (1 << 64) if value >> 63 else value)
    values = sorted(set(values))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.hamming_links(df, 4)).collect()}
    assert [roots.get(v, v) for v in values] == [values[i] for i in plain_components(values, 4)]


def test_dense_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_ROWS", 7)
    values = sorted({(1 << i) | (1 << j) for i in range(20) for j in range(20)} | {(1 << 40) - 1})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.hamming_links(df, 4)).collect()}
    assert len(roots) == len(values) - 2 and set(roots.values()) == {1}


def test_link_sorted_keeps_groups_apart():
    value = np.array([1, 3, 1, 3], np.uint64)
    assert simhash.link_sorted(np.array([0, 0, 1, 1]), value, 4).tolist() == [0, 0, 2, 2]


@pytest.mark.parametrize("rows", [[], [(i, t, "x", None, "y") for i, t in enumerate(TEXTS)] + [(3, "a", None, None, None), (None, "q r s t u", None, None, None)]])
def test_near_duplicates_of_odd_rows(spark, rows):
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    label = plain_components([plain_fingerprint(r[1], 4) for r in rows], 4)
    least = {}
    for r, x in zip(rows, label):
        if r[0] is not None:
            least[x] = min(r[0], least.get(x, r[0]))
    key = lambda x: (x[0] is None, x)
    assert sorted(((r.id, r.component) for r in found), key=key) == sorted(((r[0], least.get(x)) for r, x in zip(rows, label)), key=key)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_of_odd_rows(spark, weak):
    rows = [(i, t, None, None, None) for i, t in enumerate(TEXTS)] + [(3, "a", None, None, None), (None, "a b c", None, None, None)]
    # With a weak key, different texts share a group and only their bytes tell them apart.
    key_of = (lambda digest: F.substring(digest, 1, 1)) if weak else exact_dedup.content_hash
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS), key_of=key_of).collect()
    groups = {}
    for r in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", r[1] or ""), []).append(r)
    want = []
    for text, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0]))[0]
        want += [(r[0], keep, len(members), r[0] == keep, hashlib.sha256(text.encode()).hexdigest()) for r in members]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, want))


def test_exact_duplicates_of_no_rows(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
