"""Lyndon words and periodic runs against their definitions, on small made-up texts."""

import random
import re

import pytest

from statlake.llm import repeats

DOCS = "doc_id long, text string, runs string, found string, collapsed string"


def plain_lyndon(word):
    """Longest prefix of each suffix that is smaller than all its own proper suffixes."""
    return [max(k for k in range(1, len(word) - i + 1) if all(word[i:i + k] < word[i + j:i + k] for j in range(1, k)))
            for i in range(len(word))]


def plain_runs(words, shortest):
    """Maximal stretches by trying all periods, the smallest first."""
    found, seen = [], set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= 2 * period and (start, length) not in seen:
                    seen.add((start, length))
                    if length >= shortest:
                        found.append((start, length, period))
                start = i - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def periodic_words(rng):
    """Made-up words over a small alphabet, parts of them repeated."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.randrange(rng.choice([2, 3, 20])) for _ in range(rng.randrange(1, 9))]
        words += (unit * rng.randrange(1, 6))[:rng.randrange(1, 40)]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_lyndon_lengths_match_the_definition(seed):
    rng = random.Random(seed)
    for _ in range(300):
        word = periodic_words(rng)
        ranks = [sorted(set(word)).index(w) for w in word]
        assert repeats.lyndon_lengths(ranks) == plain_lyndon(word)


@pytest.mark.parametrize("seed, shortest", [(1, 12), (2, 2), (3, 5), (4, 12)])
def test_runs_match_the_definition(seed, shortest):
    rng = random.Random(seed)
    for _ in range(400):
        words = [b"%d" % w for w in periodic_words(rng)]
        assert list(map(tuple, repeats.word_runs(words, shortest).tolist())) == plain_runs(words, shortest)


def test_words_that_repeat_at_every_scale():
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 3000:
        a, b = b, b + a
    assert list(map(tuple, repeats.word_runs(b[:700], 12).tolist())) == plain_runs(b[:700], 12)
    assert len(repeats.word_runs(b, 12)) > 500
    assert repeats.word_runs([b"w"] * 300_000, 12).tolist() == [[0, 300_000, 1]]


@pytest.mark.parametrize("some", [True, False])
def test_rows_of_a_table(spark, some):
    # Made-up texts: nulls, blanks, odd white space, repeated rows, a missing id.
    texts = [None, "", " \n", "one", "a b " * 9, "x\x0by\t" * 7 + "z", "Ä b " * 6 + "ä b", "a b " * 9, "n " * 11, "n " * 12]
    rows = [(i, t, "x", None, "y") for i, t in enumerate(texts)] + [(4, "a b " * 9, None, None, None), (None, "c " * 20, None, None, None)]
    found = repeats.periodic_runs(spark.createDataFrame(rows if some else [], DOCS)).collect()
    want = []
    for r in rows if some else []:
        words = re.findall("[^\x20\x09-\x0D]+", r[1] or "")
        runs = plain_runs(words, 12)
        want.append((r[0], runs, plain_collapse(words, runs)))
    assert sorted(str((r.id, [tuple(run) for run in r.runs], r.collapsed)) for r in found) == sorted(map(str, want))
