"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for looser notations.

The field scores whole candidate spans by their shape and surroundings. Dynamic programming over spans of
bounded length then chooses boundaries and kinds together. It learns from the exact patterns' own matches in
the corpus, some of them rewritten as people write them (a phone number without its plus, an address with
"(at)"), so it adds spans that the patterns miss; it never removes theirs.
"""

from __future__ import annotations

import hashlib
import random
import re
from array import array
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TOKEN = re.compile(r"[0-9]+|[^\W0-9_]+|[^\w\s]|_")
AT = re.compile(r"@|[\[(]\x20?at\x20?[\])]", re.I)
HINT = re.compile(AT.pattern + r"|[0-9](?:[\x20().-]{0,3}[0-9]){8}|(?<![0-9])[0-9]{1,3}(?:\x20?\.\x20?[0-9]{1,3}){3}(?![0-9])", re.I)
MOST_TOKENS = 14  # of a span
MOST_KNOWN = 50_000  # looks of spans whose scores are kept
DIGITS = set("0123456789")
AROUND = 48  # characters before and after a hint
Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn check."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the exact patterns, by kind and start; each pattern takes time in proportion to the text."""
    out, last = [], 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            last = found.end()
            out.append((0, start, last))
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for found in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", found[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *found.span()))
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around hints of personal data; overlapping ones are joined."""
    start, end = None, -1
    for hint in HINT.finditer(text):
        if start is not None and hint.start() - AROUND > end:
            yield start, end
            start = None
        start, end = max(0, hint.start() - AROUND) if start is None else start, min(len(text), hint.end() + AROUND)
    if start is not None:
        yield start, end


Traits = tuple[str, int, bool, bool, bool, bool]


def candidates(text: str) -> Iterator[tuple[int, list[tuple[int, int, Traits]]]]:
    """For each token in turn, its end and the spans ending there that could be personal data, as ``(tokens, start, traits)``.

    Such spans have a bounded number of tokens, hold digits or "at" and have no outer mark but + and (. The
    traits are the span's shape, number of digits, whether they pass the Luhn check, whether it holds "at",
    and whether other characters touch it left and right. Only the last few tokens are held in memory.
    """
    near: deque[tuple[int, bool, str, str, int, str]] = deque(maxlen=MOST_TOKENS)
    signs, at, last = AT.finditer(text), -1, 0  # the latest "at" that has ended starts at ``at``
    sign = next(signs, None)
    for found in TOKEN.finditer(text):
        start, end = found.span()
        token, first = found[0], text[start]
        form = f"d{min(end - start, 5)}" if first.isdigit() else "a" if first.isalpha() else first
        near.appendleft((start, first.isalnum() or first in "+(", form, " " if start > last else "", sum(map(str.isdigit, token)), token if first in DIGITS else ""))
        last = end
        while sign and sign.end() <= end:
            at, sign = sign.start(), next(signs, None)
        spans = []
        if first.isalnum():
            right = end < len(text) and text[end].isalnum()
            shape, gap, count, digits = "", "", 0, ""
            for n, (begin, opens, form, before, some, own) in enumerate(near, 1):
                shape, gap, count, digits = form + gap + shape, before, count + some, own + digits
                if opens and (count >= 4 or at >= begin):
                    passes = 13 <= len(digits) <= 19 and luhn(digits)
                    spans.append((n, begin, (shape, min(len(digits), 20), passes, at >= begin, begin > 0 and not text[begin - 1].isspace(), right)))
        yield end, spans[::-1]


def span_features(traits: Traits) -> list[str]:
    """What a span looks like as a whole, and what touches it."""
    shape, digits, passes, sign, left, right = traits
    marks = "".join(sorted({c for c in shape if not c.isalnum() and c != " "}))
    numbers, tokens = shape.count("d"), sum(not c.isdigit() and c != " " for c in shape)
    kinds = "digits" if digits and tokens - len(marks) <= numbers + len(marks) else "mixed"
    return ["any", f"shape {shape}", f"digits {digits}", f"digits {digits} marks {marks}", f"marks {marks} {kinds}",
            f"left {left}", f"right {right}", f"luhn {passes}", f"tokens {tokens}", f"at {sign} {left} {right}"]


@dataclass
class Lattice:
    """A window's tokens and candidate spans, those that end at the same token side by side."""

    tokens: list[tuple[int, int]]
    first: np.ndarray
    last: np.ndarray
    features: list[list[str]]


def lattice(text: str) -> Lattice:
    """All candidate spans of a short window, to learn from."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    found = [(j - n + 1, j, span_features(traits)) for j, (_, spans) in enumerate(candidates(text)) for n, _, traits in spans]
    return Lattice(tokens, np.array([i for i, *_ in found], int), np.array([j for _, j, _ in found], int), [features for *_, features in found])


def _sums(grid: Lattice, scores: np.ndarray) -> tuple[np.ndarray, float]:
    """Probability of each candidate span and kind, and the log of the total weight; a token outside spans weighs one."""
    n = len(grid.tokens)
    cuts = np.searchsorted(grid.last, np.arange(n + 1))
    span = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
    forward, backward = np.zeros(n + 1), np.zeros(n + 1)
    for t in range(n):
        rows = slice(cuts[t], cuts[t + 1])
        forward[t + 1] = np.logaddexp.reduce(np.r_[forward[t], forward[grid.first[rows]] + span[rows]])
    order = np.argsort(grid.first, kind="stable")
    begins = np.searchsorted(grid.first[order], np.arange(n + 1))
    for t in reversed(range(n)):
        rows = order[begins[t]:begins[t + 1]]
        backward[t] = np.logaddexp.reduce(np.r_[backward[t + 1], backward[grid.last[rows] + 1] + span[rows]])
    return np.exp(forward[grid.first][:, None] + scores + backward[grid.last + 1][:, None] - forward[n]), forward[n]


@dataclass
class SpanField:
    """Weights of span features for each kind."""

    weights: dict[str, np.ndarray]
    known: dict[Traits, tuple[float, int]] = field(default_factory=dict, repr=False, compare=False)

    def best_kind(self, traits: Traits) -> tuple[float, int]:
        """The score of a span's likeliest kind, and that kind; spans that look alike are scored once."""
        if (found := self.known.get(traits)) is None:
            if len(self.known) >= MOST_KNOWN:
                self.known.clear()
            none = np.full(len(KINDS), -0.5)
            scores = sum((self.weights.get(f, none) for f in span_features(traits)), np.zeros(len(KINDS)))
            found = self.known[traits] = float(scores.max()), int(scores.argmax())
        return found

    def decode(self, text: str) -> list[Span]:
        """The best division of a window into spans and other tokens.

        A token keeps the place and kind of the best span that ends there, if any, so memory does not
        grow with the number of candidates.
        """
        if not self.weights:
            return []
        best = deque([0.0], maxlen=MOST_TOKENS + 1)  # weight of the best division before each of the last tokens, latest first
        ends, starts, sizes, kinds = array("q"), array("q"), array("b"), array("b")
        for end, spans in candidates(text):
            top, start, size, kind = best[0], -1, 1, 0
            for n, begin, traits in spans:
                score, likeliest = self.best_kind(traits)
                if best[n - 1] + score > top:
                    top, start, size, kind = best[n - 1] + score, begin, n, likeliest
            best.appendleft(top)
            ends.append(end)
            starts.append(start)
            sizes.append(size)
            kinds.append(kind)
        out, t = [], len(ends) - 1
        while t >= 0:
            if starts[t] >= 0:
                out.append((kinds[t], starts[t], ends[t]))
            t -= sizes[t]
        return out[::-1]


def rewritten(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """A window whose phone numbers and addresses are written more loosely."""
    out, places, at = "", [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        span = text[start:end]
        if kind == 3 and (short := re.sub(r"^\+[0-9]{1,3}[\x20.-]*", "", span)) and sum(c.isdigit() for c in short) >= 9:
            span = short
        elif kind == 0:
            span = span.replace("@", rng.choice([" (at) ", " [at] ", "(at)", " (AT) ", " ( at ) "]))
        elif kind == 1:
            span = span.replace(".", rng.choice([" . ", ". "]))
        out += text[at:start]
        places.append((kind, len(out), len(out) + len(span)))
        out, at = out + span, end
    return out + text[at:], places


def fit_span_field(documents: DataFrame, sample_rows: int = 20_000, sample_windows: int = 500, epochs: int = 12) -> SpanField:
    """Learn from windows of about ``sample_rows`` rows with a column ``text``, at most ``sample_windows`` of them.

    Without any match of the exact patterns there is nothing to learn, and the field finds nothing.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"window": [t[a:b] for t in batch["text"] for a, b in windows(t) if b - a < 400]}, dtype=object)

    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    rows = documents.where(F.col("text").isNotNull() & (place < sample_rows / max(1, documents.count()))).select("text")
    texts = [r["window"] for r in rows.mapInPandas(cut, "window string").distinct().orderBy(F.xxhash64("window")).limit(sample_windows).collect()]
    rng, examples = random.Random(7), []
    for text in texts:
        spans = pattern_spans(text)
        examples.append((text, spans))
        if any(kind in (0, 1, 3) for kind, *_ in spans):
            examples.append(rewritten(text, spans, rng))
    if not any(spans for _, spans in examples):
        return SpanField({})
    grids = [(lattice(text), {(a, b): kind for kind, a, b in spans}) for text, spans in examples]
    names = {f: i for i, f in enumerate(sorted({f for grid, _ in grids for features in grid.features for f in features}))}
    weights, squares = np.zeros((len(names), len(KINDS))), np.full((len(names), len(KINDS)), 1e-6)
    ready = []
    for grid, spans in grids:
        if len(grid.first):
            gold = np.zeros((len(grid.first), len(KINDS)))
            for k, (i, j) in enumerate(zip(grid.first, grid.last)):
                if (kind := spans.get((grid.tokens[i][0], grid.tokens[j][1]))) is not None:
                    gold[k, kind] = 1
            ready.append((grid, np.array([[names[f] for f in features] for features in grid.features]), gold))
    for _ in range(epochs):
        rng.shuffle(ready)
        for grid, ids, gold in ready:
            slope = gold - _sums(grid, weights[ids].sum(1))[0]
            used, back = np.unique(ids, return_inverse=True)
            step = np.zeros((len(used), len(KINDS)))
            np.add.at(step, back.reshape(ids.shape), slope[:, None, :])
            step -= 0.002 * weights[used]
            squares[used] += step * step
            weights[used] += 0.3 * step / np.sqrt(squares[used])
    return SpanField({f: weights[i] for f, i in names.items()})


def find_spans(text: str, model: SpanField) -> tuple[list[Span], list[Span]]:
    """The exact patterns' spans, and those that the field adds where no other span lies."""
    base = pattern_spans(text)
    taken, added = sorted((a, b) for _, a, b in base), []
    reach = list(accumulate((b for _, b in taken), max))  # where the spans up to each one end at the latest
    for start, end in windows(text):
        for kind, a, b in model.decode(text[start:end]):
            a, b = a + start, b + start
            cut = start and a == start or b == end < len(text)  # the window may have cut it
            before = bisect_left(taken, (b,))
            if not cut and not (before and reach[before - 1] > a):
                added.append((kind, a, b))
    return base, added


def joined(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by kind and start."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in sorted(spans))


def find_personal_data(documents: DataFrame, model: SpanField, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``added`` to every row: arrays of ``kind``, ``start`` and ``end`` (in code points, end exclusive).

    ``base`` holds the matches of the exact patterns, ``added`` what the field found besides. Whole texts are
    read; a null text has no span.
    """
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"base {spans}, added {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [find_spans(t or "", model) for t in texts]
        return pd.DataFrame([[[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(part)] for part in row] for row in rows], columns=["base", "added"])

    found = documents.withColumn("_found", find(F.col(text_col)))
    return found.withColumns({"base": F.col("_found.base"), "added": F.col("_found.added")}).drop("_found")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail addresses, IP addresses, card and phone numbers in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_span_field(documents)).select("doc_id", "base", "added")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    every = F.array_sort(F.concat("base", "added"), lambda a, b: F.when(
        _rank(a["kind"]) * 4_294_967_296 + a["start"] < _rank(b["kind"]) * 4_294_967_296 + b["start"], -1).otherwise(1))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.concat_ws(",", F.transform("base", place)).cast("binary"), 256).alias("base_sha256"),
                        F.concat_ws(",", F.transform(every, place)).alias("spans"))


def _rank(kind):
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)
