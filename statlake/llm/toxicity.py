"""Toxic spans tagged by a linear-chain conditional random field, and document scores from its marginals.

Documents are labelled as wholes. Words and word beginnings that occur far more often in toxic than in
clean documents label the tokens of toxic documents. The field learns from these tokens; forward and
backward sums give each token's probability, which a small logistic model turns into a document score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.staging import fold, labelled_sample, sampled_texts
from statlake.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
CHAIN = 64  # a text's words form chains of this length
CHAINS_AT_ONCE = 2048
WORDS_KEPT = 150_000
SAMPLE = 1500  # labelled documents of each label that the model learns from


def word_features(word: str) -> list[str]:
    """The lower-cased word itself and its beginnings of three to eight characters."""
    word = word.lower()
    return [f"{word}$", *(word[:k] for k in range(3, min(9, len(word) + 1)))]


def chain_marginals(emission: np.ndarray, length: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of the tag 1 at each place of two-tag chains, by forward and backward sums.

    ``emission`` (chains, places) is the log weight of tag 1 against tag 0; ``transition[a, b]`` is the
    log weight of tag b after a. Places from a chain's ``length`` on are not part of it.
    """
    chains, places = emission.shape
    weight = np.exp(np.clip(emission, -30, 30))
    step = np.exp(transition)
    forward, backward = np.empty((2, places, chains)), np.empty((2, places, chains))
    a = np.full(chains, 0.5), np.full(chains, 0.5)
    for t in range(places):
        if t:
            a = a[0] * step[0, 0] + a[1] * step[1, 0], a[0] * step[0, 1] + a[1] * step[1, 1]
        a = a[0], a[1] * weight[:, t]
        total = a[0] + a[1]
        a = forward[0, t], forward[1, t] = a[0] / total, a[1] / total
    b = np.ones(chains), np.ones(chains)
    for t in reversed(range(places)):
        inside = t + 1 < length
        if t + 1 < places:
            u, v = b[0], b[1] * weight[:, t + 1]
            u, v = step[0, 0] * u + step[0, 1] * v, step[1, 0] * u + step[1, 1] * v
            total = u + v
            b = np.where(inside, u / total, 0.5), np.where(inside, v / total, 0.5)
        backward[0, t], backward[1, t] = b
    off, on = forward[0] * backward[0], forward[1] * backward[1]
    return (on / (off + on)).T


def in_chains(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's values as rows of CHAIN places, and each row's length."""
    rows = -(-len(values) // CHAIN)
    table = np.zeros(rows * CHAIN)
    table[:len(values)] = values
    return table.reshape(rows, CHAIN), np.minimum(CHAIN, len(values) - CHAIN * np.arange(rows))


class Emissions(dict):
    """Log weights of words; those met so far are remembered."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
        return value


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 0.0]))

    def tag(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Each text's word marginals, in order; only a few texts are held at a time."""
        known = Emissions(self.weights, self.bias)
        held, size = [], 0

        def tagged() -> Iterator[np.ndarray]:
            tables = [in_chains(values) for values in held]
            if size:
                table, length = np.concatenate([t for t, _ in tables]), np.concatenate([n for _, n in tables])
                # Chains don't depend on each other; taken in blocks, a very long text needs little more than its own values.
                found = np.concatenate([chain_marginals(table[k:k + CHAINS_AT_ONCE], length[k:k + CHAINS_AT_ONCE], self.transition)
                                        for k in range(0, len(table), CHAINS_AT_ONCE)])
            at = 0
            for values, (table, _) in zip(held, tables):
                yield found[at:at + len(table)].ravel()[:len(values)] if len(values) else values
                at += len(table)

        for text in texts:
            held.append(np.fromiter((known[m[0]] for m in WORD.finditer(text or "")), float))
            size += len(held[-1])
            if size > 1 << 16:
                yield from tagged()
                held, size = [], 0
        yield from tagged()

    def score(self, marginals: np.ndarray) -> float:
        """The document's probability of being toxic."""
        return float(1 / (1 + np.exp(-self.document @ document_features(marginals))))


def document_features(marginals: np.ndarray) -> np.ndarray:
    """One, the largest marginal, and the logarithm of the expected number of words among those tagged."""
    return np.array([1.0, marginals.max(initial=0.0), np.log1p(marginals[marginals > 0.5].sum())])


def _unlike(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Positions of texts that don't repeat another's rarest-looking run of three words."""
    seen, keep = set(), []
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        mark = labels[i], min((zlib.crc32(" ".join(x).encode()) for x in zip(words, words[1:], words[2:])), default=-i)
        if mark not in seen:
            seen.add(mark)
            keep.append(i)
    return np.array(keep, int)


def fit_toxicity(labelled: DataFrame, per_label: int = SAMPLE, epochs: int = 60, max_chains: int = 3000) -> ToxicityModel:
    """Learn from the columns ``text`` and ``label`` (1 for toxic), about ``per_label`` rows of each label.

    Of the sample's chains with a toxic word, at most ``max_chains`` are learned from, chosen by a hash. The
    sample is small enough for the driver at any corpus size. Without both labels, no text is toxic.
    """
    sample = labelled_sample(labelled.where("text is not null and label in (0, 1)").select("text", "label"), "label", per_label).toPandas()
    sample = sample.sort_values(["label", "text"]).reset_index(drop=True)
    sample = sample.iloc[_unlike(sample["text"].tolist(), sample["label"].to_numpy())]
    toxic, model = sample["label"].to_numpy(int), ToxicityModel()
    if len(set(toxic)) < 2:
        return model
    words = [[m[0] for m in WORD.finditer(t)] for t in sample["text"]]
    seen = [Counter(), Counter()]
    for label, text in zip(toxic, words):
        seen[label].update({f for w in set(text) for f in word_features(w)})
    bad, good = toxic.sum(), (1 - toxic).sum()
    least = max(4, 0.02 * bad)
    strong = {f for f, n in seen[1].items() if n >= least and n / bad >= 8 * (seen[0][f] + 1) / good}
    ids = {f: i for i, f in enumerate(sorted(f for f in seen[1] | seen[0] if seen[1][f] + seen[0][f] >= least))}
    # Chains with a strong word of a toxic text teach the tag; as many others teach its absence.
    marked = {w for text in words for w in set(text) if not strong.isdisjoint(word_features(w))}
    chains = [(text[k:k + CHAIN], label) for text, label in zip(words, toxic) for k in range(0, len(text), CHAIN)]
    with_tag = [c for c in chains if c[1] and not marked.isdisjoint(c[0])]
    with_tag = sorted(with_tag, key=lambda c: zlib.crc32(" ".join(c[0]).encode()))[:max_chains]
    without = [c for c in chains if not c[1]]
    chains = with_tag + without[:: max(1, len(without) // max(500, len(with_tag)))]
    length = np.array([len(c) for c, _ in chains])
    tag, inside = np.zeros((len(chains), CHAIN)), np.arange(CHAIN) < length[:, None]
    place, feature = [], []
    for i, (text, label) in enumerate(chains):
        for t, word in enumerate(text):
            tag[i, t] = label and word in marked
            found = [ids[f] for f in word_features(word) if f in ids]
            place += [i * CHAIN + t] * len(found)
            feature += found
    place, feature = np.array(place, int), np.array(feature, int)
    weights, bias, transition = np.zeros(len(ids)), -3.0, np.zeros((2, 2))
    squares, squares_t, square_b = np.full(len(ids), 1e-8), np.full((2, 2), 1e-8), 1e-8
    pairs = inside[:, 1:]
    for _ in range(epochs):
        emission = bias + np.bincount(place, weights[feature], minlength=inside.size).reshape(inside.shape)
        on = chain_marginals(emission, length, transition)
        miss = np.where(inside, tag - on, 0)
        slope = np.bincount(feature, miss.ravel()[place], minlength=len(ids)) - 0.01 * weights
        # Expected tag pairs, from the marginals of neighbours taken as independent given the chain.
        slope_t = np.array([[(((1 - tag if not a else tag)[:, :-1] * (1 - tag if not b else tag)[:, 1:]
                               - (1 - on if not a else on)[:, :-1] * (1 - on if not b else on)[:, 1:]) * pairs).sum() for b in (0, 1)] for a in (0, 1)]) - 0.1 * transition
        squares, squares_t, square_b = squares + slope ** 2, squares_t + slope_t ** 2, square_b + miss.sum() ** 2
        weights, transition, bias = weights + 0.5 * slope / np.sqrt(squares), transition + 0.1 * slope_t / np.sqrt(squares_t), bias + 0.5 * miss.sum() / np.sqrt(square_b)
    model = ToxicityModel({f: float(weights[i]) for f, i in ids.items() if abs(weights[i]) > 1e-3}, float(bias), transition)
    x = np.array([document_features(m) for m in model.tag(sample["text"])])
    share = np.where(toxic == 1, 0.5 / bad, 0.5 / good)
    model.document = np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic model with balanced labels
        p = 1 / (1 + np.exp(-x @ model.document))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        model.document = model.document + np.linalg.solve(curve, x.T @ (share * (toxic - p)) - 1e-2 * model.document)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``spans`` to every row, from its whole text.

    ``spans`` holds the start and end (in code points, end exclusive) of each run of words that are more
    likely toxic than not. A null or empty text has no word, the score of a clean text, and no span.
    """
    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marginals in zip(texts, model.tag(texts)):
            spans: list[dict] = []
            if marginals.max(initial=0.0) > 0.5:
                last = -2
                for k, word in enumerate(WORD.finditer(text)):
                    if marginals[k] > 0.5:
                        if k == last + 1:
                            spans[-1]["end"] = word.end()
                        else:
                            spans.append({"start": word.start(), "end": word.end()})
                        last = k
            rows.append((model.score(marginals), spans))
        return pd.DataFrame(rows, columns=["score", "spans"])

    found = documents.withColumn("_found", score(F.col(text_col)))
    return found.withColumns({"score": F.col("_found.score"), "predicted": (F.col("_found.score") >= threshold).cast("int"),
                              "spans": F.col("_found.spans")}).drop("_found")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``label`` of documents to learn from; one fold of three takes no part."""
    known = labels.select("doc_id", F.col("toxic").alias("label")).where((fold("doc_id", 3) != 1) & F.col("label").isin(0, 1))
    return sampled_texts(documents, known, SAMPLE)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score, decision and offending spans of every document."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(labelled_texts(documents, read_table(spark, folder, "labels")))
    rows = documents.select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    return score_toxicity(rows, model).select("doc_id", "held_out", "score", "predicted", "spans")
