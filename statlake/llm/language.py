"""Language identification with n-gram filters that return bitmasks of languages.

One Bloom filter for each language says which n-grams are typical of it. The filters are bit-sliced:
a slot holds one bit per language, so a lookup returns all languages of an n-gram at once. A text's
hits are counted per language and corrected for each filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.classifier import gram_hashes
from statlake.llm.staging import fold, labelled_sample
from statlake.sources.tables import read_table

GRAM = 4
SLOT_BITS = 19
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: Odd multipliers, one for each place that an n-gram has in the filters.
PLACES = (0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes * np.uint64(m)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for m in PLACES]


@dataclass
class LanguageFilters:
    """``masks`` has a row for each slot and eight languages in each byte; ``usual`` is the most frequent language."""

    languages: list[str]
    usual: int
    masks: np.ndarray

    def __post_init__(self) -> None:
        filled = np.unpackbits(self.masks, axis=1, bitorder="little").mean(0)[:len(self.languages)]
        self.false_positives = filled ** len(PLACES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its share of all corrected hits."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        hits, total = np.zeros(8 * self.masks.shape[1]), 0
        for hashes in gram_hashes(text, GRAM, letters_only=True):
            first, second = _slots(hashes)
            found = self.masks[first] & self.masks[second]
            total += len(hashes)
            hits += np.concatenate([np.bincount(column, minlength=256) @ BITS for column in found.T])
        hits = hits[:len(self.languages)]
        true = np.maximum(0, (hits - total * self.false_positives) / (1 - self.false_positives))
        if not true.any():
            return self.languages[self.usual], 0.0
        return self.languages[int(true.argmax())], float(true.max() / true.sum())


def fit_language_filters(labelled: DataFrame, per_language: int = 3000, least_rate: float = 1 / 40_000, least_share: float = 0.2) -> LanguageFilters:
    """Learn filters from the columns ``text`` and ``label``, about ``per_language`` rows of each language.

    An n-gram is typical of a language if it makes up ``least_rate`` of the language's n-grams and
    its rate there is at least ``least_share`` of its rate in any other language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("label")["text"]:
                grams = [hashes for text in texts for hashes in gram_hashes(text, GRAM, letters_only=True)]
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pd.DataFrame({"label": language, "gram": gram.view(np.int64), "n": n})

    sample = labelled_sample(labelled.where("text is not null").select("text", "label"), "label", per_language)
    counts = sample.mapInPandas(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n")).persist()
    totals = {r["label"]: r["total"] for r in counts.groupBy("label").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals)
    # At most 1 / least_rate n-grams of a language can be so frequent.
    least = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(totals[k] * least_rate))]) if languages else None
    frequent = counts.where(F.col("n") >= F.element_at(least, F.col("label"))).toPandas() if languages else pd.DataFrame()
    counts.unpersist()
    masks = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 8))), np.uint8)
    if len(frequent):
        frequent["rate"] = frequent["n"] / frequent["label"].map(totals)
        typical = frequent[frequent["rate"] >= least_share * frequent.groupby("gram")["rate"].transform("max")]
        for k, language in enumerate(languages):
            for slots in _slots(typical.loc[typical["label"] == language, "gram"].to_numpy(np.int64).view(np.uint64)):
                masks[slots, k // 8] |= np.uint8(1 << k % 8)
    usual = max(range(len(languages)), key=lambda k: totals[languages[k]], default=0)
    return LanguageFilters(languages, usual, masks)


def identify_languages(documents: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    A text that is null or has no letter is ``und``, as is every text if nothing was learned. A text
    with no known n-gram gets the most frequent language and the score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["lang", "score"])

    found = documents.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold of four takes no part in learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out"))
    filters = fit_language_filters(documents.where("not held_out").select("text", F.col("lang").alias("label")))
    return identify_languages(documents.drop("lang"), filters).select("doc_id", "held_out", "lang_pred", "score")
