"""Language identification with language-bitmask filters of letter n-grams.

One Bloom filter per language, stored bit-sliced: each cell holds one bit for
every language, so a single lookup returns all languages that contain an
n-gram.  The share of a text's n-grams that each language contains, corrected
for the filter's false positives, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import BLOCK, held_out, mixed, table

NO_LETTER = regex.compile(r"\P{L}+")
#: Letters and word ends in an n-gram; cells and hash functions of the filters.
GRAM, CELLS, HASHES = 3, 1 << 18, 3
#: Least share of a language's n-grams that one must have to count as part of it.
COMMON = 2e-5
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def grams(text: str | None) -> Iterator[np.ndarray]:
    """The n-grams of a text's letters in lower case, piece by piece; anything else is a space."""
    for at in range(0, len(text or ""), BLOCK):
        letters = NO_LETTER.sub(" ", f" {text[at:at + BLOCK].lower()} ")
        codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        if len(codes) >= GRAM:
            found = np.zeros(len(codes) - GRAM + 1, np.uint64)
            for i in range(GRAM):
                found = found << np.uint64(21) | codes[i:i + len(found)]
            yield found


@dataclass
class LanguageFilters:
    """The filters of all languages and their rates of false positives."""

    languages: list[str]
    cells: np.ndarray  # a row for each cell, a bit for each language

    @classmethod
    def of(cls, known: pd.DataFrame) -> LanguageFilters:
        """From the n-grams of each language: rows (lang, gram)."""
        languages = sorted(known["lang"].unique())
        cells = np.zeros((CELLS, -(-len(languages) // 8) or 1), np.uint8)
        for number, lang in enumerate(languages):
            for place in _places(known.loc[known["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)):
                cells[place, number // 8] |= np.uint8(1 << number % 8)
        return cls(languages, cells)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, share of the text's n-grams that it contains), or ('und', 0)."""
        counts, total = np.zeros(self.cells.shape[1] * 8), 0
        for found in grams(text):
            masks = np.bitwise_and.reduce([self.cells[place] for place in _places(found)])
            counts += np.concatenate([np.bincount(column, minlength=256) @ _BITS for column in masks.T])
            total += len(found)
        if not total or not self.languages:
            return "und", 0.0
        false = self._false_rates()
        shares = np.clip((counts[:len(false)] / total - false) / (1 - false), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])

    def _false_rates(self) -> np.ndarray:
        if not hasattr(self, "rates"):
            filled = np.concatenate([np.bincount(column, minlength=256) @ _BITS for column in self.cells.T]) / CELLS
            self.rates = filled[:len(self.languages)] ** HASHES
        return self.rates


def _places(found: np.ndarray) -> list[np.ndarray]:
    """The cells of each n-gram, one for each hash function."""
    bits = mixed(found)
    return [(bits >> np.uint64(20 * i) & np.uint64(CELLS - 1)).astype(np.int64) for i in range(HASHES)]


def learn_languages(docs: DataFrame, per_language: int = 5000) -> LanguageFilters:
    """Filters from labelled documents (doc_id, text, lang).

    Fitted on about ``per_language`` documents of each language, drawn by a
    hash of doc_id; rows without text or lang are left out.  An n-gram counts
    as part of a language if it makes up at least ``COMMON`` of its n-grams
    there, so at most 1 / COMMON of them per language reach the driver.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.of(pd.DataFrame({"lang": [], "gram": []}))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [g for text in texts for g in grams(text)]
                gram, n = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
                letters = np.asarray(gram, np.uint64)
                yield pd.DataFrame({"lang": lang, "gram": letters.view(np.int64), "n": n})

    counts = drawn.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return LanguageFilters.of(counts.join(totals, "lang").where(F.col("n") >= COMMON * F.col("total")).select("lang", "gram").toArrow().to_pandas())


def identify(filters: LanguageFilters, text: Column) -> Column:
    """A struct (lang_pred, score) for a text column; 'und' and 0 where a text is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    The documents of the fourth fold are held out, so that their labels can
    measure the result.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    found = identify(learn_languages(docs.where("not held_out")), F.col("text"))
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")
