"""A hashed maximum-entropy language model, trained and applied by Spark tasks.

Each word's probability is that of its class, times that of a smaller class
within it, and so on down to the word itself.  Every step is a softmax function
of hashed features: the word before, the pair before, and the last two frequent
words however far back.  The weights of features change what the word counts
alone would say.  Every common word has a place of its own, and the classes of
all levels have equally many members, so even the choice among half a million
words takes a few short steps.  Rare words share one class, which is divided
among them by their counts.

The gradient of a weight is how often its feature meets its choice in the
documents, less how often the model expects it to.  From the model of plain
counts this is known for every weight once the meetings are counted, so tasks
count them in their documents, and one scaled step along the summed gradient
trains the model on everything.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import held_out, mixed, table, word_hashes
from reelhouse.session import stored

#: The most frequent words, which are context however far back they stand.
FREQUENT = 240
#: Steps to a word, rows of weights for each, and rows sent as one.
LEVELS, ROWS, SENT = 3, 1 << 16, 1 << 10
#: How far a weight moves towards what its feature alone says, and how many meetings with the choice of plain counts each feature is given.
RATE, DOUBT = 0.4, 30.0
#: Meetings that a task holds before it adds them up.
WAITING = 1 << 21
#: A word with at least this share of all words is looked up in the tasks, so there are at most its inverse.
COMMON = 2e-6
END, START = np.uint64(0x1F0A7C15), np.uint64(0x2B5E9D33)
_SALTS = np.random.default_rng(3).integers(1, 2**63, 5, dtype=np.uint64) | np.uint64(1)


@dataclass
class Vocabulary:
    """Counts of the common words, and totals over all words."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    places: np.ndarray  # from ``first`` on, the most frequent word first
    side: int  # members of every class; the first class stands for all rare words
    tokens: int
    types: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """From a stored table (word, n)."""
        tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        common = counts.where(F.col("n") >= COMMON * tokens).toArrow().to_pandas()
        order = common.sort_values(["n", "word"], ascending=False).index
        side = next(n for n in range(2, len(order) + 3) if n**LEVELS - n ** (LEVELS - 1) >= len(order))
        common["place"] = pd.Series(np.arange(len(order)) + side ** (LEVELS - 1), index=order)
        words = common["word"].to_numpy(np.int64).view(np.uint64)
        by_word = np.argsort(words)
        return cls(words[by_word], common["n"].to_numpy(np.int64)[by_word], common["place"].to_numpy(np.int32)[by_word], side, tokens, types)

    @property
    def first(self) -> int:
        """The place of the most frequent word."""
        return self.side ** (LEVELS - 1)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, place) of each word; -1 and 0 if it is rare."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return np.where(found, self.counts[at], -1), np.where(found, self.places[at], 0)

    def features(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A row of feature hashes for each word of one document, from the words before it."""
        is_frequent = (places > 0) & (places < self.first + FREQUENT)
        one = np.concatenate(([START], words[:-1]))
        two = np.concatenate(([START], one[:-1]))
        frequent = np.concatenate(([START], words[is_frequent]))
        seen = np.concatenate(([0], np.cumsum(is_frequent[:-1])))
        near, far = frequent[seen], frequent[np.maximum(seen - 1, 0)]
        hashes = np.stack([one * _SALTS[0], mixed(one) * _SALTS[1] + two, near * _SALTS[2], mixed(near) * _SALTS[3] + far], axis=1)
        return mixed(hashes) >> np.uint64(32)

    def rare_total(self) -> float:
        """What the counts of all rare words add up to, smoothed."""
        return self.tokens - int(self.counts.sum()) + 0.1 * (self.types - len(self.words) + 1)

    def log_shares(self) -> list[np.ndarray]:
        """For each level, the logs of what share of their class's counts its members have, a row for each class."""
        counts = np.full(self.side**LEVELS, 1e-9)
        counts[self.places] = self.counts + 0.1
        counts[0] = self.rare_total()
        shares = []
        for _ in range(LEVELS):
            counts = counts.reshape(-1, self.side)
            classes = counts.sum(axis=1)
            shares.insert(0, np.log(counts / classes[:, None]).astype(np.float32))
            counts = classes
        return shares


def tokens_of(text: str | None) -> np.ndarray:
    """The words of a text and one end."""
    return np.append(word_hashes(text), END)


class MaxEnt:
    """Weights in one table of rows: every class of every level has some, in proportion to its share of all words."""

    def __init__(self, vocabulary: Vocabulary):
        self.side, self.logs = vocabulary.side, vocabulary.log_shares()
        self.starts, self.rows, start, share = [], [], 0, np.ones(1)
        for logs in self.logs:
            rows = np.ceil(share * ROWS).astype(np.uint64)
            self.starts.append(start + np.cumsum(rows) - rows)
            self.rows.append(rows)
            start += rows.sum()
            share = (share[:, None] * np.exp(logs, dtype=np.float64)).ravel()
        self.weights = np.zeros((int(start), self.side), np.float32)

    def steps(self, found: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(weight rows, choice, logs by counts) of each step towards the places; rare words need the first only."""
        for level, (starts, rows, logs) in enumerate(zip(self.starts, self.rows, self.logs)):
            member = places // self.side ** (LEVELS - 1 - level)
            inside = member // self.side
            here = starts[inside][:, None] + (found * rows[inside][:, None] >> np.uint64(32))
            yield here.view(np.int64), member - inside * self.side, logs[inside]
            if not level:
                found, places = found[places > 0], places[places > 0]

    def log10(self, found: np.ndarray, places: np.ndarray) -> float:
        """The summed log10 probability of the places, given their features."""
        total = 0.0
        for at in range(0, len(places), 2048):
            for rows, choice, scores in self.steps(found[at:at + 2048], places[at:at + 2048]):
                for column in rows.T:
                    scores += self.weights.take(column, axis=0)
                total += float(scores[np.arange(len(choice)), choice].sum(dtype=np.float64))
                total -= float(np.log(np.exp(scores, out=scores).sum(axis=1)).sum(dtype=np.float64))
        return total / math.log(10)

    def learn(self, meetings: np.ndarray) -> None:
        """Weights from how often each row's features met each choice, a table like that of the weights."""
        expected = np.concatenate([np.repeat(np.exp(logs), rows.astype(np.int64), axis=0) for logs, rows in zip(self.logs, self.rows)])
        seen = meetings.sum(axis=1, keepdims=True)
        self.weights = (RATE * np.log((meetings + DOUBT * expected) / ((seen + DOUBT) * expected))).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all words and ends of a column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, n = np.unique(np.concatenate([tokens_of(t) for t in batch["text"]] or [[]]), return_counts=True)
            yield pd.DataFrame({"word": word.astype(np.uint64).view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_model(docs: DataFrame, vocabulary: Vocabulary) -> MaxEnt:
    """The model after one step along the gradient over all documents.

    There are no more tasks than cores, as each of them returns a whole table
    of meetings.
    """
    context = docs.sparkSession.sparkContext
    model = MaxEnt(vocabulary)
    found = docs.select("text").coalesce(context.defaultParallelism).mapInPandas(_meetings(context.broadcast(vocabulary)), "block int, task int, meetings binary")
    if context.defaultParallelism > 16:
        # Two steps, so that no group holds the results of all tasks.
        groups = math.isqrt(context.defaultParallelism)
        found = found.groupBy("block", F.pmod("task", F.lit(groups)).alias("task")).applyInPandas(_added_up, found.schema)
    meetings = np.zeros_like(model.weights)
    for row in found.groupBy("block").applyInPandas(_added_up, found.schema).collect():
        meetings[row["block"] * SENT:(row["block"] + 1) * SENT] = np.frombuffer(row["meetings"], np.float32).reshape(-1, vocabulary.side)
    model.learn(meetings)
    return model


def _meetings(words) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts how often the features of one task's documents meet each choice, block by block of weight rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        model = MaxEnt(words.value)
        total, waiting, size = model.weights.ravel(), [], 0
        for batch in batches:
            for text in batch["text"]:
                tokens = tokens_of(text)
                places = words.value.look_up(tokens)[1]
                for rows, choice, _ in model.steps(words.value.features(tokens, places), places):
                    waiting.append((rows * model.side + choice[:, None]).ravel())
                    size += waiting[-1].size
                if size >= WAITING:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, size = [], 0
        if size:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        for block, at in enumerate(range(0, len(total), SENT * model.side)):
            yield pd.DataFrame({"block": [block], "task": [TaskContext.get().partitionId()], "meetings": [total[at:at + SENT * model.side].tobytes()]})

    return run


def _added_up(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the sum of a block's meetings."""
    first = rows.iloc[:1].copy()
    first["meetings"] = [np.sum([np.frombuffer(m, np.float32) for m in rows["meetings"]], axis=0, dtype=np.float64).astype(np.float32).tobytes()]
    return first


def score_texts(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """``docs`` without text, with n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability of the text under smoothed word
    counts of ``learned``, ``score`` that under the model trained on it.  A
    null text counts as empty and holds its end only.  Columns of ``docs`` named
    like these are replaced.
    """
    counts = stored(count_words(learned), "counts")
    vocabulary = Vocabulary.of(counts)
    model = train_model(learned, vocabulary)
    context = docs.sparkSession.sparkContext
    words, weights = context.broadcast(vocabulary), context.broadcast(model.weights.astype(np.float16))

    @F.pandas_udf("n_tokens long, n_common long, common double, places double, rare array<long>")
    def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = MaxEnt(words.value)
        scorer.weights = weights.value.astype(np.float32)
        for texts in batches:
            rows = []
            for text in texts:
                tokens = tokens_of(text)
                counted, places = words.value.look_up(tokens)
                rare = counted < 0
                common = np.log10(counted[~rare] + 0.1).sum()
                rows.append((len(tokens), int((~rare).sum()), common, scorer.log10(words.value.features(tokens, places), places), tokens[rare].view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_common", "common", "places", "rare"])

    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    seen = stored(docs.select(*kept, look("text").alias("_seen"), F.monotonically_increasing_id().alias("_row")), "scores")
    rare = seen.select("_row", F.explode("_seen.rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times"))
    looked = rare.join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("_logs"),
    )
    n, logs = F.col("_seen.n_tokens"), F.coalesce("_logs", F.lit(0.0))
    total = math.log10(vocabulary.tokens + 0.1 * (vocabulary.types + 1))
    return seen.join(looked, "_row", "left").select(
        *kept, n.alias("n_tokens"), (F.col("_seen.n_common") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("_seen.common") + logs - n * total).alias("base_score"),
        (F.col("_seen.places") + logs - F.size("_seen.rare") * math.log10(vocabulary.rare_total())).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document's text, learned from nine tenths of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out(F.col("doc_id"), 10, 0).alias("held_out"))
    return score_texts(docs, docs.where("not held_out"))
