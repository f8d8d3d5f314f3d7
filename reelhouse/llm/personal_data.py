"""Personal data in texts: patterns with checks, and a skip-chain random field.

Patterns find what is written in full.  The field looks at every number and
address of a document at once: each has potentials of its own form and
context, of its neighbours, and of distant ones that hold the same digits or
letters.  Loopy message passing lets these agree, so that a number written once
with its country code is also recognised where the code is missing.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import table

KINDS = ["email", "ip", "card", "phone"]
LABELS = [*KINDS, "none"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What the field looks at: numbers of 7 and more digits, and words around an @.
UNIT = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+|(?<![^\s@])[^\s@]++@[^\s@]+")
FEATURES = 1 << 12
#: Least belief that makes a unit personal data; turns of message passing.
SURE, TURNS = 0.95, 10


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what is written in full, by kind, then start."""
    spans, end = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            spans.append((0, start, end))
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := digits_of(match[0])) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


def units_of(text: str) -> list[tuple[int, int, str, list[int]]]:
    """(start, end, what it holds, features) of each unit."""
    units = []
    for match in UNIT.finditer(text):
        unit, start, end = match[0], *match.span()
        digits = digits_of(unit)
        holds = unit.lower().strip(".,;:()<>\"'") if "@" in unit else digits[-10:]
        before = text[max(0, start - 40):start].split()[-1:]
        shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", unit))[:40]
        facts = [f"shape {shape}", f"digits {len(digits)}", f"plus {unit[0] == '+'}", f"luhn {len(digits) > 15 and luhn(digits)}", f"before {before}", "any"]
        units.append((start, end, holds, [zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in facts]))
    return units


def kinds_under(known: list[tuple[int, int, int]], units: list[tuple[int, int, str, list[int]]]) -> list[int | None]:
    """For each unit the first kind of which a known span overlaps it."""
    kinds: list[int | None] = [None] * len(units)
    for kind in range(len(KINDS)):
        # Spans of a kind do not overlap each other, so starts and ends are both in order.
        starts, ends = [s for k, s, _ in known if k == kind], [e for k, _, e in known if k == kind]
        for i, (start, end, _, _) in enumerate(units if starts else ()):
            if kinds[i] is None and bisect_left(starts, end) > bisect_right(ends, start):
                kinds[i] = kind
    return kinds


class SkipChainField:
    """Potentials of single units, of neighbours and of units that hold the same."""

    def __init__(self, weights: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.weights, self.chain, self.skip = weights, chain, skip

    @classmethod
    def learn(cls, rows: pd.DataFrame, steps: int = 200) -> SkipChainField:
        """Trained piece by piece from units whose labels the patterns give.

        ``rows``: doc, place, holds, features, label.  Potentials of pairs are
        the log of how much more often two labels meet than by chance.
        """
        size = len(LABELS)
        weights = np.zeros((FEATURES, size))
        rows = rows.sort_values(["doc", "place"])
        if len(rows):
            features, labels = np.stack(rows["features"].to_numpy()), rows["label"].to_numpy()
            for _ in range(steps):
                belief = _softmax(weights[features].sum(axis=1))
                belief[np.arange(len(labels)), labels] -= 1
                change = np.zeros_like(weights)
                np.add.at(change, features, belief[:, None, :])
                weights -= 2 * change / len(labels) + 1e-4 * weights
        return cls(weights, _pair_potentials(rows, ["doc"], 0.0), _pair_potentials(rows, ["doc", "holds"], 10.0))

    def beliefs(self, units: list[tuple[int, int, str, list[int]]]) -> np.ndarray:
        """The probability of each label for each unit, after loopy message passing."""
        own = self.weights[np.array([u[3] for u in units])].sum(axis=1)
        last: dict[str, int] = {}
        pairs = [(i, i + 1, 0) for i in range(len(units) - 1)]
        for i, (_, _, holds, _) in enumerate(units):
            if holds in last:
                pairs.append((last[holds], i, 1))
            last[holds] = i
        if not pairs:
            return _softmax(own)
        a, b, kind = np.array(pairs).T
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        potential = np.stack((self.chain, self.skip))[np.concatenate((kind, kind))]
        back = np.concatenate((np.arange(len(a)) + len(a), np.arange(len(a))))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(TURNS):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = (total[source] - messages[back])[:, :, None] + potential
            new = np.logaddexp.reduce(sent, axis=1)
            messages = 0.5 * messages + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, messages)
        return _softmax(total)

    def spans(self, text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """(kind, start, end) of what the patterns find, and of what the field adds outside of it."""
        known, units = known_spans(text), units_of(text)
        free = [kind is None for kind in kinds_under(known, units)]
        if not any(free):
            return known, []
        added = []
        for unit, is_free, belief in zip(units, free, self.beliefs(units)):
            label = int(belief.argmax())
            if is_free and label < len(KINDS) and belief[label] >= SURE:
                added.append((label, unit[0], unit[1]))
        return known, added


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _pair_potentials(rows: pd.DataFrame, keys: list[str], equal: float) -> np.ndarray:
    """How labels of consecutive rows with equal ``keys`` go together; ``equal`` prior pairs of each equal two."""
    counts = np.ones((len(LABELS), len(LABELS))) + equal * np.eye(len(LABELS))
    following = rows.groupby(keys)["label"].shift(-1)
    both = following.notna()
    np.add.at(counts, (rows["label"][both].to_numpy(int), following[both].to_numpy(int)), 1)
    counts = counts + counts.T
    share = counts / counts.sum()
    return np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0)))


def learn_field(docs: DataFrame, sample: int = 20_000, most: int = 200) -> SkipChainField:
    """The field, fitted on at most about ``sample`` different texts drawn by a hash, and ``most`` units in a row of each.

    Units have the kind that the patterns find.  One that they miss has the
    kind of a found one in its document that holds the same, if there is any.
    """
    texts = docs.select("text").where("text is not null")
    share = sample / max(sample, docs.count())

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known, doc = known_spans(text), zlib.crc32(text.encode("utf-8", "replace"))
                units = units_of(text)
                kinds = kinds_under(known, units)
                same = {unit[2]: kind for unit, kind in zip(units, kinds) if kind is not None}
                first = doc % max(1, len(units) - most + 1)
                for place, ((_, _, holds, features), kind) in enumerate(zip(units[first:first + most], kinds[first:first + most])):
                    rows.append((doc, place, holds, features, same.get(holds, len(KINDS)) if kind is None else kind))
            yield pd.DataFrame(rows, columns=["doc", "place", "holds", "features", "label"])

    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    return SkipChainField.learn(drawn.mapInPandas(label, "doc long, place int, holds string, features array<int>, label int").toArrow().to_pandas())


def personal_spans(field: SkipChainField, text: Column) -> Column:
    """A struct of two arrays, ``known`` and ``added``, of (kind, start, end) in characters, by kind, then start."""
    shared = field

    @F.pandas_udf("known array<struct<kind:string,start:int,end:int>>, added array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [[[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in found] for found in shared.spans(t or "")] for t in texts]
        return pd.DataFrame(rows, columns=["known", "added"])

    return find(text)


def masked(field: SkipChainField, text: Column) -> Column:
    """The text with personal data replaced by its kind, such as ``[email]``; a null text stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([_mask(t, sum(field.spans(t), [])) if t else t for t in texts], dtype=object)

    return mask(text)


def _mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Overlapping spans become one mask, of the kind that starts first."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document, without the data themselves."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(learn_field(docs), F.col("text")).alias("found")).select("doc_id", "found.*")
    rank = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    ordered = F.array_sort(F.transform(F.concat("known", "added"), lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"], s["end"], s["kind"])))
    names = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(names(F.col("known")), 256).alias("base_sha256"), names(ordered).alias("spans"))
