"""Documents packed into training sequences of fixed length.

Linear grouping: large pieces, sorted by length, are cut into groups of equal
count, and each is rounded up to the longest of its group.  With so few sizes
left, full sequences are composed size by size; then the real pieces take
their places, and small pieces fill what is left, each where it fits best.
All this works on counts per length, of which there are no more than tokens in
a sequence, so the plan takes the same time for any number of documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import table
from reelhouse.llm.numbering import numbered
from reelhouse.session import stored

#: Groups of large pieces; pieces up to this share of a sequence are small.
GROUPS, SMALL = 200, 0.3
#: How the byte-level vocabulary is split before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int], str]:
    """The tokens of a byte-level BPE file (JSON) as bytes, the added ones, found whole in a text, and the file's text."""
    with open(tokenizer, encoding="utf-8") as file:
        written = file.read()
    model = json.loads(written)
    # Visible stand-ins: printable bytes stand for themselves, the others for code points from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    added = {token["content"]: token["id"] for token in model.get("added_tokens", [])}
    return {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}, added, written


def encoder(vocabulary: tuple[dict[bytes, int], dict[str, int], str]) -> Callable[[str], list[int]]:
    """The ids of a text.  Texts that the fast encoder refuses, such as a million spaces in a row, go to the slower one."""
    import tiktoken

    ranks, added, written = vocabulary
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            return Tokenizer.from_str(written).encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int], str], capacity: int, end: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for each piece of each document.

    A document is its tokens and the ``end`` id; a null text has none but that.
    Only longer documents than ``capacity`` are cut, the odd rest first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared.value)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end).astype("<u4")
                stops = [*range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    found.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Sequences composed from counts per length.

    ``places`` says, for pieces of one length numbered from 0, which go where:
    (length, first piece, pieces, first sequence, offset).
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.places = capacity, 0, []
        self.used = dict.fromkeys(counts, 0)
        # For each number of free tokens: runs of sequences (first, count).
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self._large({n: c for n, c in counts.items() if n > SMALL * capacity})
        for length in sorted((n for n in counts if n <= SMALL * capacity), reverse=True):
            self._best_fit(length, counts[length])

    def _put(self, length: int, first: int, count: int, offset: int) -> None:
        self.places.append((length, self.used[length], count, first, offset))
        self.used[length] += count

    def _large(self, counts: dict[int, int]) -> None:
        """Composes sequences from rounded sizes and gives their places to the real pieces."""
        share = max(1, -(-sum(counts.values()) // GROUPS))
        groups: list[list[list[int]]] = []  # runs [length, pieces], longest first
        filled = share
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                if filled == share:
                    groups.append([])
                    filled = 0
                take = min(left, share - filled)
                groups[-1].append([length, take])
                filled, left = filled + take, left - take
        sizes = [runs[0][0] for runs in groups]
        wanted = [sum(n for _, n in runs) for runs in groups]
        while any(wanted):
            parts = self._fullest(sizes, wanted)
            times = min(wanted[g] // parts.count(g) for g in set(parts))
            for g in parts:
                wanted[g] -= times
            self._substitute([self._take(groups[g], times) for g in parts], times)

    def _fullest(self, sizes: list[int], wanted: list[int]) -> list[int]:
        """Groups for one sequence: the largest size left and what fills it up best."""
        first = next(g for g, n in enumerate(wanted) if n)
        room = self.capacity - sizes[first]
        reached: dict[int, tuple[int, ...]] = {0: ()}
        for g in range(first, len(sizes)):
            for _ in range(min(wanted[g] - (g == first), room // sizes[g])):
                for total, parts in list(reached.items()):
                    if total + sizes[g] <= room:
                        reached.setdefault(total + sizes[g], (*parts, g))
            if room in reached:
                break
        # A part may be used once more than there are pieces, if it was reached by two ways.
        good = [t for t, parts in reached.items() if all(parts.count(g) + (g == first) <= wanted[g] for g in parts)]
        return [first, *reached[max(good)]]

    @staticmethod
    def _take(runs: list[list[int]], count: int) -> list[list[int]]:
        """The next ``count`` pieces of a group, as runs."""
        taken = []
        while count:
            take = min(count, runs[0][1])
            taken.append([runs[0][0], take])
            runs[0][1] -= take
            count -= take
            if not runs[0][1]:
                runs.pop(0)
        return taken

    def _substitute(self, items: list[list[list[int]]], times: int) -> None:
        """``times`` new sequences, each with one real piece of every item."""
        while times:
            count, offset = min(runs[0][1] for runs in items), 0
            for runs in items:
                self._put(runs[0][0], self.sequences, count, offset)
                offset += runs[0][0]
                runs[0][1] -= count
                if not runs[0][1]:
                    runs.pop(0)
            self.free[self.capacity - offset].append((self.sequences, count))
            self.sequences += count
            times -= count

    def _best_fit(self, length: int, count: int) -> None:
        """Pieces of one length, each where the least room stays; new sequences if none has any."""
        while count:
            room = next((r for r in range(length, self.capacity + 1) if self.free[r]), None)
            if room is None:
                new = -(-count // (self.capacity // length))
                self.free[self.capacity].append((self.sequences, new))
                self.sequences += new
                continue
            first, there = self.free[room].pop()
            take = min(count, there)
            self._put(length, first, take, self.capacity - room)
            self.free[room - length].append((first, take))
            if take < there:
                self.free[room].append((first + take, there - take))
            count -= take


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence each stands in and its offset there."""
    pieces = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = Packing(counts, capacity)
    # Pieces of one length are numbered; each run of numbers has its place.
    starts: dict[int, tuple[np.ndarray, ...]] = {}
    places = pd.DataFrame(plan.places, columns=["length", "first", "count", "sequence", "offset"])
    for length, rows in places.groupby("length"):
        starts[length] = rows["first"].to_numpy(), rows["sequence"].to_numpy(), rows["offset"].to_numpy()
    shared = pieces.sparkSession.sparkContext.broadcast(starts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        for length in np.unique(lengths):
            rows = lengths == length
            first, sequences, offsets = shared.value[length]
            run = np.searchsorted(first, numbers[rows], "right") - 1
            sequence[rows], offset[rows] = sequences[run] + numbers[rows] - first[run], offsets[run]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered(pieces, "length", "number").withColumn("place", place("length", "number"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, each document ended by id 2."""
    return pack_tokens(table(spark, folder, "documents"), tokenizer)


def pack_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` in sequences of 1024 tokens of a byte-level BPE file, by default the one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, byte_vocabulary(path), 1024, 2), 1024)
