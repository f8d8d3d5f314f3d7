"""Secrets in texts: known forms, and strings that look drawn at random.

Known forms are found by their patterns.  Any other long run of key letters is
put through a battery of randomness tests over the alphabet that its letters
suggest: a chi-squared test of uniform use, a runs test and a test of serial
correlation.  Ordinary words fail at least one.  How surely they do depends on
the length, so the share of false finds is controlled for each length class.
Everything is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import table
from reelhouse.session import stored

#: Kind, pattern, the group that must have a least length, and that length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Alphabets by the letters that a string holds, smallest first, with their sizes and how much more often two letters of
#: a text are equal than under uniform use: 0.067 times the size for text in one case, 0.048 times for names LikeThisOne.
ALPHABETS = [("[0-9]*", 10, 1.73), ("[0-9a-f]*|[0-9A-F]*", 16, 1.73), ("[a-z]*|[A-Z]*", 26, 1.73), ("[A-Z0-9]*|[a-z0-9]*", 36, 2.4), (".*", 64, 3.1)]
#: Largest score of the runs and correlation tests, in standard deviations.
ORDERED = 3.3
#: Values of an array that are taken together in a running sum.
PIECE = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, first: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The states that ``add(state, value)`` goes through from ``first`` on, one for each value.

    Appending to an array copies it, so states are gathered in pieces and the
    time grows with the number of values, not with its square.
    """
    last = lambda states: F.element_at(states, -1)

    def piece(done: Column, part: Column) -> Column:
        states = F.aggregate(part, F.array(last(last(done))), lambda states, value: F.array_append(states, add(last(states), value)))
        return F.array_append(done, states)

    def states(values: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.size(values), F.lit(PIECE)), lambda at: F.slice(values, at + 1, PIECE))
        # Each piece begins with the last state of the one before.
        return F.flatten(F.transform(F.aggregate(parts, F.array(F.array(first)), piece), lambda part: F.slice(part, 2, PIECE)))

    return let(values, states)


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Array of (start, end, kind, found) of a pattern's matches, in characters, the end exclusive.

    Positions are running sums over the lengths of the matches and of what
    stands between them.  Matches whose ``group`` is too short are dropped.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), found.alias("found"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found).alias("part"),
    )
    span = lambda start, end, found: F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), found.alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["span"]["end"] + part["gap"]
        enough = F.coalesce(F.length(part["part"]) >= least, F.lit(False))
        return F.struct(span(start, start + F.coalesce(F.length(part["found"]), F.lit(0)), part["found"]).alias("span"), enough.alias("enough"))

    first = F.struct(span(F.lit(0), F.lit(0), F.lit("")).alias("span"), F.lit(False).alias("enough"))
    matches = F.transform(F.filter(running(parts, first, add), lambda m: m["enough"]), lambda m: m["span"])
    return F.when(text.rlike(pattern), matches).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,kind:string,found:string>>)"))


def apart(added: Column, known: Column) -> Column:
    """Those of the ``added`` spans, which never overlap each other, that overlap none of the ``known`` ones."""
    mark = lambda spans, new: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.lit(new).alias("new")))
    state = lambda span, before, reach: F.struct(span.alias("span"), before.alias("before"), reach.alias("reach"))

    def add(last: Column, span: Column) -> Column:
        return state(span, last["reach"], F.when(span["new"], last["reach"]).otherwise(F.greatest(last["reach"], span["end"])))

    def free(states: Column) -> Column:
        # By start, a known span that begins inside an added one comes right after it.
        follow = F.slice(states, 2, F.size(states))
        marked = F.zip_with(states, follow, lambda s, n: F.struct(
            s["span"].alias("span"), (s["span"]["new"] & (s["before"] <= s["span"]["start"]) & F.coalesce(n["span"]["start"] >= s["span"]["end"], F.lit(True))).alias("free"),
        ))
        return F.transform(F.filter(marked, lambda m: m["free"]), lambda m: F.struct(m["span"]["start"].alias("start"), m["span"]["end"].alias("end"), m["span"]["kind"].alias("kind")))

    first = state(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("kind"), F.lit(False).alias("new")), F.lit(0), F.lit(0))
    ordered = F.sort_array(F.concat(mark(added, True), mark(known, False)))
    return F.when(F.size(added) > 0, let(running(ordered, first, add), free)).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)"))


def text_odds(word: Column) -> Column:
    """How unlikely a text is to use its letters as evenly as ``word``: -10 log10 of the chance, 0 if another test fails."""

    def scores(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        fits = [(word.rlike(f"^(?:{form})$"), float(size), repeats) for form, size, repeats in ALPHABETS]
        alphabet = F.coalesce(*[F.when(fit, F.struct(F.lit(size).alias("size"), F.lit(repeats).alias("repeats"))) for fit, size, repeats in fits])
        zero = F.lit(0.0)
        squares = F.aggregate(F.array_distinct(codes), zero, lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), 2.0))
        mean = F.aggregate(codes, zero, lambda s, c: s + c) / n
        spread = F.aggregate(codes, zero, lambda s, c: s + F.pow(c - mean, 2.0))
        follow = F.slice(codes, 2, F.size(codes))
        serial = F.aggregate(F.zip_with(codes, follow, lambda a, b: F.coalesce((a - mean) * (b - mean), zero)), zero, lambda s, c: s + c)
        high = F.size(F.filter(codes, lambda c: c >= mean)).cast("double")
        turns = F.aggregate(F.zip_with(codes, follow, lambda a, b: F.coalesce(((a >= mean) != (b >= mean)).cast("double"), zero)), zero, lambda s, c: s + c)
        return F.struct(n.alias("n"), alphabet.alias("alphabet"), squares.alias("squares"), spread.alias("spread"), serial.alias("serial"), high.alias("high"), turns.alias("turns"))

    def odds(s: Column) -> Column:
        n, a, excess = s["n"], s["alphabet"]["size"], s["alphabet"]["repeats"] - 1
        # Uneven use, against what a text would show over this alphabet.
        uneven = a / n * s["squares"] - n
        expected = a - 1 + (n - 1) * excess
        below = (expected - uneven) / F.sqrt(2 * (a - 1) + 4 * (n - 1) * excess)
        tail = F.pow(below, 2.0) / 2 * 0.4342944819 + F.log10((0.661 * below + 0.339 * F.sqrt(below * below + 5.51)) * 2.5066282746)
        pairs = 2 * s["high"] * (n - s["high"])
        runs = (s["turns"] - pairs / n) / F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))
        ordered = F.greatest(F.abs(runs), F.abs(s["serial"]) / s["spread"] * F.sqrt(n))
        return F.when((s["spread"] > 0) & (pairs > n) & (below > 0) & (ordered <= ORDERED), 10 * tail).otherwise(0.0)

    letters = F.filter(F.split(word, ""), lambda c: c != "")
    return let(F.transform(letters, lambda c: F.ascii(c).cast("double")), lambda codes: let(scores(codes), odds))


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """One row for each document: doc_id and ``secrets``, an array of (start, end, kind), by start.

    Kinds are those of ``FORMS`` and ``random`` for strings that pass the
    tests; these never overlap one of a known form.  In each length class at
    most ``false_share`` of the random strings are expected to be text.  A
    null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[spans(text, *form) for form in FORMS])
    tested = F.transform(spans(text, "random", CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.floor(2 * F.log2(s["end"] - s["start"])).cast("int").alias("class"), F.floor(text_odds(s["found"])).cast("int").alias("odds"),
    ))
    plain = F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    found = stored(docs.select("doc_id", plain.alias("known"), tested.alias("tested")), "secrets")

    # Benjamini and Hochberg's rule on counts per class and odds, a bounded table.
    counts = found.select(F.explode("tested").alias("t")).groupBy("t.class", "t.odds").agg(F.count("*").alias("n"))
    falling = Window.partitionBy("class").orderBy(F.desc("odds"))
    rule = counts.select("class", "odds", F.sum("n").over(falling).alias("above"), F.sum("n").over(Window.partitionBy("class")).alias("all"))
    least = rule.where(F.pow(F.lit(10.0), -F.col("odds") / 10) <= false_share * F.col("above") / F.col("all")).groupBy("class").agg(F.min("odds").alias("least"))
    limits = {row["class"]: row["least"] for row in least.collect()}
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.expr("cast(map() as map<int,int>)")
    random = F.filter("tested", lambda t: F.coalesce(t["odds"] >= limit[t["class"]], F.lit(False)))
    added = apart(random, F.col("known"))
    return found.select("doc_id", F.concat("known", added).alias("secrets"))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document, without the secrets themselves."""
    kinds = [form[0] for form in FORMS]
    order = {kind: i for i, kind in enumerate([*kinds, "random"])}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    found = find_secrets(table(spark, folder, "documents"))
    ordered = F.array_sort(F.transform("secrets", lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["kind"], s["end"])))
    found = found.select("doc_id", ordered.alias("secrets"))
    names = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, kinds), F.sha2(names(base), 256).alias("base_sha256"), names(F.col("secrets")).alias("spans"))
