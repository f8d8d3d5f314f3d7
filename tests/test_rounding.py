"""Exact two-decimal rounding against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.rounding import r2_mean, r2_ratio, r2_weighted_mean
from reelhouse.functions.text import lenient_double
from reelhouse.functions.times import epoch_month, epoch_text, epoch_year

# Ratings as multiples of a quarter star, with some out-of-range values.
quarter_stars = st.integers(min_value=-8, max_value=40).map(lambda q: q / 4)


def _r2(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(quarter_stars, min_size=1, max_size=12), min_size=1, max_size=6))
def test_r2_mean_matches_decimal(spark, groups):
    rows = [(g, r) for g, values in enumerate(groups) for r in values]
    df = spark.createDataFrame(rows, "g int, r double")
    got = {row.g: row.m for row in df.groupBy("g").agg(r2_mean("r").alias("m")).collect()}
    want = {g: _r2(sum(Decimal(str(v)) for v in values) / len(values)) for g, values in enumerate(groups)}
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500).map(lambda h: h / 100), st.integers(0, 50)), min_size=1, max_size=10))
def test_r2_weighted_mean_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "m double, w long")
    got = df.agg(r2_weighted_mean("m", "w").alias("x")).first().x
    total = sum(w for _, w in pairs)
    want = None if total == 0 else _r2(sum(Decimal(str(m)) * w for m, w in pairs) / total)
    assert got == want


def test_half_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 41.0), (1, -1.0)] + [(2, 1.0), (2, 1.05)], "g int, r double")
    got = {r.g: r.m for r in df.groupBy("g").agg(r2_mean("r").alias("m")).collect()}
    assert got == {1: 20.0, 2: 1.03}
    shares = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0)], "a long, b long")
    assert [r.x for r in shares.select(r2_ratio(F.col("a"), F.col("b")).alias("x")).collect()] == [0.33, 0.67, 0.13, None]


def test_means_keep_all_decimals_and_skip_what_is_no_number(spark):
    df = spark.createDataFrame([(1, 2.00499), (2, float("nan")), (2, 4.0), (3, float("inf"))], "g int, r double")
    assert {r.g: r.m for r in df.groupBy("g").agg(r2_mean("r").alias("m")).collect()} == {1: 2.0, 2: 4.0, 3: None}
    texts = spark.createDataFrame([("4.5",), (" 4 ",), ("4.5d",), ("NaN",), ("",), ("-1.0",)], "t string")
    assert [r.x for r in texts.select(lenient_double("t", "string").alias("x")).collect()] == [4.5, 4.0, None, None, None, -1.0]


def test_times_in_a_wrong_unit_keep_their_year(spark):
    # 2010-01-01 and 2010-03-05 in milliseconds, and an ordinary time.
    df = spark.createDataFrame([(1262304000000,), (1267747200000,), (1262304000,), (None,)], "t long")
    rows = df.select(epoch_year("t").alias("y"), epoch_month("t").alias("m"), epoch_text("t").alias("x")).collect()
    assert [r.y for r in rows] == [41970, 42143, 2010, None]
    assert rows[0].m.startswith("41970-") and rows[0].x.startswith("41970-")
    assert (rows[2].m, rows[2].x, rows[3].m, rows[3].x) == ("2010-01", "2010-01-01 00:00:00", None, "-")
