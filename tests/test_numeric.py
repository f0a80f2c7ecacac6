"""Exact rounding helpers against Python's decimal arithmetic."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cabweather.functions import numeric as N


def _half_away(n, d):
    return int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)),
                min_size=1, max_size=20))
def test_round_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(N.round_ratio("n", "d")).collect()]
    assert got == [_half_away(n, d) for n, d in pairs]


def test_round_ratio_narrow_and_edges(spark):
    pairs = [(5, 2), (-5, 2), (7, 2), (1, 3), (-1, 3), (0, 5), (3, 0), (None, 2)]
    df = spark.createDataFrame(pairs, "n long, d long")
    wide = [r[0] for r in df.select(N.round_ratio("n", "d")).collect()]
    narrow = [r[0] for r in df.select(N.round_ratio("n", "d", wide=False)).collect()]
    assert wide == narrow == [3, -3, 4, 0, 0, 0, None, None]


def test_mean_does_not_round_twice(spark):
    # A mean of 0.0049998 is 0.00; rounding first to 6 places would give 0.01.
    df = spark.createDataFrame([(49998, 100000), (50000, 100000), (-50000, 100000)], "s long, n long")
    got = [r[0] for r in df.select(N.mean_2dp("s", "n")).collect()]
    assert got == [0.0, 0.01, -0.01]


def test_whole_even_and_pct(spark):
    df = spark.createDataFrame([(30050,), (30150,), (-30150,)], "s long")
    got = [r[0] for r in df.select(N.cents_to_whole_even("s")).collect()]
    assert got == [300.0, 302.0, -302.0]
    assert [float(Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)) for v in
            ("300.5", "301.5")] == [300.0, 302.0]
    pct = spark.createDataFrame([(1, 3), (2, 3), (0, 0)], "a long, b long").select(
        N.pct_2dp("a", "b")).collect()
    assert [r[0] for r in pct] == [33.33, 66.67, None]
