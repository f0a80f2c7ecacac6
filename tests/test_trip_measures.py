"""Per-row trip measures on hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from cabweather.functions import trips as T


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_duration(spark):
    base = dt.datetime(2026, 1, 5, 10, 0, 0)
    rows = [(base, base + dt.timedelta(seconds=750)), (base, base + dt.timedelta(seconds=1)),
            (base, base - dt.timedelta(seconds=30)), (base, None),
            # the wall-clock difference across a spring-forward night
            (dt.datetime(2026, 3, 8, 1, 50), dt.datetime(2026, 3, 8, 3, 10))]
    got = _one(spark, T.trip_duration("p", "d"), rows, "p timestamp_ntz, d timestamp_ntz")
    assert got == [12.5, 0.02, -0.5, None, 80.0]


def test_duration_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, T.trip_duration("p", "d"),
                   [(dt.datetime(2026, 3, 8, 1, 50), dt.datetime(2026, 3, 8, 3, 10))],
                   "p timestamp_ntz, d timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [80.0]


def test_distance_band(spark):
    got = _one(spark, T.distance_band("d"), [(-1.0,), (2.0,), (2.01,), (5.0,), (5.01,), (None,)],
               "d double")
    assert got == ["0-2 km", "0-2 km", "2-5 km", "2-5 km", ">5 km", ">5 km"]


def test_payment_label(spark):
    got = _one(spark, T.payment_label("c"), [(1,), (2,), (3,), (4,), (6,), (0,), (5,), (7,), (None,)],
               "c bigint")
    assert got == ["Carte de crédit", "Cash", "Gratuit", "Litige", "Trip annulé",
                   "Inconnu", "Inconnu", "Inconnu", "Inconnu"]


def test_tip_percent(spark):
    rows = [(2.0, 10.0), (1.0, 3.0), (30.0, 10.0), (5.0, 0.0), (5.0, -4.0), (5.0, None),
            (None, 10.0),
            # ties computed exactly: 0.01 / 8 * 100 = 0.125 -> 0.13
            (0.01, 8.0), (-0.01, 8.0)]
    got = _one(spark, T.tip_percent("t", "f"), rows, "t double, f double")
    assert got == [20.0, 33.33, 300.0, 0.0, 0.0, 0.0, None, 0.13, -0.13]


def test_calendar_fields(spark):
    rows = [(dt.datetime(2024, 1, 7, 23, 59, 59),), (dt.datetime(2024, 1, 8, 0, 0, 0),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(T.pickup_hour("t"), T.pickup_day_of_week("t")).collect()
    assert [tuple(r) for r in got] == [(23, 1), (0, 2)]


def test_hour_start_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, T.hour_start("t"), [(dt.datetime(2026, 3, 8, 2, 30, 10),), (None,)],
                   "t timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2026, 3, 8, 2, 0), None]


def test_file_month(spark):
    got = _one(spark, T.file_year_month("f"), [("yellow_tripdata_2026-02.parquet",)], "f string")
    assert got == ["2026-02"]
    assert _one(spark, F.lit(1), [(1,)], "x int") == [1]
