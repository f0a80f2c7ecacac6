"""Trip landing and weather loading: skipped files, corrupt files, reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabweather.plans import loads
from cabweather.sources.warehouse import Warehouse
from test_warehouse import watch_writers


def _tables(spark, d, listing, rows_by_file):
    spark.createDataFrame(listing, "file_name string, year_month string, state string, "
                                   "modified_at timestamp_ntz").write.parquet(f"{d}/trip_files.parquet")
    frames = [df.withColumn("cbd_congestion_fee", F.lit(0.0))
              .withColumn("source_file", F.lit(f)) for f, df in rows_by_file.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out.write.parquet(f"{d}/yellow_trips.parquet")


def _listing(states):
    return [(f"yellow_tripdata_{m}.parquet", m, s, None) for m, s in states.items()]


def test_failed_overwrite_keeps_the_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write(spark.range(10), *loads.FACT_TABLE)
    bad = spark.range(0, 100, 1, 8).select(
        F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        wh.write(bad, *loads.FACT_TABLE)
    assert wh.read(*loads.FACT_TABLE).count() == 10


def test_lost_rows_show_in_the_counts(spark, small_dir, monkeypatch):
    from cabweather.plans import models
    whole = loads.fact_taxi_trips
    monkeypatch.setattr(loads, "fact_taxi_trips",
                        lambda raw, keep=(): whole(raw, keep).where("coalesce(passenger_count, 0) <> 1"))
    assert all(0 < r.rows_written < r.rows_read for r in models.trip_row_counts(spark, small_dir).collect())


DOC = ('{"weather": [{"main": "Clear"}], "main": {"temp": %s, "humidity": 50}, '
       '"wind": {"speed": 1.0}, "dt": %d}')


def _docs(spark, ids):
    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, f"meteo_{i}.json", base + dt.timedelta(minutes=20 * i),
          DOC % (i, 1767225600 + 1200 * i)) for i in ids],
        "doc_id bigint, file_name string, fetched_at timestamp_ntz, content string")


def test_quarantine_split_is_complete(spark, medium_dir, tmp_path):
    from cabweather.sources import tables
    wh = Warehouse(spark, str(tmp_path / "wh"))
    q = loads.quarantine_invalid_trips(spark, medium_dir, warehouse=wh)
    facts = wh.read(*loads.FACT_TABLE)
    assert q.count() + facts.count() == tables.trips(spark, medium_dir).count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {
        "dropoff_null", "negative_duration", "outside_month"}


def test_daily_load_rerun_gives_the_same_tables(spark, medium_dir, tmp_path):
    from compare import rows_of
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = rows_of(loads.daily_trip_load(spark, medium_dir, warehouse=wh).toPandas())
    raw_first = wh.read(*loads.RAW_TABLE).count()
    second = rows_of(loads.daily_trip_load(spark, medium_dir, warehouse=wh).toPandas())
    assert first == second
    assert wh.read(*loads.RAW_TABLE).count() == raw_first == len(first)


def test_city_weather_is_the_same_for_any_split_and_order(spark, small_dir, tmp_path):
    from compare import rows_of
    from cabweather.sources import tables
    docs = tables.city_weather_docs(spark, small_dir)
    found = []
    for name, parts in {"whole": [F.lit(True)], "back": [F.col("doc_id") % 3 == i for i in (2, 0, 1, 0)]}.items():
        weather = loads.CityWeather(Warehouse(spark, str(tmp_path / name)))
        for part in parts:
            weather.load(docs.where(part))
        found.append((rows_of(weather.hours.read().toPandas()), rows_of(weather.set_aside.read().toPandas())))
    assert found[0] == found[1] and found[0][1]


def test_daily_load_lands_months_side_by_side(spark, small_dir, tmp_path, monkeypatch):
    seen = watch_writers(spark, monkeypatch)
    loads.daily_trip_load(spark, small_dir, warehouse=Warehouse(spark, str(tmp_path / "wh")))
    assert seen == [4, 0]    # the raw table by month, then the fact table, which has no parts


def test_reload_writes_months_side_by_side(spark, small_dir, tmp_path, monkeypatch):
    seen = watch_writers(spark, monkeypatch)
    loads.reload_trip_month(spark, small_dir, warehouse=Warehouse(spark, str(tmp_path / "wh")))
    assert seen == [4, 4, 2]
