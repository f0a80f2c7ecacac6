"""Approximate statistics against brute-force exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from cabweather.operators import joins as J
from cabweather.operators.facts import fact_taxi_trips
from cabweather.plans import approx
from cabweather.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {r.pickup_hour: r for r in approx.approx_duration_quantiles_by_hour(spark, d).collect()}
    facts = fact_taxi_trips(tables.trips(spark, d)).where(F.col("Duration_minutes").isNotNull())
    values = {}
    for r in facts.select("pickup_hour", "Duration_minutes").toLocalIterator():
        values.setdefault(r.pickup_hour, []).append(r.Duration_minutes)
    assert set(got) == set(values)
    for h, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[h].nb_trips == n
        for q, v in ((0.5, got[h].p50), (0.9, got[h].p90), (0.99, got[h].p99)):
            assert v in vs
            lo = sum(1 for x in vs if x < v) / n
            hi = sum(1 for x in vs if x <= v) / n
            assert lo <= q + 0.01 and hi >= q - 0.01


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_dropoff_zones_within_5_percent(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {r.PULocationID: r for r in approx.approx_distinct_dropoff_zones(spark, d).collect()}
    exact = {r.PULocationID: (r.n, r.k) for r in tables.trips(spark, d).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("DOLocationID").alias("k")).collect()}
    assert set(got) == set(exact)
    for z, (n, k) in exact.items():
        assert got[z].nb_trips == n
        assert abs(got[z].n_dropoff_zones_approx - k) <= 0.05 * k


def test_tip_median_over_fan_out(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    facts = fact_taxi_trips(tables.trips(spark, d))
    weather = tables.weather_history(spark, d)
    rows = J.trip_enriched(facts, weather).where(F.col("Pourcentage_pourboire").isNotNull())
    exact = {r.category_meteo: sorted(r.v) for r in rows.groupBy("category_meteo").agg(
        F.collect_list("Pourcentage_pourboire").alias("v")).collect()}
    got = {r.category_meteo: r for r in approx.approx_tip_median_by_weather(spark, d).collect()}
    assert set(got) == set(exact)
    for c, vs in exact.items():
        n = len(vs)
        v = got[c].pourboire_median_approx
        assert got[c].nb_trajets == n and v in vs
        assert sum(1 for x in vs if x <= v) >= 0.49 * n
        assert sum(1 for x in vs if x >= v) >= 0.49 * n
