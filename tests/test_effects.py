"""Exact medians and the laws of the weather effects."""

import random
import statistics

from pyspark.sql import functions as F

from cabweather.operators import effects
from cabweather.operators.medians import exact_medians
from cabweather.plans import calendar
from cabweather.sources import tables


def test_medians_match_sorted_values(spark):
    draw = random.Random(2)
    groups = {"a": [draw.gauss(0, 5) for _ in range(4001)], "b": [draw.expovariate(1) for _ in range(3000)],
              None: [1.5] * 700 + [draw.random() for _ in range(600)], "c": [2.0, 5.0], "d": [-1.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("a", None), ("e", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    # A coarse approximation leaves many values in the range.
    for accuracy in (50, 10_000):
        found = {r.k: (r.n, r.median) for r in exact_medians(df, ["k"], "v", accuracy=accuracy).collect()}
        assert found == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_twice_the_distance_is_twice_the_speed(spark, small_dir):
    trips, weather = tables.trips(spark, small_dir), tables.weather_history(spark, small_dir)
    once = {r.category_meteo: r for r in effects.speed_effect(trips, weather).collect()}
    twice = effects.speed_effect(trips.withColumn("trip_distance", 2 * F.col("trip_distance")), weather).collect()
    assert len(once) == len(twice) > 1
    for r in twice:
        assert r.vitesse_mediane == 2 * once[r.category_meteo].vitesse_mediane
        assert r.vitesse_relative == once[r.category_meteo].vitesse_relative


def test_hours_and_trips_of_the_period_are_kept(spark, small_dir):
    found = calendar.weather_demand_effect(spark, small_dir).toPandas()
    trips = tables.trips(spark, small_dir).where(
        "tpep_pickup_datetime >= '2026-01-01' and tpep_pickup_datetime < '2026-04-01'").count()
    assert found.nb_heures.sum() == 90 * 24
    assert found.nb_trajets.sum() == trips
    assert abs(found.trajets_attendus.sum() - trips) < 1e-6
