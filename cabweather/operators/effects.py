"""What weather changes, measured against what is usual for the day of week and hour."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.functions.trips import hour_start, ntz_literal, pickup_day_of_week, pickup_hour
from cabweather.operators.joins import calendar_hour_weather, with_calendar_weather
from cabweather.operators.medians import exact_medians
from cabweather.sources.warehouse import stored


def trip_speeds(trips: DataFrame) -> DataFrame:
    """Trips that moved, with ``speed`` in distance per hour, ``weekday`` and ``hour`` of their pick-up."""
    hours = F.timestamp_diff("SECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") / 3600
    return (trips.where("trip_distance > 0 and tpep_dropoff_datetime > tpep_pickup_datetime")
            .select("tpep_pickup_datetime", (F.col("trip_distance") / hours).alias("speed"),
                    pickup_day_of_week("tpep_pickup_datetime").alias("weekday"),
                    pickup_hour("tpep_pickup_datetime").alias("hour")))


def speed_effect(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Median speed per weather category, and median of the speed relative to the usual one.

    The usual speed is the median of all trips with the same day of week and hour.
    """
    speeds = stored(with_calendar_weather(trip_speeds(trips), weather, extra=()), "trip-speeds")
    usual = stored(exact_medians(speeds, ["weekday", "hour"], "speed", "usual").drop("n"), "usual-speeds")
    relative = stored(speeds.join(usual, ["weekday", "hour"])
                      .select("category_meteo", "speed", (F.col("speed") / F.col("usual")).alias("relative")),
                      "relative-speeds")
    own = exact_medians(relative, ["category_meteo"], "speed", "vitesse_mediane")
    other = exact_medians(relative, ["category_meteo"], "relative", "vitesse_relative").select(
        F.col("category_meteo").alias("_category"), "vitesse_relative")
    return own.join(other, F.col("category_meteo").eqNullSafe(F.col("_category"))).select(
        "category_meteo", F.col("n").alias("nb_trajets"), "vitesse_mediane", "vitesse_relative")


def demand_effect(trips: DataFrame, weather: DataFrame, first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """Trips per weather category against those expected for the day of week and hour.

    Every hour of the period counts, also without trips, so the hours, trips and expected trips of
    all categories add up to those of the period.
    """
    start = datetime.datetime.combine(first_day, datetime.time())
    end = datetime.datetime.combine(last_day, datetime.time(23))
    hours = trips.sparkSession.range(1).select(F.explode(F.sequence(
        ntz_literal(start), ntz_literal(end), F.expr("interval 1 hour"))).alias("start"))
    taken = trips.groupBy(hour_start("tpep_pickup_datetime").alias("start")).agg(F.count("*").alias("trips"))
    grid = stored(hours.join(taken, "start", "left").fillna(0, "trips")
                  .join(calendar_hour_weather(weather, ()).withColumnRenamed("obs_hour", "start"), "start", "left")
                  .withColumn("weekday", F.dayofweek("start")).withColumn("hour", F.hour("start")), "hourly-demand")
    usual = grid.groupBy("weekday", "hour").agg(F.avg("trips").alias("usual"))
    expected = F.sum("usual")
    return (grid.join(usual, ["weekday", "hour"]).groupBy("category_meteo").agg(
        F.count("*").alias("nb_heures"), F.sum("trips").alias("nb_trajets"), expected.alias("trajets_attendus"))
        .withColumn("indice_demande", F.when(F.col("trajets_attendus") != 0, F.col("nb_trajets") / F.col("trajets_attendus"))))
