"""Forecast of hourly trips per pick-up zone from the calendar and the weather.

The mean of a zone's own past hours is noisy, as most zones have few trips an hour.  So the
demand of the whole city is forecast first, from the day of week, the hour and the weather.
A zone gets its share of that, by hour of day, and a regression of its own on the result.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.functions.trips import hour_start, ntz_literal
from cabweather.operators.joins import calendar_hour_weather
from cabweather.sources.warehouse import stored

# A zone's share at an hour of day starts at its share of the whole day, held there as if by this many trips.
PRIOR_TRIPS = 20.0


def city_demand(hours: DataFrame) -> DataFrame:
    """``hours`` with ``city``, the trips to expect in the whole city.

    ``hours`` has ``start``, ``weekday``, ``hour``, ``category_meteo``, ``temperature``, ``trips`` and
    ``known``; only known hours are learned from.  The usual demand of the day of week and hour is
    scaled by the effect of the weather category and, along a line, of the temperature.  Weather that
    is missing or was never seen changes nothing.
    """
    known = hours.where("known")
    usual = stored(known.groupBy("weekday", "hour").agg(F.avg("trips").alias("usual")), "usual-demand")
    rated = stored(known.join(usual, ["weekday", "hour"]), "rated-hours")
    by_category = rated.groupBy("category_meteo").agg(F.try_divide(F.sum("trips"), F.sum("usual")).alias("effect"))
    relative = F.try_divide("trips", "usual")
    line = rated.agg(F.regr_slope(relative, "temperature").alias("slope"), F.avg("temperature").alias("mean")).first()
    warmer = F.coalesce((F.col("temperature") - F.lit(line["mean"])) * F.lit(line["slope"]), F.lit(0.0))
    return (hours.join(usual, ["weekday", "hour"], "left").join(by_category, "category_meteo", "left")
            .withColumn("city", F.greatest(F.coalesce("usual", F.lit(0.0)) * (F.coalesce("effect", F.lit(1.0)) + warmer),
                                           F.lit(0.0))).drop("usual", "effect"))


def demand_forecast(trips: DataFrame, weather: DataFrame, first_day: datetime.date, split_day: datetime.date,
                    last_day: datetime.date) -> DataFrame:
    """Each zone's trips from ``split_day`` to ``last_day``, hour by hour, forecast from the days before.

    ``nb_trips`` are the trips taken, ``forecast`` those expected, and ``usual`` the zone's mean for the
    same day of week and hour.  Hours without trips count too.  The weather of the forecast hours is
    taken as known.  Zones without a trip before ``split_day`` are forecast to have none.
    """
    begin = ntz_literal(datetime.datetime.combine(first_day, datetime.time()))
    split = ntz_literal(datetime.datetime.combine(split_day, datetime.time()))
    end = ntz_literal(datetime.datetime.combine(last_day, datetime.time(23)))
    every_hour = F.explode(F.sequence(begin, end, F.expr("interval 1 hour"))).alias("start")
    taken = stored(trips.select(F.col("PULocationID").alias("zone"), hour_start("tpep_pickup_datetime").alias("start"))
                   .where(F.col("start").between(begin, end)).groupBy("zone", "start").agg(F.count("*").alias("trips")),
                   "zone-hours")
    hours = (trips.sparkSession.range(1).select(every_hour)
             .join(taken.groupBy("start").agg(F.sum("trips").alias("trips")), "start", "left").fillna(0, "trips")
             .join(calendar_hour_weather(weather).withColumnRenamed("obs_hour", "start"), "start", "left")
             .withColumns({"weekday": F.dayofweek("start"), "hour": F.hour("start"), "known": F.col("start") < split}))
    city = stored(city_demand(stored(hours, "city-hours")).withColumnRenamed("trips", "all_trips"), "city-demand")

    grid = (taken.select("zone").distinct().select("zone", every_hour).join(taken, ["zone", "start"], "left")
            .fillna(0, "trips").join(city, "start"))
    by_hour = grid.where("known").groupBy("zone", "hour").agg(F.sum("trips").alias("n"), F.sum("all_trips").alias("all"))
    by_zone = by_hour.groupBy("zone").agg(F.try_divide(F.sum("n"), F.sum("all")).alias("share"))
    shares = by_hour.join(by_zone, "zone").select("zone", "hour", (
        F.coalesce("share", F.lit(0.0)) * (F.col("n") + PRIOR_TRIPS)
        / (F.coalesce("share", F.lit(0.0)) * F.col("all") + PRIOR_TRIPS)).alias("share"))
    expected = stored(grid.join(shares, ["zone", "hour"]).withColumn("expected", F.col("city") * F.col("share")),
                      "zone-demand")

    known = expected.where("known")
    lines = known.groupBy("zone").agg(F.regr_slope("trips", "expected").alias("slope"),
                                      F.regr_intercept("trips", "expected").alias("intercept"))
    usual = known.groupBy("zone", "weekday", "hour").agg(F.avg("trips").alias("usual"))
    forecast = F.coalesce(F.col("intercept") + F.col("slope") * F.col("expected"), F.col("expected"))
    return (expected.where("not known").join(lines, "zone", "left").join(usual, ["zone", "weekday", "hour"], "left")
            .select(F.col("zone").alias("PULocationID"), F.col("start").alias("hour_start"), "category_meteo",
                    F.col("trips").alias("nb_trips"), F.greatest(forecast, F.lit(0.0)).alias("forecast"), "usual"))
