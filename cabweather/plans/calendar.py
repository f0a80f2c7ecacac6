"""Jobs that match each trip to the weather of its own calendar hour.

The hour-of-day rule of the warehouse models repeats a trip once per stored
observation of its hour on any date.  These jobs instead give each trip at
most one observation: the latest of the same date and hour.  The weather is
reduced to one row per calendar hour and stored before the trips meet it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions.numeric import mean_2dp_agg, pct_2dp
from cabweather.functions.trips import DISTANCE_BANDS, hour_start
from cabweather.operators import aggregates as A
from cabweather.operators import joins as J
from cabweather.operators import effects
from cabweather.plans.models import facts_and_weather
from cabweather.sources import tables


def trip_weather_calendar_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the category and temperature of its calendar hour."""
    return J.trip_weather_calendar_hour(*facts_and_weather(spark, data_dir))


def _calendar_facts(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    facts, weather = facts_and_weather(spark, data_dir)
    return J.with_calendar_weather(facts, weather, how=how)


def _share(cond) -> F.Column:
    return pct_2dp(F.count_if(cond), F.count(F.lit(1)))


def trip_behaviour_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, duration, distance, distance bands and payment mix per category."""
    rows = _calendar_facts(spark, data_dir)
    return (rows.groupBy("category_meteo").agg(
        F.count(F.lit(1)).alias("nb_trajets"),
        mean_2dp_agg("Duration_minutes").alias("duree_moyenne"),
        mean_2dp_agg("trip_distance").alias("distance_moyenne"),
        _share(F.col("Categorie_distance") == DISTANCE_BANDS[0]).alias("pct_0_2"),
        _share(F.col("Categorie_distance") == DISTANCE_BANDS[1]).alias("pct_2_5"),
        _share(F.col("Categorie_distance") == DISTANCE_BANDS[2]).alias("pct_plus_5"),
        _share(F.col("Type_paiement_desc") == "Carte de crédit").alias("pct_carte"),
        _share(F.col("Type_paiement_desc") == "Cash").alias("pct_cash")))


def hourly_demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and passengers per calendar hour with that hour's weather.

    Trips are first reduced to one row per calendar hour; only those rows
    meet the weather.
    """
    facts, weather = facts_and_weather(spark, data_dir)
    per_hour = (facts.groupBy(hour_start("tpep_pickup_datetime").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("nb_trips"),
                     F.sum("passenger_count").alias("passagers")))
    obs = J.calendar_hour_weather(weather)
    out = per_hour.join(obs, per_hour["hour_start"] == obs["obs_hour"], "left")
    return out.select("hour_start", "nb_trips", "passagers", "category_meteo", "temperature")


def tipping_by_weather_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip statistics per calendar-hour weather category, each trip once."""
    return (A.tipping_stats(A.tip_value_sums(_calendar_facts(spark, data_dir), "category_meteo"))
            .orderBy(F.desc("pourboire_moyen_pct"), F.asc("category_meteo")))


def trip_summary_per_hour_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration and mean tip per hour of day and calendar-hour category."""
    return A.trip_summary_per_hour_from_enriched(_calendar_facts(spark, data_dir))


def trips_by_weather_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar-hour category; trips without an observation dropped."""
    return A.trips_by_weather_from_pairs(_calendar_facts(spark, data_dir, how="inner"))


def zone_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pick-up zone and calendar-hour category, with the zone share.

    The share's denominator is a window over the already aggregated rows
    (zones x categories), not over trips.
    """
    rows = _calendar_facts(spark, data_dir)
    g = rows.groupBy("PULocationID", "category_meteo").agg(F.count(F.lit(1)).alias("nb_trips"))
    zone_total = F.sum("nb_trips").over(Window.partitionBy("PULocationID"))
    return g.select("PULocationID", "category_meteo", "nb_trips",
                    pct_2dp(F.col("nb_trips"), zone_total).alias("pct_zone"))


def weather_speed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trip speed per category, and relative to what is usual for the weekday and hour."""
    return effects.speed_effect(tables.trips(spark, data_dir), tables.weather_history(spark, data_dir))


def weather_demand_effect(spark: SparkSession, data_dir: str, first_day: datetime.date = datetime.date(2026, 1, 1),
                          last_day: datetime.date = datetime.date(2026, 3, 31)) -> DataFrame:
    """Trips per category against what is usual for the weekday and hour, over every hour of the period."""
    return effects.demand_effect(tables.trips(spark, data_dir), tables.weather_history(spark, data_dir),
                                 first_day, last_day)
