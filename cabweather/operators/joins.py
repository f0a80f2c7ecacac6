"""Trip-weather joins.

Trips are the large side.  The weather is first reduced to the columns and
rows that a join needs; where that takes an aggregation, the result is stored,
so that Spark knows its real size.  The joins themselves are plain: Spark
broadcasts a small weather side and shuffles a large one, where adaptive
execution splits the busy hours.  The same joins work on a stream of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.functions.trips import hour_start
from cabweather.operators.facts import ENRICHED_TRIP_COLUMNS, enriched_trip_columns
from cabweather.sources.warehouse import stored


# Rows of the hour-of-day fan-out that one task writes.
FAN_OUT_ROWS = 2_000_000


# ---------------------------------------------------------------------------
# Hour-of-day matching (the warehouse model's rule)
# ---------------------------------------------------------------------------

def hour_category_weights(weather: DataFrame) -> DataFrame:
    """Observations per ``(heure, category_meteo)``: ``w``.  NULL hours never match."""
    return (weather.where(F.col("heure").isNotNull())
            .groupBy("heure", "category_meteo")
            .agg(F.count(F.lit(1)).alias("w")))


def hour_weights(weather: DataFrame) -> DataFrame:
    """Observations per hour of day: ``w``."""
    return (weather.where(F.col("heure").isNotNull())
            .groupBy("heure").agg(F.count(F.lit(1)).alias("w")))


def _same_hour(facts: DataFrame, weather: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
    obs = weather.select(F.col("heure").alias("_heure"), *columns)
    trips = spread(enriched_trip_columns(facts), weather)
    return trips.join(obs, trips["pickup_hour"] == obs["_heure"], how).drop("_heure")


def spread(trips: DataFrame, weather: DataFrame, rows_per_task: int = FAN_OUT_ROWS) -> DataFrame:
    """``trips`` dealt to as many tasks as their pairs with ``weather`` need.

    The pairs are counted first, from the trips and observations of each hour of
    day.  So a task's output stays the same however many observations there are.
    """
    per_hour = trips.groupBy(F.col("pickup_hour").alias("heure")).agg(F.count("*").alias("n"))
    pairs = (per_hour.join(hour_weights(weather), "heure", "left")
             .agg(F.sum(F.col("n") * F.coalesce("w", F.lit(1)))).first()[0])
    return trips.repartition(max(1, -(-(pairs or 0) // rows_per_task)))


def trip_enriched(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Each fact row paired with every observation of the same hour of day.

    A row with no observation of its hour appears once with NULL
    ``category_meteo``.  Rows out = sum over fact rows of max(1, matches).
    """
    return _same_hour(facts, weather, ("category_meteo",), "left")


def trips_with_weather(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Each fact row paired with every observation of its hour of day; trips
    without one are dropped.  Carries ``category_meteo`` and ``meteo_timestamp``."""
    return _same_hour(facts, weather, ("category_meteo", "meteo_timestamp"), "inner")


def high_value_trips(enriched: DataFrame, high_value: DataFrame) -> DataFrame:
    """Enriched rows whose passenger count is a high-value group.

    A semi join: each row kept once, unchanged; NULL never matches.
    """
    return enriched.join(high_value.select("passenger_count"), "passenger_count",
                         "left_semi").select(*enriched.columns)


# ---------------------------------------------------------------------------
# Calendar-hour matching
# ---------------------------------------------------------------------------

def calendar_hour_weather(weather: DataFrame, extra: tuple[str, ...] = ("temperature",)) -> DataFrame:
    """One observation per calendar hour: the latest in it.

    Greatest ``meteo_timestamp`` wins, ties to the greatest
    ``category_meteo``, then to the greatest of ``extra``.  Columns
    ``obs_hour``, ``category_meteo`` and ``extra``.
    """
    key = F.struct(F.col("meteo_timestamp"), F.col("category_meteo"), *[F.col(c) for c in extra])
    payload = F.struct(F.col("category_meteo"), *[F.col(c) for c in extra])
    best = (weather.where(F.col("meteo_timestamp").isNotNull())
            .groupBy(hour_start("meteo_timestamp").alias("obs_hour"))
            .agg(F.max_by(payload, key).alias("_o")))
    return best.select("obs_hour", F.col("_o.category_meteo").alias("category_meteo"),
                       *[F.col(f"_o.{c}").alias(c) for c in extra])


def with_calendar_weather(facts: DataFrame, weather: DataFrame,
                          extra: tuple[str, ...] = ("temperature",),
                          how: str = "left") -> DataFrame:
    """Fact rows with ``category_meteo`` (and ``extra``) of the latest observation
    of their own calendar hour; NULL when the hour has none (``how='left'``)
    or the trip dropped (``how='inner'``).  At most one match per trip."""
    obs = stored(calendar_hour_weather(weather, extra), "hour-weather")
    return facts.join(obs, hour_start("tpep_pickup_datetime") == obs["obs_hour"], how).drop("obs_hour")


def trip_weather_calendar_hour(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """The 12 enriched trip columns plus the calendar-hour ``category_meteo``
    and ``temperature``; exactly one row per fact row."""
    return with_calendar_weather(enriched_trip_columns(facts), weather).select(
        *ENRICHED_TRIP_COLUMNS, "category_meteo", "temperature")
