"""Models learned from past trips and scored on later ones."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from cabweather.operators.demand_model import demand_forecast
from cabweather.operators.tip_model import tip_scores
from cabweather.sources import tables


def tip_given_classifier(spark: SparkSession, data_dir: str, held_out: int = 1) -> DataFrame:
    """How well time, zone, distance, fare and weather tell whether a card trip is tipped, per held-out month."""
    return tip_scores(tables.trips(spark, data_dir), tables.weather_history(spark, data_dir), held_out)


def demand_weather_forecast(spark: SparkSession, data_dir: str, first_day: datetime.date = datetime.date(2026, 1, 1),
                            split_day: datetime.date = datetime.date(2026, 3, 11),
                            last_day: datetime.date = datetime.date(2026, 3, 31)) -> DataFrame:
    """Hourly trips per pick-up zone over the last three weeks, forecast from the weeks before."""
    return demand_forecast(tables.trips(spark, data_dir), tables.weather_history(spark, data_dir),
                           first_day, split_day, last_day)
