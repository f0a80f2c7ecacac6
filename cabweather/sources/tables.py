"""Input tables stored as Parquet files in one folder, one file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIPS = "yellow_trips"
WEATHER_DOCS = "weather_docs"
WEATHER_HISTORY = "weather_history"
TRIP_FILES = "trip_files"
CITY_WEATHER_DOCS = "city_weather_docs"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw monthly trip records, with ``source_file``."""
    return read_table(spark, data_dir, TRIPS)


def weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather observations (the weather table)."""
    return read_table(spark, data_dir, WEATHER_HISTORY)


def weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather documents awaiting load."""
    return read_table(spark, data_dir, WEATHER_DOCS)


def trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the expected monthly trip files and their state."""
    return read_table(spark, data_dir, TRIP_FILES)


def city_weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather documents of many cities, each with its ``city_id``."""
    return read_table(spark, data_dir, CITY_WEATHER_DOCS)
