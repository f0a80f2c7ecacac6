"""A warehouse of Parquet tables in Spark's catalog.

It has three layers, each a database: ``source_data`` (raw landed rows),
``processed_zone`` (fact and weather tables) and ``data_warehouse`` (models).
Their files lie at ``<root>/<layer>/<name>``; on a cluster the root must be
shared storage.  A replaced table keeps its earlier rows until the new ones are
complete (:mod:`cabweather.sources.catalog`).  Views are permanent: they are
kept in the catalog beside the tables and always show their table's present rows.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabweather.session import run_dir
from cabweather.sources.catalog import CatalogTable

log = logging.getLogger(__name__)

LAYERS = ("source_data", "processed_zone", "data_warehouse")


class Warehouse:
    """Tables and views by layer and name under ``root``.

    Databases are called after their layer, with ``prefix`` before it.  Without a
    prefix given, one is made from ``root``, so that warehouses in different
    folders share a catalog without meeting.  Pass ``""`` for the plain names.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = f"wh_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_" if prefix is None else prefix

    def path(self, layer: str, name: str = "") -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return os.path.join(self.root, layer, name)

    def name(self, layer: str, name: str) -> str:
        """The name under which any session reads a table or view."""
        return f"{self.prefix}{layer}.{name}"

    def create_layer(self, layer: str) -> None:
        place = self.path(layer).replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION '{place}'")

    def table(self, layer: str, name: str) -> CatalogTable:
        self.create_layer(layer)
        return CatalogTable(self.spark, self.name(layer, name), self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.table(layer, name).exists()

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite") -> int:
        """Overwrite the table by ``df``, or append to it; returns the rows written.

        Rows are counted with an :class:`Observation` during the write itself,
        so counting costs no second pass over the data.
        """
        obs = Observation(f"rows_{layer}_{name}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        table = self.table(layer, name)
        table.append(out) if mode == "append" else table.replace(out)
        n = obs.get["rows"]
        log.info("wrote %s rows to %s.%s (%s)", n, layer, name, mode)
        return n

    def publish(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store ``df`` as a table and return it."""
        self.write(df, layer, name)
        return self.read(layer, name)

    def publish_view(self, layer: str, name: str, of: tuple[str, str], columns) -> DataFrame:
        """Create or replace a permanent view of ``columns`` of the table ``of`` (layer, name)."""
        self.create_layer(layer)
        chosen = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, name)} AS SELECT {chosen} FROM {self.name(*of)}")
        return self.spark.table(self.name(layer, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back.

    Later steps read the rows instead of computing them again, and Spark knows
    their real size when it chooses how to join them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_layers(spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
    """Create the three layers as databases located under ``root`` and the
    empty weather table, each only if absent; return the warehouse."""
    from cabweather.sources.weather_store import WeatherStore, empty_weather
    wh = Warehouse(spark, root, prefix)
    for layer in LAYERS:
        wh.create_layer(layer)
    WeatherStore(wh).create_from(empty_weather(spark))
    return wh
