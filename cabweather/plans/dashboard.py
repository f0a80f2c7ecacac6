"""The mobility dashboard: trips per day, hour and pick-up zone with their weather, kept up to date.

A refresh does only the work that new input needs:

* Trips are summed up for each monthly file.  A file is read again only if its number of rows or its
  checksum changed, and only then is the fact table overwritten.
* Pending weather documents are appended to the stored weather table.
* The dashboard is put together from these small tables, and the months that differ from the stored
  dashboard are replaced.

Every step compares stored tables, not what an earlier run did.  So a run that stopped anywhere is
completed by the next one, and a run with nothing new writes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.numeric import cents_to_2dp, hundredths
from cabweather.functions.trips import hour_start
from cabweather.operators.facts import RAW_RECORD_COLUMNS, fact_taxi_trips
from cabweather.operators.joins import calendar_hour_weather
from cabweather.plans.loads import load_documents, write_facts
from cabweather.session import run_dir
from cabweather.sources import tables
from cabweather.sources.warehouse import Warehouse, stored
from cabweather.sources.weather_store import WeatherStore

log = logging.getLogger(__name__)

FILE_STATES = ("processed_zone", "trip_file_states")
TRIP_HOURS = ("processed_zone", "trip_hours")
DASHBOARD = ("data_warehouse", "mobility_dashboard")
SUMS = {"passagers": F.col, "duree_totale": cents_to_2dp, "montant_total": cents_to_2dp,
        "pourboire_total": cents_to_2dp}
COLUMNS = ("jour", "pickup_hour", "PULocationID", "category_meteo", "nb_trajets", *SUMS)


def _state(rows: DataFrame, by: str, columns) -> DataFrame:
    """Number of rows and checksum for each value of ``by``; the order of rows does not matter."""
    return rows.groupBy(by).agg(F.count("*").alias("n"),
                                F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("checksum"))


def _changed(now: DataFrame, before: DataFrame | None, by: str) -> list[str]:
    """Values of ``by`` that are new, gone or different; a file or month each."""
    if before is not None:
        same = now.join(before, [by, "n", "checksum"], "left_semi").select(by)
        now = now.select(by).union(before.select(by)).distinct().join(same, by, "left_anti")
    return sorted(r[0] for r in now.select(by).collect())


def _trip_hours(trips: DataFrame) -> DataFrame:
    """Trips of each file summed up by clock hour and zone, amounts in hundredths."""
    return (fact_taxi_trips(trips, keep=("source_file",))
            .groupBy(hour_start("tpep_pickup_datetime").alias("start"), "PULocationID", "source_file")
            .agg(F.count("*").alias("nb_trajets"), F.sum("passenger_count").alias("passagers"),
                 F.sum(hundredths("Duration_minutes")).alias("duree_totale"),
                 F.sum(hundredths("total_amount")).alias("montant_total"),
                 F.sum(hundredths("tip_amount")).alias("pourboire_total"))
            .select("start", "PULocationID", "nb_trajets", *SUMS, "source_file"))


def refresh_trips(wh: Warehouse, trips: DataFrame) -> list[str]:
    """Bring facts and hourly sums up to date; returns the files that changed."""
    now = stored(_state(trips, "source_file", RAW_RECORD_COLUMNS), "trip-file-states")
    files = _changed(now, wh.read(*FILE_STATES) if wh.exists(*FILE_STATES) else None, "source_file")
    if files or not wh.exists(*FILE_STATES):
        write_facts(wh, trips, [r.source_file for r in now.select("source_file").collect()])
        wh.table(*TRIP_HOURS).replace_parts(_trip_hours(trips.where(F.col("source_file").isin(files))),
                                            "source_file", files)
        wh.write(now, *FILE_STATES)
    return files


def refresh_dashboard(wh: Warehouse, weather: DataFrame) -> list[str]:
    """Replace the months of the dashboard that differ from the sums and the weather; returns them."""
    total = (wh.read(*TRIP_HOURS).groupBy("start", "PULocationID")
             .agg(*[F.sum(c).alias(c) for c in ("nb_trajets", *SUMS)]))
    hours = stored(calendar_hour_weather(weather, ()), "hour-weather")
    rows = stored(total.join(hours, total["start"] == hours["obs_hour"], "left").select(
        F.to_date("start").alias("jour"), F.hour("start").alias("pickup_hour"), "PULocationID", "category_meteo",
        "nb_trajets", *[as_amount(c).alias(c) for c, as_amount in SUMS.items()],
        F.date_format("start", "yyyy-MM").alias("month")), "dashboard")
    before = _state(wh.read(*DASHBOARD), "month", COLUMNS) if wh.exists(*DASHBOARD) else None
    months = _changed(_state(rows, "month", COLUMNS), before, "month")
    if months or before is None:
        wh.table(*DASHBOARD).replace_parts(rows.where(F.col("month").isin(months)), "month", months)
    return months


def refresh(wh: Warehouse, trips: DataFrame, docs: DataFrame) -> DataFrame:
    """Load what is new in ``trips`` and ``docs``, and return the dashboard."""
    store = WeatherStore(wh)
    if not store.exists() or not store.pending(docs).isEmpty():
        load_documents(store, docs)
    files = refresh_trips(wh, trips)
    months = refresh_dashboard(wh, store.rows())
    log.info("trip files changed: %s; months replaced: %s", files, months)
    return wh.read(*DASHBOARD).select(*COLUMNS)


def refresh_mobility_dashboard(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One run from landed trips and weather documents to the dashboard's table."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "dashboard"))
    WeatherStore(wh).create_from(tables.weather_history(spark, data_dir))
    return refresh(wh, tables.trips(spark, data_dir), tables.weather_docs(spark, data_dir))
