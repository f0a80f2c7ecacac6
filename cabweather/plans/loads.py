"""Load jobs: monthly trip files into the raw and fact tables, weather
documents into the weather table.

Reruns are safe by construction:

* The raw trip table is kept by the file's month and each load replaces the
  months that it was asked for, also those without a file: a rerun never
  doubles a month, a failed run leaves the earlier rows in place.
* The weather table records the document of every row in the same write (:mod:`cabweather.sources.weather_store`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.trips import hour_start
from cabweather.operators import quality as Q
from cabweather.operators.facts import FACT_COLUMNS, RAW_RECORD_COLUMNS, fact_taxi_trips
from cabweather.operators.upsert import KeyedTable
from cabweather.operators.weather import WEATHER_COLUMNS, dim_weather, latest_per_hour
from cabweather.session import run_dir
from cabweather.sources import tables
from cabweather.sources.documents import read_weather_documents
from cabweather.sources.trip_files import (
    DEFAULT_MONTHS, RowsPerFile, monthly_file_name, present_files, read_monthly_files, select_months,
)
from cabweather.sources.warehouse import Warehouse
from cabweather.sources.weather_store import DOCUMENT, WeatherStore

log = logging.getLogger(__name__)

RAW_TABLE = ("source_data", "raw_taxi_trips")
FACT_TABLE = ("processed_zone", "fact_taxi_trips")
APPEND_BATCH_ROWS = 10_000


def _wh(spark: SparkSession, warehouse: Warehouse | None, name: str) -> Warehouse:
    return warehouse or Warehouse(spark, run_dir(spark, name))


def _log_rows(label: str, rows: RowsPerFile) -> None:
    for name, n in rows.counts().items():
        log.info("%s %s: %d rows", label, name, n)


def land(wh: Warehouse, rows: DataFrame, months) -> dict[str, int]:
    """Replace ``months`` of the raw table by ``rows``; returns the rows landed per file.

    A month without rows becomes empty.
    """
    landed = RowsPerFile(monthly_file_name(m) for m in months)
    wh.table(*RAW_TABLE).replace_parts(landed.watch(rows.select(*RAW_RECORD_COLUMNS, "year_month")),
                                       "year_month", list(months))
    _log_rows("landed", landed)
    return landed.counts()


def land_months(spark: SparkSession, data_dir: str, wh: Warehouse, months=DEFAULT_MONTHS) -> None:
    """Land the requested months into the raw table, replacing them."""
    land(wh, select_months(tables.trip_files(spark, data_dir), tables.trips(spark, data_dir), months),
         months)


def land_raw_trips(spark: SparkSession, data_dir: str, months=DEFAULT_MONTHS,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Land the requested monthly files unchanged into the raw trip table.

    Missing and empty files are skipped; a corrupt requested file fails the
    job before anything is written.  Loading the same months again replaces
    them, so each landed file's rows are held exactly once.
    """
    wh = _wh(spark, warehouse, "land")
    land_months(spark, data_dir, wh, months)
    return wh.table(*RAW_TABLE).read(months)


def append_raw_trips(spark: SparkSession, data_dir: str, months=DEFAULT_MONTHS,
                     runs: int = 2, batch_rows: int = APPEND_BATCH_ROWS,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Append the requested months' rows unchanged on every run, without
    removing duplicates; returns the table after ``runs`` runs.

    Rows are written in batches of ``batch_rows``: the row groups of the files.
    """
    wh = _wh(spark, warehouse, "append")
    files = present_files(tables.trip_files(spark, data_dir), months)
    records = tables.trips(spark, data_dir).where(F.col("source_file").isin(files))
    table = wh.table("source_data", "raw_taxi_trips_appended")
    for run in range(runs):
        appended = RowsPerFile(files)
        table.append(appended.watch(records.select(*RAW_RECORD_COLUMNS)),
                     {"parquet.block.row.count.limit": batch_rows})
        _log_rows(f"run {run + 1} appended", appended)
    return table.read()


def reload_trip_month(spark: SparkSession, data_dir: str, month: str = "2026-02",
                      months=DEFAULT_MONTHS, warehouse: Warehouse | None = None) -> DataFrame:
    """Land ``months`` twice, then reload ``month``; returns the raw table.

    Other months are untouched and every month holds its file's rows once.
    """
    wh = _wh(spark, warehouse, "reload")
    land_months(spark, data_dir, wh, months)
    land_months(spark, data_dir, wh, months)
    land_months(spark, data_dir, wh, [month])
    return wh.read(*RAW_TABLE)


def write_facts(wh: Warehouse, raw: DataFrame, files) -> list[tuple[str, int, int]]:
    """Overwrite the fact table by the facts of ``raw``.

    Returns (file, rows read, rows written) for each of ``files``; both are
    counted during the write, before and after the derivation.
    """
    read, written = RowsPerFile(files), RowsPerFile(files)
    facts = written.watch(fact_taxi_trips(read.watch(raw), keep=("source_file",)))
    wh.write(facts.select(*FACT_COLUMNS), *FACT_TABLE)
    kept = written.counts()
    counts = [(f, n, kept[f]) for f, n in read.counts().items()]
    for line in counts:
        log.info("fact_taxi_trips %s: %d rows read, %d written", *line)
    return counts


def rebuild_facts(wh: Warehouse, months) -> DataFrame:
    """Overwrite the fact table by the facts of the landed ``months`` and return it."""
    write_facts(wh, wh.table(*RAW_TABLE).read(months), [monthly_file_name(m) for m in months])
    return wh.read(*FACT_TABLE)


def daily_trip_load(spark: SparkSession, data_dir: str, months=DEFAULT_MONTHS,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Land the monthly files, then rebuild and overwrite the fact table."""
    wh = _wh(spark, warehouse, "daily")
    land_months(spark, data_dir, wh, months)
    return rebuild_facts(wh, months)


def load_monthly_trip_files(spark: SparkSession, folder: str, months=DEFAULT_MONTHS,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Land the monthly Parquet files of ``folder``, then rebuild the fact table.

    Column types may differ between the files; no value changes.
    """
    wh = _wh(spark, warehouse, "monthly-files")
    land(wh, read_monthly_files(spark, folder, months), months)
    return rebuild_facts(wh, months)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Split raw trips into fact rows and a quarantine with a reason.

    Usable rows go to the fact table, unusable ones (with their first reason)
    to the quarantine table; returns the quarantine.
    """
    wh = _wh(spark, warehouse, "quarantine")
    tagged = tables.trips(spark, data_dir).select(*RAW_RECORD_COLUMNS).withColumn(
        "reason", Q.quarantine_reason())
    wh.write(fact_taxi_trips(tagged.where(F.col("reason").isNull())), *FACT_TABLE)
    wh.write(tagged.where(F.col("reason").isNotNull()), "processed_zone", "quarantined_trips")
    q = wh.read("processed_zone", "quarantined_trips")
    for r in q.groupBy("reason").count().collect():
        log.info("quarantined %s: %d rows", r["reason"], r["count"])
    return q.select(*RAW_RECORD_COLUMNS, "reason")


# ---------------------------------------------------------------------------
# Weather
# ---------------------------------------------------------------------------

def _store(spark: SparkSession, data_dir: str, warehouse: Warehouse | None, name: str) -> WeatherStore:
    store = WeatherStore(_wh(spark, warehouse, name))
    store.create_from(tables.weather_history(spark, data_dir))
    return store


def load_documents(store: WeatherStore, docs: DataFrame) -> DataFrame:
    """Decode, check and append every pending document, one row each.

    Returns the appended rows with their document.  They are checkpointed
    before the append because, once appended, the same documents are no
    longer pending.
    """
    decoded = dim_weather(store.pending(docs), keep=tuple(DOCUMENT)).checkpoint()
    store.append(decoded)
    return decoded


def ingest_weather_batch(spark: SparkSession, data_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Decode every pending document, check it and append it; returns the
    appended rows."""
    store = _store(spark, data_dir, warehouse, "weather-batch")
    return load_documents(store, tables.weather_docs(spark, data_dir)).select(*WEATHER_COLUMNS)


def load_weather_folder(spark: SparkSession, folder: str, store: WeatherStore) -> DataFrame:
    """Load the JSON files of ``folder`` that ``store`` does not hold yet.

    Returns one row per loaded file, whatever its content.  A file counts as
    loaded by its row in the store; a file that lands during the run waits for
    the next one.
    """
    return load_documents(store, read_weather_documents(spark, folder)).select("file_name", *WEATHER_COLUMNS)


def load_latest_per_hour(store: WeatherStore, docs: DataFrame) -> DataFrame:
    """Append the last pending document of each fetch hour and pass over the
    others.  Returns the appended rows with ``fetch_hour``.

    The others are listed first: after a stop between the two writes, the last
    document is still pending and is still the last.
    """
    pending = (store.pending(docs).where(F.col("fetched_at").isNotNull())
               .select("doc_id", "file_name", "fetched_at", "content"))
    # The winners are found without their text, which only they need.
    latest = latest_per_hour(pending.select(*DOCUMENT)).select("fetch_hour", "doc_id")
    decoded = dim_weather(pending.join(latest, "doc_id"), keep=("fetch_hour", *DOCUMENT)).checkpoint()
    store.pass_over(pending.select(*DOCUMENT).join(decoded.select("doc_id"), "doc_id", "left_anti"))
    store.append(decoded)
    return decoded.select("fetch_hour", *WEATHER_COLUMNS)


def hourly_weather_load(spark: SparkSession, data_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Keep the last document fetched in each clock hour, decode and append it."""
    store = _store(spark, data_dir, warehouse, "weather-hourly")
    return load_latest_per_hour(store, tables.weather_docs(spark, data_dir))


def consume_weather_files_once(spark: SparkSession, data_dir: str,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Load the documents in the order they landed, one load per landing
    month, then rerun with nothing new; returns the stored weather table.

    Each run loads the documents that the table doesn't hold yet, so the split
    and the reruns never duplicate or drop a document.
    """
    store = _store(spark, data_dir, warehouse, "weather-once")
    load_as_landed(store, tables.weather_docs(spark, data_dir))
    return store.rows()


def by_landing_month(docs: DataFrame):
    """The documents fetched in each month, oldest first.  One name per month reaches the driver."""
    month = F.date_format("fetched_at", "yyyy-MM")
    for r in sorted(docs.select(month.alias("m")).distinct().collect()):
        yield docs.where(month == r.m)


def load_as_landed(store: WeatherStore, docs: DataFrame) -> None:
    """Load ``docs`` month by month, then all of them again, which finds nothing new."""
    for month in by_landing_month(docs):
        load_documents(store, month)
    load_documents(store, docs)


def weather_history_load_ledger(spark: SparkSession, data_dir: str,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """The stored weather table after several loads, each row with the document it came from.

    Rows stored before the first load have no document.  Documents that have no
    stored row, or several, are listed in the table ``weather_load_faults``.
    """
    store = _store(spark, data_dir, warehouse, "weather-ledger")
    docs = tables.weather_docs(spark, data_dir)
    load_as_landed(store, docs)
    faults = store.wh.write(store.faults(docs), "processed_zone", "weather_load_faults")
    log.log(logging.WARNING if faults else logging.INFO, "weather documents stored never or twice: %d", faults)
    return store.table().select(*DOCUMENT, *WEATHER_COLUMNS)


def weather_upsert_by_observation(spark: SparkSession, data_dir: str,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    """Merge decoded documents into a table keyed by observation time.

    Batches (one per landing month, in fetch order) are merged in turn, and
    the last batch is merged twice to show a rerun changes nothing.  A
    later-fetched document replaces the row of its key (ties to the greater
    ``doc_id``); documents without an observation time are not merged.
    """
    wh = _wh(spark, warehouse, "weather-upsert")
    table = KeyedTable(wh, "processed_zone", "weather_by_observation", key="meteo_timestamp",
                       order=("fetched_at", "doc_id"))
    batch = None
    for batch in by_landing_month(tables.weather_docs(spark, data_dir)):
        table.merge(dim_weather(batch, keep=("doc_id", "fetched_at")))
    if batch is not None:
        table.merge(dim_weather(batch, keep=("doc_id", "fetched_at")))
    return table.read().select(*WEATHER_COLUMNS)


class CityWeather:
    """Weather of many cities: one row for each city and clock hour, from the document fetched last.

    Documents without an observation time have no hour; they are set aside in a table of their own.
    """

    def __init__(self, warehouse: Warehouse):
        newest = ("fetched_at", "doc_id")
        self.hours = KeyedTable(warehouse, "processed_zone", "city_weather", ("city_id", "obs_hour"), newest)
        self.set_aside = KeyedTable(warehouse, "processed_zone", "city_weather_set_aside", ("doc_id", "fetched_at"),
                                    newest)

    def load(self, docs: DataFrame) -> None:
        """Merge ``docs``: ``doc_id``, ``city_id``, ``fetched_at``, ``content``.

        The tables are the same however documents are split into loads, in any
        order, and loading a document again changes nothing.
        """
        decoded = dim_weather(docs, keep=("city_id", "doc_id", "fetched_at"))
        self.hours.merge(decoded.withColumn("obs_hour", hour_start("meteo_timestamp")))
        missing = dim_weather(docs, keep=("doc_id", "city_id", "fetched_at", "content")).where("meteo_timestamp is null")
        self.set_aside.merge(missing.select("doc_id", "city_id", "fetched_at", "content"))


def multi_city_weather_load(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Load the documents of many cities month by month, the last month twice; returns the hourly table."""
    weather = CityWeather(_wh(spark, warehouse, "city-weather"))
    month = None
    for month in by_landing_month(tables.city_weather_docs(spark, data_dir)):
        weather.load(month)
    if month is None:
        month = tables.city_weather_docs(spark, data_dir)
    weather.load(month)
    return weather.hours.read().select("city_id", "obs_hour", "doc_id", *WEATHER_COLUMNS)
