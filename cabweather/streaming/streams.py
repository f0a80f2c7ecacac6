"""Structured Streaming loads and running aggregates.

Sources are folders where files land: Parquet batches of landed weather
documents (``doc_id``, ``file_name``, ``fetched_at``, ``content``), whole
JSON documents (one per file, read with ``wholetext``), or monthly trip
files.  Every query keeps its progress and state in a checkpoint folder, so
it can be stopped and restarted at any point; ``trigger(availableNow=True)``
processes what has landed and stops, which suits an hourly schedule.

Exactly-once results:

* Appends to the weather table go through ``foreachBatch`` into
  :class:`~cabweather.sources.weather_store.WeatherStore`, which skips
  documents already recorded as consumed, so a replayed micro-batch after a
  crash adds nothing.
* Running aggregates replace a table (complete mode) or are merged by key
  into one (update mode); replaying a batch
  writes the same values again, and nothing is deleted.
* The stream-static join writes to a file sink, whose commit log makes each
  micro-batch's output visible exactly once.

Event times are zoneless in the data.  Watermarks need an instant, so
``event_instant`` reads the wall-clock time as UTC; hourly windows on that
instant are exactly the wall-clock hours.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabweather.functions.trips import event_instant, hour_start, instant_to_ntz, ntz_literal
from cabweather.operators.facts import enriched_trip_columns, fact_taxi_trips
from cabweather.operators.joins import with_calendar_weather
from cabweather.operators.upsert import KeyedTable
from cabweather.operators.weather import dim_weather
from cabweather.plans.loads import load_documents
from cabweather.sources.catalog import CatalogTable
from cabweather.sources.documents import as_documents
from cabweather.sources.warehouse import Warehouse
from cabweather.sources.weather_store import WeatherStore

LANDED_DOC_SCHEMA = "doc_id bigint, file_name string, fetched_at timestamp_ntz, content string"
# Size of the files that one micro-batch reads.
BATCH_BYTES = 1 << 30


def landed_files(spark: SparkSession, schema: StructType | str, landing_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files in ``landing_dir``.

    A micro-batch takes ``BATCH_BYTES`` of them, so many small files need no more batches than a few large ones.
    ``files_per_batch`` limits it by their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def landed_docs(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed documents from Parquet batches in ``landing_dir``."""
    return landed_files(spark, LANDED_DOC_SCHEMA, landing_dir, files_per_batch)


def document_files(spark: SparkSession, json_dir: str, files_per_batch: int = 100,
                   clean_source: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Stream of whole JSON documents, one per file, as landed documents.

    A file that is written again is a new document.  ``clean_source`` (``delete`` or ``archive``) lets Spark
    remove or move files once their batch is committed.
    """
    r = (spark.readStream.format("text").option("wholetext", True)
         .option("maxFilesPerTrigger", files_per_batch))
    if clean_source:
        r = r.option("cleanSource", clean_source)
        if archive_dir:
            r = r.option("sourceArchiveDir", archive_dir)
    return as_documents(r.load(json_dir))


def ingest_weather(docs: DataFrame, store: WeatherStore, checkpoint: str) -> StreamingQuery:
    """Decode, check and append documents as they land (one availableNow run)."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        load_documents(store, df)
    return (docs.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def category_counts(docs: DataFrame, table: CatalogTable, checkpoint: str) -> StreamingQuery:
    """Running count of decoded documents per category (complete mode); each
    micro-batch replaces ``table`` by the current counts."""
    counts = (dim_weather(docs).groupBy("category_meteo")
              .agg(F.count(F.lit(1)).alias("nb_documents")))

    def batch(df: DataFrame, epoch_id: int) -> None:
        table.replace(df)
    return (counts.writeStream.outputMode("complete").foreachBatch(batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_per_observation_hour(docs: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Per observation hour, the most recently fetched document (ties to the
    greater ``doc_id``), upserted into ``table`` as it changes."""
    decoded = dim_weather(docs, keep=("doc_id", "fetched_at")).where(
        F.col("meteo_timestamp").isNotNull())
    best = (decoded.groupBy(hour_start("meteo_timestamp").alias("obs_hour"))
            .agg(F.max_by(F.struct("doc_id", "fetched_at", "meteo_timestamp",
                                   "category_meteo", "temperature"),
                          F.struct("fetched_at", "doc_id")).alias("_b"))
            .select("obs_hour", "_b.*"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        table.merge(df)
    return (best.writeStream.outputMode("update").foreachBatch(batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hourly_trip_counts(trips: DataFrame, table: KeyedTable, checkpoint: str,
                       start: datetime.datetime, end: datetime.datetime) -> StreamingQuery:
    """Tumbling one-hour pick-up counts over a trip stream.

    Every row in ``[start, end)`` counts, however late it arrives: there is no
    watermark, and the hours of the period bound the state.  ``table`` holds the
    running counts; :func:`publish_trip_counts` publishes the final ones.
    """
    lo, hi = ntz_literal(start), ntz_literal(end)
    t = F.col("tpep_pickup_datetime")
    ev = (trips.where((t >= lo) & (t < hi))
          .select(event_instant(t).alias("ev")))
    counts = (ev.groupBy(F.window("ev", "1 hour"))
              .agg(F.count(F.lit(1)).alias("nb_trips"))
              .select(instant_to_ntz(F.col("window.start")).alias("window_start"), "nb_trips"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        table.merge(df.withColumn("_batch", F.lit(epoch_id)))
    return (counts.writeStream.outputMode("update").foreachBatch(batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def publish_trip_counts(running: KeyedTable, warehouse: Warehouse) -> DataFrame:
    """Store the running counts of :func:`hourly_trip_counts` as the table
    ``trip_counts_hourly``, once the last file of the period is in: each window
    appears there once, with its final count."""
    return warehouse.publish(running.read().select("window_start", "nb_trips"),
                             "data_warehouse", "trip_counts_hourly")


def trips_with_calendar_weather(trips: DataFrame, weather: DataFrame, sink_dir: str,
                                checkpoint: str) -> StreamingQuery:
    """Attach the calendar-hour observation to trip records as they arrive.

    A stream-static left join: the static weather is reduced to one row per
    calendar hour and stored first.  The file sink commits each batch exactly
    once.
    """
    joined = with_calendar_weather(enriched_trip_columns(fact_taxi_trips(trips)), weather, extra=())
    return (joined.writeStream.format("parquet").option("path", sink_dir)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
