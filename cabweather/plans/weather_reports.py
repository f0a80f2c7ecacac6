"""Jobs over landed weather documents and the stored weather table.

Weather grows with time (about one document an hour), not with trips, so
these jobs are small; they still run as ordinary aggregations and windows
over partitioned data.  Windows without a partition key appear only where
the rows are bounded by a parameter (the hours of the studied period) or
already reduced to one row per episode boundary.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions import weather as W
from cabweather.functions.numeric import mean_2dp_agg, pct_2dp
from cabweather.functions.trips import hour_start, ntz_literal
from cabweather.operators import checks as C
from cabweather.operators.weather import (
    WEATHER_COLUMNS, dim_weather, document_status, latest_per_hour,
)
from cabweather.sources import tables

# The studied period: January to March 2026, [start, end).
PERIOD_START = datetime.datetime(2026, 1, 1)
PERIOD_END = datetime.datetime(2026, 4, 1)
# A document fetched later than this after its observation is late.
LATE_LAG = datetime.timedelta(hours=1)


def decode_weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation rows of every landed document, with ``doc_id``."""
    return dim_weather(tables.weather_docs(spark, data_dir), keep=("doc_id",))


def latest_weather_doc_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last document fetched in each clock hour, unchanged."""
    docs = tables.weather_docs(spark, data_dir).select("doc_id", "file_name", "fetched_at", "content")
    return latest_per_hour(docs).select("fetch_hour", "doc_id", "file_name", "fetched_at", "content")


def weather_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather rows breaking the category or hour check."""
    return C.violations(tables.weather_history(spark, data_dir))


def weather_doc_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with no usable observation and the kind of failure."""
    s = document_status(tables.weather_docs(spark, data_dir).select("doc_id", "file_name", "content"))
    return s.where(F.col("status").isNotNull()).select("doc_id", "file_name", "status", "cod")


def _observed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = tables.weather_docs(spark, data_dir)
    doc = W.parse_document("content")
    ts = W.observation_time(W.to_epoch_seconds(doc["dt"]))
    return docs.select("doc_id", "fetched_at", "content", ts.alias("meteo_timestamp"))


def weather_doc_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation times delivered by two or more documents.

    ``same_content`` compares the least and greatest text, which avoids
    collecting the distinct texts of a group.
    """
    obs = _observed_docs(spark, data_dir).where(F.col("meteo_timestamp").isNotNull())
    g = obs.groupBy("meteo_timestamp").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"),
        (F.min("content") == F.max("content")).alias("same_content"))
    return g.where(F.col("n_docs") >= 2)


def late_weather_docs(spark: SparkSession, data_dir: str,
                      lag: datetime.timedelta = LATE_LAG) -> DataFrame:
    """Documents fetched more than ``lag`` after their observation time."""
    obs = _observed_docs(spark, data_dir).where(F.col("meteo_timestamp").isNotNull())
    lag_s = int(lag.total_seconds())
    late = obs.where(F.col("fetched_at") > F.timestamp_add("SECOND", F.lit(lag_s), "meteo_timestamp"))
    delay = F.timestamp_diff("MICROSECOND", "meteo_timestamp", "fetched_at") / 60_000_000.0
    return late.select("doc_id", "meteo_timestamp", "fetched_at", delay.alias("delay_minutes"))


def weather_history_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct stored weather row with its number of copies."""
    wh = tables.weather_history(spark, data_dir).select(*WEATHER_COLUMNS)
    return wh.groupBy(*WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def _period_hours(spark: SparkSession, start: datetime.datetime, end: datetime.datetime) -> DataFrame:
    n = int((end - start).total_seconds() // 3600)
    base = ntz_literal(start)
    return spark.range(n).select(F.col("id").alias("i"),
                                 F.timestamp_add("HOUR", F.col("id"), base).alias("hour_start"))


def weather_coverage_gaps(spark: SparkSession, data_dir: str,
                          start: datetime.datetime = PERIOD_START,
                          end: datetime.datetime = PERIOD_END) -> DataFrame:
    """Hours of the period without any stored observation, with the length of
    the run of consecutive empty hours each belongs to."""
    hours = _period_hours(spark, start, end)
    seen = (tables.weather_history(spark, data_dir)
            .where(F.col("meteo_timestamp").isNotNull())
            .select(hour_start("meteo_timestamp").alias("hour_start")).distinct())
    empty = hours.join(seen, "hour_start", "left_anti").withColumn("_day", F.to_date("hour_start"))
    # Consecutive empty hours share i - rank, where rank counts empty hours
    # up to i.  The rank is the empty hours of earlier days (a running sum
    # over one row per day) plus the position within the day (a window per
    # day), so no window orders all hours in one task.
    in_day = F.row_number().over(Window.partitionBy("_day").orderBy("i"))
    per_day = (empty.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    runs = (empty.join(per_day.select("_day", "_before"), "_day")
            .withColumn("_run", F.col("i") - F.col("_before") - in_day))
    return runs.select("hour_start", F.count(F.lit(1)).over(Window.partitionBy("_run"))
                       .cast("int").alias("run_hours"))


def weather_category_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive observations with the same category.

    Rows are the distinct stored rows with a time, ordered by time then
    category.  An episode starts where the category differs from the
    previous row's; a running count of starts numbers the episodes.

    The series is split by day so that windows run per day in parallel.
    Two small per-day tables carry what crosses midnight: the last category
    of the previous day (whether a day's first row starts an episode) and the
    number of episodes started before each day (to number them globally).
    Only those per-day tables, one row per day, are ordered as a whole.
    """
    rows = (tables.weather_history(spark, data_dir).select(*WEATHER_COLUMNS)
            .where(F.col("meteo_timestamp").isNotNull()).distinct()
            .withColumn("_day", F.to_date("meteo_timestamp")))
    # Distinct rows ordered by all their columns: a total order, so the two
    # window passes below see tied rows in the same order.
    order_cols = ["meteo_timestamp", "category_meteo"] + [
        c for c in WEATHER_COLUMNS if c not in ("meteo_timestamp", "category_meteo")]
    in_day = Window.partitionBy("_day").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    rows = rows.withColumn("_pos", F.row_number().over(in_day)).withColumn(
        "_prev", F.lag("category_meteo").over(in_day))
    day_order = Window.orderBy("_day")
    days = (rows.groupBy("_day")
            .agg(F.max_by("category_meteo", F.struct(*order_cols)).alias("_last"))
            .select("_day", F.lag("_last").over(day_order).alias("_prev_day_last"),
                    F.lag("_day").over(day_order).isNotNull().alias("_has_prev_day")))
    first_in_day = F.col("_pos") == 1
    prev = F.when(first_in_day, F.col("_prev_day_last")).otherwise(F.col("_prev"))
    has_prev = ~first_in_day | F.col("_has_prev_day")
    same = has_prev & prev.eqNullSafe(F.col("category_meteo"))
    starts = (rows.join(days, "_day")
              .withColumn("_start", F.when(same, 0).otherwise(1)))
    per_day = (starts.groupBy("_day").agg(F.sum("_start").alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   day_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    numbered = (starts.join(per_day.select("_day", "_before"), "_day")
                .withColumn("_episode", F.col("_before") + F.sum("_start").over(
                    in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("_episode").agg(
        F.first("category_meteo").alias("category_meteo"),
        F.min("meteo_timestamp").alias("start_ts"), F.max("meteo_timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("n_observations"))
        .drop("_episode"))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, temperature range, mean and dominant category per date."""
    wh = tables.weather_history(spark, data_dir).where(F.col("meteo_timestamp").isNotNull())
    d = F.to_date("meteo_timestamp").alias("obs_date")
    stats = wh.groupBy(d).agg(
        F.count(F.lit(1)).alias("nb_observations"),
        F.min("temperature").alias("temp_min"), F.max("temperature").alias("temp_max"),
        mean_2dp_agg("temperature").alias("temp_moyenne"))
    per_cat = wh.groupBy(d, "category_meteo").agg(F.count(F.lit(1)).alias("n"))
    dominant = per_cat.groupBy("obs_date").agg(
        F.min_by("category_meteo", F.struct(-F.col("n"), F.col("category_meteo")))
        .alias("categorie_dominante"))
    return stats.join(dominant, "obs_date").select(
        "obs_date", "nb_observations", "temp_min", "temp_max", "temp_moyenne",
        "categorie_dominante")


def category_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and share per (hour of day, category)."""
    wh = tables.weather_history(spark, data_dir).where(F.col("heure").isNotNull())
    g = wh.groupBy("heure", "category_meteo").agg(F.count(F.lit(1)).alias("nb_observations"))
    hour_total = F.sum("nb_observations").over(Window.partitionBy("heure"))
    return g.select("heure", "category_meteo", "nb_observations",
                    pct_2dp(F.col("nb_observations"), hour_total).alias("share_pct"))


def demand_temperature_correlation(spark: SparkSession, data_dir: str,
                                   start: datetime.datetime = PERIOD_START,
                                   end: datetime.datetime = PERIOD_END) -> DataFrame:
    """Pearson correlation of hourly trip counts and hourly mean temperature.

    Hours of the period with a temperature are used; an hour without trips
    counts 0 trips.  Both sides are reduced to one row per hour first.
    """
    lo, hi = ntz_literal(start), ntz_literal(end)
    t = F.col("tpep_pickup_datetime")
    trips = (tables.trips(spark, data_dir).where((t >= lo) & (t < hi))
             .groupBy(hour_start(t).alias("h")).agg(F.count(F.lit(1)).alias("x")))
    m = F.col("meteo_timestamp")
    temps = (tables.weather_history(spark, data_dir).where((m >= lo) & (m < hi))
             .groupBy(hour_start(m).alias("h")).agg(F.avg("temperature").alias("y"))
             .where(F.col("y").isNotNull()))
    j = temps.join(trips, "h", "left").select(F.coalesce("x", F.lit(0)).cast("double").alias("x"), "y")
    return j.agg(F.count(F.lit(1)).alias("n_hours"), F.corr("x", "y").alias("correlation"))
