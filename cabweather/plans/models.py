"""Jobs over the trip facts and the stored weather table.

Each job takes the session and the folder holding the input tables and
returns its result as a DataFrame.  Facts are derived on the fly from the
raw trip records (a projection that Catalyst prunes to the columns each job
needs); nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.numeric import EXACT, hundredths
from cabweather.operators import aggregates as A
from cabweather.operators import joins as J
from cabweather.functions.trips import file_year_month
from cabweather.operators.facts import FACT_COLUMNS, fact_taxi_trips
from cabweather.operators.weather import WEATHER_COLUMNS
from cabweather.plans.loads import FACT_TABLE, RAW_TABLE, land, rebuild_facts, write_facts
from cabweather.session import run_dir, work_dir
from cabweather.sources import tables
from cabweather.sources.warehouse import LAYERS, Warehouse, stored
from cabweather.sources.weather_store import WEATHER_TABLE, WeatherStore


def facts_and_weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The trip facts (derived from the raw trips) and the stored weather."""
    return fact_taxi_trips(tables.trips(spark, data_dir)), tables.weather_history(spark, data_dir)


def _build_facts(spark: SparkSession, data_dir: str, wh: Warehouse) -> list[tuple[str, int, int]]:
    raw = tables.trips(spark, data_dir)
    # One name per monthly file reaches the driver.
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    return write_facts(wh, raw, files)


def build_fact_taxi_trips(spark: SparkSession, data_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Derive the 26-column fact table from the raw trips and overwrite it.

    Logs rows read and written per monthly file; returns the stored table.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "facts"))
    _build_facts(spark, data_dir, wh)
    return wh.read(*FACT_TABLE)


def trip_row_counts(spark: SparkSession, data_dir: str,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Rows read per monthly file and rows written to the fact table, both
    counted while the table is built."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "row-counts"))
    return spark.createDataFrame(_build_facts(spark, data_dir, wh),
                                 "source_file string, rows_read bigint, rows_written bigint")


def trip_enriched(spark: SparkSession, data_dir: str,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Each trip paired with every stored observation of its hour of day;
    stored as a warehouse table."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "enriched"))
    return wh.publish(J.trip_enriched(*facts_and_weather(spark, data_dir)),
                      "data_warehouse", "trip_enriched")


def trip_summary_per_hour(spark: SparkSession, data_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Enriched rows, mean duration and mean tip per hour and weather
    category; stored as a warehouse table."""
    facts, weather = facts_and_weather(spark, data_dir)
    wh = warehouse or Warehouse(spark, run_dir(spark, "summary"))
    return wh.publish(A.trip_summary_per_hour(facts, weather),
                      "data_warehouse", "trip_summary_per_hour")


def high_value_customers(spark: SparkSession, data_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """High-value passenger-count groups of the enriched trips; stored."""
    facts, weather = facts_and_weather(spark, data_dir)
    wh = warehouse or Warehouse(spark, run_dir(spark, "high-value"))
    return wh.publish(A.high_value_customers(facts, weather),
                      "data_warehouse", "high_value_customers")


def high_value_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows of the high-value passenger groups."""
    facts, weather = facts_and_weather(spark, data_dir)
    hv = stored(A.high_value_customers(facts, weather), "high-value-groups")
    return J.high_value_trips(J.trip_enriched(facts, weather), hv)


def high_value_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value enriched rows per pick-up hour, most first."""
    work_dir(spark)
    return A.high_value_by_hour(*facts_and_weather(spark, data_dir))


def trips_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-observation pairs per weather category (hour-of-day match)."""
    return A.trips_by_weather(*facts_and_weather(spark, data_dir))


def tipping_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip statistics per weather category over enriched rows with a known tip."""
    return A.tipping_by_weather(*facts_and_weather(spark, data_dir))


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with every observation of its hour of day, unmatched dropped."""
    return J.trips_with_weather(*facts_and_weather(spark, data_dir))


def high_value_customers_no_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value passenger-count groups judged on trips counted once."""
    return A.high_value_customers_once(fact_taxi_trips(tables.trips(spark, data_dir)))


def build_models(wh: Warehouse) -> None:
    """Build the warehouse layer from the stored facts and weather.

    Two staging views pass on the stored tables; trip_enriched,
    trip_summary_per_hour and high_value_customers are tables.  The two
    aggregates are computed from facts and weather with eager aggregation
    rather than by re-reading the (much larger) enriched table.
    """
    trips = wh.publish_view("data_warehouse", "source_fact_taxi_trips", FACT_TABLE, FACT_COLUMNS)
    weather = wh.publish_view("data_warehouse", "source_dim_weather", WEATHER_TABLE, WEATHER_COLUMNS)
    wh.write(J.trip_enriched(trips, weather), "data_warehouse", "trip_enriched")
    # One small pre-aggregate (24 rows per passenger count) feeds both
    # aggregate models, so the trips are scanned once more, not twice.
    work_dir(wh.spark)
    sums = A.hour_passenger_sums(trips).checkpoint()
    wh.write(A.trip_summary_from_sums(sums, weather), "data_warehouse", "trip_summary_per_hour")
    wh.write(A.high_value_from_passenger_hours(sums, weather), "data_warehouse", "high_value_customers")


def build_warehouse_models(spark: SparkSession, data_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Store facts and weather, build the warehouse layer from them and return the hourly summary."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "models"))
    _build_facts(spark, data_dir, wh)
    WeatherStore(wh).create_from(tables.weather_history(spark, data_dir))
    build_models(wh)
    return wh.read("data_warehouse", "trip_summary_per_hour")


def publish_warehouse(spark: SparkSession, data_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the three layers and list their eight objects with their rows.

    Raw trips and facts are replaced, the weather table is created from the
    stored observations if it is absent, and the models are built from both.
    The list is read in a new session, by the names that later sessions use.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "published"))
    raw = tables.trips(spark, data_dir).withColumn("year_month", file_year_month("source_file"))
    months = {r.year_month for r in raw.select("year_month").distinct().collect()}
    if wh.exists(*RAW_TABLE):
        months |= set(wh.table(*RAW_TABLE).parts())
    land(wh, raw, sorted(months))
    rebuild_facts(wh, sorted(months))
    WeatherStore(wh).create_from(tables.weather_history(spark, data_dir))
    build_models(wh)
    return spark.createDataFrame(list(published(wh)), "layer string, object string, kind string, n_rows bigint")


def published(wh: Warehouse):
    """Layer, name, kind and rows of every table and view of the warehouse, as a new session sees them."""
    session = wh.spark.newSession()
    for layer in LAYERS:
        views = {r.viewName for r in session.sql(f"SHOW VIEWS IN {wh.prefix}{layer}").collect() if not r.isTemporary}
        names = {r.tableName for r in session.sql(f"SHOW TABLES IN {wh.prefix}{layer}").collect() if not r.isTemporary}
        for name in sorted(names):
            yield layer, name, "view" if name in views else "table", session.table(wh.name(layer, name)).count()


def weather_mobility_questions(spark: SparkSession, data_dir: str,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """The three analysis questions in one job, each answer stored as a table.

    The trips are read once: they are reduced to one small
    pre-aggregate per (pick-up hour, passenger count, tip value), which is
    checkpointed; all three answers derive from it and the weather weights.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "questions"))
    work_dir(spark)
    facts, weather = facts_and_weather(spark, data_dir)
    tip_h = hundredths("Pourcentage_pourboire")
    amt_h = hundredths("total_amount")
    pre = (facts.groupBy("pickup_hour", "passenger_count", tip_h.alias("tip_h"),
                         F.col("Pourcentage_pourboire").isNotNull().alias("has_tip"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(amt_h).alias("amt_s"),
                F.count(amt_h).alias("amt_n"))
           .checkpoint())
    # high-value groups: per (passenger count, hour)
    pc_hour = (pre.groupBy("passenger_count", "pickup_hour")
               .agg(F.sum("n").alias("n"), F.sum("amt_s").alias("amt_s"),
                    F.sum(F.col("tip_h").cast(EXACT) * F.col("n")).alias("tip_s"),
                    F.sum(F.when(F.col("has_tip"), F.col("n"))).alias("tip_n")))
    hv = A.high_value_from_passenger_hours(pc_hour, weather)
    q1 = A.high_value_by_hour_from_passenger_hours(pc_hour, hv, weather)
    hour_n = pre.groupBy("pickup_hour").agg(F.sum("n").alias("n"))
    q2 = A.trips_by_weather_from_hours(hour_n, weather)
    tip_hours = (pre.where("has_tip").groupBy("pickup_hour", "tip_h")
                 .agg(F.sum("n").alias("n"), F.sum("amt_s").alias("amt_s"),
                      F.sum("amt_n").alias("amt_n")))
    q3 = A.tipping_from_tip_hours(tip_hours, weather)
    a1 = wh.publish(q1, "data_warehouse", "high_value_by_hour")
    a2 = wh.publish(q2, "data_warehouse", "trips_by_weather")
    a3 = wh.publish(q3, "data_warehouse", "tipping_by_weather")
    return (a1.select(F.lit("high_value_by_hour").alias("question"),
                      F.col("heure").cast("string").alias("label"),
                      F.col("nombre_clients_haute_valeur").alias("n"))
            .unionByName(a2.select(F.lit("trips_by_weather").alias("question"),
                                   F.col("category_meteo").alias("label"),
                                   F.col("nb_trips").alias("n")))
            .unionByName(a3.select(F.lit("tipping_by_weather").alias("question"),
                                   F.col("category_meteo").alias("label"),
                                   F.col("nb_trajets").alias("n"))))
