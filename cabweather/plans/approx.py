"""Approximate statistics for very large inputs.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``): each
task builds a fixed-size sketch per group and only sketches are shuffled,
so memory does not grow with the rows of a group.

The median over the hour-of-day fan-out is computed without the fan-out:
trips are reduced to counts per (pick-up hour, tip value), weighted by the
observations of each (hour, category), and the median is read off the
cumulative weights of the distinct tip values.  Its result is a value of
the group (the lower weighted median), well inside the 1% rank tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions.numeric import EXACT
from cabweather.operators.aggregates import _weighted, tip_value_sums
from cabweather.operators.facts import fact_taxi_trips
from cabweather.operators.joins import hour_category_weights
from cabweather.plans.models import facts_and_weather
from cabweather.sources import tables

# Sketch accuracy: percentile_approx's relative rank error is 1/ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """50th, 90th and 99th percentiles of trip duration per pick-up hour."""
    facts = fact_taxi_trips(tables.trips(spark, data_dir)).where(
        F.col("Duration_minutes").isNotNull())
    q = F.percentile_approx("Duration_minutes", [0.5, 0.9, 0.99], ACCURACY)
    return (facts.groupBy("pickup_hour")
            .agg(F.count(F.lit(1)).alias("nb_trips"), q.alias("_q"))
            .select("pickup_hour", "nb_trips", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drop-off zones reached from each pick-up zone."""
    return (tables.trips(spark, data_dir).groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("nb_trips"),
                 F.approx_count_distinct("DOLocationID", DISTINCT_RSD).alias("n_dropoff_zones_approx")))


def approx_tip_median_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median tip percentage per weather category over the enriched rows."""
    facts, weather = facts_and_weather(spark, data_dir)
    j = _weighted(tip_value_sums(facts, "pickup_hour"), hour_category_weights(weather), "left")
    per_value = (j.groupBy("category_meteo", "tip_h")
                 .agg(F.sum(F.col("n").cast(EXACT) * F.col("w")).alias("cnt")))
    w = Window.partitionBy("category_meteo")
    cum = F.sum("cnt").over(w.orderBy("tip_h").rowsBetween(Window.unboundedPreceding, 0))
    ranked = per_value.select("category_meteo", "tip_h", cum.alias("cum"),
                              F.sum("cnt").over(w).alias("total"))
    return (ranked.where(F.col("cum") * 2 >= F.col("total"))
            .groupBy("category_meteo")
            .agg(F.first("total").cast("long").alias("nb_trajets"),
                 (F.min("tip_h") / 100.0).alias("pourboire_median_approx")))
