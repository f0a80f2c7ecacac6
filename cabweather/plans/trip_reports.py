"""Reports and data-quality audits over the trip records.

All are single aggregations over one scan of the trips.  Spark aggregates
each task's rows before the shuffle, so a very busy key (the airport pick-up
zone, a group of identical repeated records) costs one partial row per task
rather than a hot reducer.  Where a report needs a second step (a share of a
total, a top-k, a peak), that step runs on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions.numeric import (
    cents_to_2dp, exact_sum, half_hundredths_to_2dp, hundredths, mean_2dp, mean_2dp_agg,
    pct_2dp, ratio_2dp,
)
from cabweather.functions.trips import file_year_month, year_month
from cabweather.operators import quality as Q
from cabweather.operators.facts import RAW_RECORD_COLUMNS, fact_taxi_trips
from cabweather.sources import tables

TOP_PAIRS = 20


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_taxi_trips(tables.trips(spark, data_dir), keep=("source_file", "cbd_congestion_fee"))


def _revenue(col: str = "total_amount") -> F.Column:
    return cents_to_2dp(exact_sum(hundredths(col)))


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration per day of week (Sunday = 1) and pick-up hour."""
    return (_facts(spark, data_dir).groupBy("pickup_day_of_week", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("nb_trips"),
                 mean_2dp_agg("Duration_minutes").alias("duree_moyenne")))


def trips_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue (refunds negative) and mean tip per pick-up zone."""
    return (_facts(spark, data_dir).groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("nb_trips"), _revenue().alias("revenue"),
                 mean_2dp_agg("Pourcentage_pourboire").alias("pourboire_moyen")))


def top_zone_pairs(spark: SparkSession, data_dir: str, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` most frequent (pick-up, drop-off) zone pairs, ranked.

    Ties go to the smaller pick-up zone, then the smaller drop-off zone.
    ``orderBy().limit()`` runs as a per-task top-k merged once.
    """
    pairs = (tables.trips(spark, data_dir).groupBy("PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("nb_trips")))
    order = [F.desc("nb_trips"), F.asc("PULocationID"), F.asc("DOLocationID")]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rang"),
                      "PULocationID", "DOLocationID", "nb_trips")


def tipping_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean tip and share of tipped trips per payment label."""
    tip = F.col("Pourcentage_pourboire")
    return (_facts(spark, data_dir).groupBy("Type_paiement_desc")
            .agg(F.count(F.lit(1)).alias("nb_trips"),
                 mean_2dp_agg("Pourcentage_pourboire").alias("pourboire_moyen"),
                 pct_2dp(F.count_if(tip > 0), F.count(tip)).alias("taux_avec_pourboire")))


def tip_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean and median tip percentage per distance band.

    Trips are first counted per band and tip value.
    """
    values = (_facts(spark, data_dir)
              .groupBy("Categorie_distance", hundredths("Pourcentage_pourboire").alias("tip_h"))
              .agg(F.count(F.lit(1)).alias("n")))
    known = F.when(F.col("tip_h").isNotNull(), F.col("n"))
    return (values.groupBy("Categorie_distance")
            .agg(F.sum("n").alias("nb_trips"),
                 mean_2dp(exact_sum(F.col("tip_h") * F.col("n")), exact_sum(known)).alias("pourboire_moyen"),
                 half_hundredths_to_2dp(F.percentile("tip_h", 0.5, F.col("n"))).alias("pourboire_median")))


def fare_stats_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare, mean distance and fare per mile per rate code."""
    both = (F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull()
            & (F.col("trip_distance") > 0))
    fare_s = exact_sum(F.when(both, hundredths("fare_amount")))
    dist_s = exact_sum(F.when(both, hundredths("trip_distance")))
    return (tables.trips(spark, data_dir).groupBy("RatecodeID")
            .agg(F.count(F.lit(1)).alias("nb_trips"),
                 mean_2dp_agg("fare_amount").alias("fare_moyen"),
                 mean_2dp_agg("trip_distance").alias("distance_moyenne"),
                 ratio_2dp(fare_s, dist_s).alias("fare_par_mile")))


def daily_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers, revenue and refunds per pick-up date."""
    return (tables.trips(spark, data_dir)
            .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("nb_trips"),
                 F.sum("passenger_count").alias("passagers"),
                 _revenue().alias("revenue"),
                 F.count_if(F.col("total_amount") < 0).alias("refunds")))


def tip_bucket(tip: F.Column) -> F.Column:
    """Bucket label of a tip percentage: negative, zero, then ranges whose
    lower bound is included and upper bound excluded, and 30 or more."""
    return (F.when(tip < 0, "negative").when(tip == 0, "zero")
            .when(tip < 10, "0-10").when(tip < 15, "10-15").when(tip < 20, "15-20")
            .when(tip < 25, "20-25").when(tip < 30, "25-30").otherwise("30+"))


def tip_percent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per tip-percentage bucket and their share of all counted trips."""
    tip = F.col("Pourcentage_pourboire")
    g = (_facts(spark, data_dir).where(tip.isNotNull())
         .groupBy(tip_bucket(tip).alias("bucket")).agg(F.count(F.lit(1)).alias("nb_trips")))
    # At most eight rows reach this window.
    total = F.sum("nb_trips").over(Window.partitionBy(F.lit(1)))
    return g.select("bucket", "nb_trips", pct_2dp(F.col("nb_trips"), total).alias("pct"))


def passenger_group_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, spend and mean tip per passenger count, each trip once."""
    return (_facts(spark, data_dir).groupBy("passenger_count")
            .agg(F.count(F.lit(1)).alias("nombre_trajet"), _revenue().alias("total_depense"),
                 mean_2dp_agg("Pourcentage_pourboire").alias("moyenne_pourcentage_pourboire")))


def vendor_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean distance and store-and-forward share per vendor and file."""
    flag = F.col("store_and_fwd_flag")
    return (tables.trips(spark, data_dir).groupBy("VendorID", "source_file")
            .agg(F.count(F.lit(1)).alias("nb_trips"), _revenue().alias("revenue"),
                 mean_2dp_agg("trip_distance").alias("distance_moyenne"),
                 pct_2dp(F.count_if(flag == "Y"), F.count(flag)).alias("pct_store_fwd")))


def surcharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion, airport and central-zone surcharge totals per monthly file."""
    return (tables.trips(spark, data_dir).groupBy("source_file")
            .agg(_revenue("congestion_surcharge").alias("congestion"),
                 _revenue("Airport_fee").alias("airport"),
                 _revenue("cbd_congestion_fee").alias("cbd"),
                 F.count_if(F.col("cbd_congestion_fee") > 0).alias("trips_cbd")))


def zone_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up zone, the hour of day with most pick-ups (ties to the earlier)."""
    per_hour = (_facts(spark, data_dir).groupBy("PULocationID", "pickup_hour")
                .agg(F.count(F.lit(1)).alias("n")))
    best = F.min_by(F.struct("pickup_hour", "n"), F.struct(-F.col("n"), F.col("pickup_hour")))
    return (per_hour.groupBy("PULocationID")
            .agg(best.alias("_p"), F.sum("n").alias("nb_trips"))
            .select("PULocationID", F.col("_p.pickup_hour").alias("peak_hour"),
                    F.col("_p.n").alias("nb_trips_peak"), "nb_trips"))


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per monthly file and the month their pick-up really falls in."""
    pm = year_month("tpep_pickup_datetime")
    return (tables.trips(spark, data_dir).groupBy("source_file", pm.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("nb_trips"))
            .withColumn("outside_month",
                        F.col("pickup_month") != file_year_month("source_file")))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with each known defect per monthly file, zeros included."""
    return Q.defect_counts(tables.trips(spark, data_dir))


def dedupe_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip record with its number of copies."""
    return Q.dedupe(tables.trips(spark, data_dir).select(*RAW_RECORD_COLUMNS))


def refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund records grouped with the charges they reverse."""
    return Q.refund_pairs(tables.trips(spark, data_dir))
