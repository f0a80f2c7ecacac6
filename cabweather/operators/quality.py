"""Data-quality audits of raw trip records.

The monthly files carry known defects: missing drop-off times, drop-offs
before pick-ups, records whose pick-up falls outside the month the file
covers, exact repeated records and refunds (a copy of a charge with the
amounts negated).  These operators count, split and pair such rows with
single aggregations; nothing is filtered silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.functions.trips import file_year_month, year_month


def outside_month(pickup: str = "tpep_pickup_datetime", source_file: str = "source_file") -> F.Column:
    """True when the pick-up's year and month differ from the file name's."""
    return year_month(pickup) != file_year_month(source_file)


# Defect name -> condition, in report order.
def defect_conditions() -> dict[str, F.Column]:
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return {
        "dropoff_null": drop.isNull(),
        "negative_duration": drop < pick,
        "zero_distance": F.col("trip_distance") == 0,
        "distance_null": F.col("trip_distance").isNull(),
        "fare_not_positive": F.col("fare_amount") <= 0,
        "outside_month": outside_month(),
        "no_meter_data": F.col("payment_type") == 0,
        "payment_null": F.col("payment_type").isNull(),
        "passenger_null": F.col("passenger_count").isNull(),
    }


def defect_counts(raw: DataFrame) -> DataFrame:
    """Rows with each defect per ``source_file``; every (file, defect) pair,
    0 included.  One aggregate counts all defects, then the columns are
    unpivoted into rows."""
    conds = defect_conditions()
    wide = raw.groupBy("source_file").agg(
        *[F.count_if(c).alias(name) for name, c in conds.items()])
    return wide.unpivot("source_file", list(conds), "defect", "n_rows")


# Reasons a row cannot be loaded, in the order they are checked.
QUARANTINE_REASONS = ("dropoff_null", "negative_duration", "outside_month")


def quarantine_reason(raw_cols=None) -> F.Column:
    """The first reason a raw row is unusable, or NULL for a usable row."""
    c = defect_conditions()
    e = None
    for r in QUARANTINE_REASONS:
        e = F.when(c[r], r) if e is None else e.when(c[r], r)
    return e


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per distinct record (NULL equal to NULL) with ``n_copies``.

    Few trips have copies, so counting before the shuffle would hold nearly every row of
    a split and save nothing.  Rows are dealt by a hash of the record first and counted
    once; a task holds the distinct records of its share.
    """
    record = F.xxhash64(*raw.columns)
    return (raw.repartition(record).groupBy(record.alias("_record"), *raw.columns)
            .agg(F.count(F.lit(1)).alias("n_copies")).drop("_record"))


REFUND_KEY = ("source_file", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
              "PULocationID", "DOLocationID")


def refund_pairs(raw: DataFrame) -> DataFrame:
    """Groups of charges and refunds sharing a trip key and absolute amount.

    Only groups with at least one refund; ``unmatched`` when refunds outnumber
    charges.  An aggregate, not a self-join, so a group of many copies never
    produces all pairs.
    """
    total = F.col("total_amount")
    g = (raw.groupBy(*REFUND_KEY, F.abs(total).alias("amount"))
         .agg(F.count_if(total > 0).alias("n_charges"), F.count_if(total < 0).alias("n_refunds")))
    return (g.where(F.col("n_refunds") > 0)
            .withColumn("unmatched", F.col("n_charges") < F.col("n_refunds")))
