"""The trip fact table.

``fact_taxi_trips`` is one projection over the raw records: no row is
filtered, so it keeps the row count, needs no shuffle and fuses with the
Parquet scan.  Callers that need only a few fact columns select them and
Catalyst prunes both the derived expressions and the scanned columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.functions import trips as T

# The 19 trip columns copied from the raw records.
RAW_TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
)

# Raw monthly record columns, as landed (the 19 above plus two).
RAW_RECORD_COLUMNS = RAW_TRIP_COLUMNS + ("cbd_congestion_fee", "source_file")

# The 26 fact columns, in table order.
FACT_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "Categorie_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "pickup_zone_id", "payment_type",
    "Type_paiement_desc", "fare_amount", "extra", "mta_tax", "tip_amount",
    "Pourcentage_pourboire", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee", "Duration_minutes", "pickup_hour",
    "pickup_day_of_week",
)

# The 12 trip columns carried into the enriched trip model.
ENRICHED_TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "Categorie_distance", "Type_paiement_desc", "Pourcentage_pourboire",
    "total_amount", "Duration_minutes", "pickup_hour", "pickup_day_of_week",
)


def derived_columns() -> dict:
    """The seven derived fact columns as expressions over raw columns."""
    return {
        "Duration_minutes": T.trip_duration("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        "Categorie_distance": T.distance_band("trip_distance"),
        "Type_paiement_desc": T.payment_label("payment_type"),
        "Pourcentage_pourboire": T.tip_percent("tip_amount", "fare_amount"),
        "pickup_hour": T.pickup_hour("tpep_pickup_datetime"),
        "pickup_day_of_week": T.pickup_day_of_week("tpep_pickup_datetime"),
        "pickup_zone_id": T.pickup_zone_id("PULocationID"),
    }


def fact_taxi_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 26-column fact table from raw trip records, one row per record.

    ``keep`` names extra raw columns (such as ``source_file``) to carry after
    the fact columns.
    """
    derived = derived_columns()
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS]
    return raw.select(*cols, *[F.col(k) for k in keep])


def enriched_trip_columns(facts: DataFrame) -> DataFrame:
    """The 12 fact columns used by the enriched trip model."""
    return facts.select(*ENRICHED_TRIP_COLUMNS)
