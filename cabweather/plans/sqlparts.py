"""Pieces of DuckDB SQL used to state what the jobs compute.

The statements built from these pieces read the input tables as views under
their own names (``yellow_trips``, ``weather_history``, ``weather_docs``,
``trip_files``) and follow the same exact-rounding rules as the Spark jobs:
two-decimal values become whole hundredths, and a ratio is rounded once,
half away from zero, with integer arithmetic (``//`` truncates toward zero).
"""

from __future__ import annotations


def hund(x: str) -> str:
    """A two-decimal value as whole hundredths."""
    return f"CAST(round(({x}) * 100) AS BIGINT)"


def rr(num: str, den: str) -> str:
    """``num / den`` rounded to a whole number, ties away from zero."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) END)")


def mean2(sum_h: str, cnt: str) -> str:
    """Mean to two decimals from an exact sum of hundredths and a count."""
    return f"CAST({rr(sum_h, cnt)} AS DOUBLE) / 100.0"


def avg2(x: str) -> str:
    """Aggregate: mean of the non-NULL two-decimal values of ``x``, two decimals."""
    return mean2(f"SUM({hund(x)})", f"COUNT({x})")


def pct2(part: str, whole: str) -> str:
    """``100 * part / whole`` to two decimals."""
    return f"CAST({rr(f'CAST(({part}) AS HUGEINT) * 10000', whole)} AS DOUBLE) / 100.0"


def sum2(x: str) -> str:
    """Aggregate: exact sum of two-decimal values, as DOUBLE."""
    return f"CAST(SUM({hund(x)}) AS DOUBLE) / 100.0"


def median2(x: str) -> str:
    """Aggregate: exact median of two-decimal values, two decimals."""
    return f"round(percentile_cont(0.5) WITHIN GROUP (ORDER BY {hund(x)})) / 100.0"


def hour_start(ts: str) -> str:
    return f"date_trunc('hour', {ts})"


# The 26-column fact table over the raw trips, plus source_file.
FACTS = f"""(SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    CASE WHEN trip_distance <= 2 THEN '0-2 km' WHEN trip_distance <= 5 THEN '2-5 km'
         ELSE '>5 km' END AS Categorie_distance,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
    PULocationID AS pickup_zone_id, payment_type,
    CASE payment_type WHEN 1 THEN 'Carte de crédit' WHEN 2 THEN 'Cash'
         WHEN 3 THEN 'Gratuit' WHEN 4 THEN 'Litige' WHEN 6 THEN 'Trip annulé'
         ELSE 'Inconnu' END AS Type_paiement_desc,
    fare_amount, extra, mta_tax, tip_amount,
    CASE WHEN fare_amount IS NULL OR {hund('fare_amount')} <= 0 THEN 0.0
         ELSE CAST({rr(f"CAST({hund('tip_amount')} AS HUGEINT) * 10000", hund('fare_amount'))}
                   AS DOUBLE) / 100.0 END AS Pourcentage_pourboire,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
    CAST({rr("(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) * 100", "60")}
         AS DOUBLE) / 100.0 AS Duration_minutes,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
    source_file
  FROM yellow_trips)"""

# The enriched trip rows: every fact row with every observation of the same
# hour of day, unmatched rows once with a NULL category.
ENRICHED = f"""(SELECT f.VendorID, f.tpep_pickup_datetime, f.tpep_dropoff_datetime,
    f.passenger_count, f.trip_distance, f.Categorie_distance, f.Type_paiement_desc,
    f.Pourcentage_pourboire, f.total_amount, f.Duration_minutes, f.pickup_hour,
    f.pickup_day_of_week, w.category_meteo
  FROM {FACTS} f LEFT JOIN weather_history w ON f.pickup_hour = w.heure)"""

# The latest observation of each calendar hour.
CALENDAR_WEATHER = f"""(SELECT obs_hour, category_meteo, temperature FROM (
    SELECT {hour_start('meteo_timestamp')} AS obs_hour, category_meteo, temperature,
           row_number() OVER (PARTITION BY {hour_start('meteo_timestamp')}
               ORDER BY meteo_timestamp DESC, category_meteo DESC,
                        temperature DESC NULLS LAST) AS rn
    FROM weather_history WHERE meteo_timestamp IS NOT NULL) WHERE rn = 1)"""

# Fact rows with the calendar-hour observation (left join).
CALENDAR_FACTS = f"""(SELECT f.*, c.category_meteo, c.temperature
  FROM {FACTS} f LEFT JOIN {CALENDAR_WEATHER} c
    ON {hour_start('f.tpep_pickup_datetime')} = c.obs_hour)"""
