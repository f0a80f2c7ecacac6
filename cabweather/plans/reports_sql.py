"""DuckDB statements of what the calendar-hour, trip-report, weather-report
and load jobs return (see :mod:`cabweather.plans.sqlparts`)."""

from cabweather.plans.sqlparts import (
    CALENDAR_FACTS, CALENDAR_WEATHER, FACTS, avg2, hour_start, hund, median2, pct2, rr, sum2,
)
from cabweather.plans.models_sql import tipping_sql
from cabweather.plans.weather_sql import DECODED_COLUMNS

RAW_COLUMNS = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file"""

ENRICHED_COLUMNS = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, Categorie_distance, Type_paiement_desc, Pourcentage_pourboire, total_amount,
    Duration_minutes, pickup_hour, pickup_day_of_week"""

# --- calendar-hour matching -------------------------------------------------

TRIP_WEATHER_CALENDAR_HOUR_SQL = f"""SELECT {ENRICHED_COLUMNS}, category_meteo, temperature
FROM {CALENDAR_FACTS}"""


def _share(cond: str) -> str:
    return pct2(f"COUNT(*) FILTER (WHERE {cond})", "COUNT(*)")


TRIP_BEHAVIOUR_BY_WEATHER_SQL = f"""SELECT category_meteo, COUNT(*) AS nb_trajets,
    {avg2('Duration_minutes')} AS duree_moyenne, {avg2('trip_distance')} AS distance_moyenne,
    {_share("Categorie_distance = '0-2 km'")} AS pct_0_2,
    {_share("Categorie_distance = '2-5 km'")} AS pct_2_5,
    {_share("Categorie_distance = '>5 km'")} AS pct_plus_5,
    {_share("Type_paiement_desc = 'Carte de crédit'")} AS pct_carte,
    {_share("Type_paiement_desc = 'Cash'")} AS pct_cash
FROM {CALENDAR_FACTS} GROUP BY category_meteo"""

HOURLY_DEMAND_CALENDAR_SQL = f"""SELECT h.hour_start, h.nb_trips, h.passagers,
    c.category_meteo, c.temperature
FROM (SELECT {hour_start('tpep_pickup_datetime')} AS hour_start, COUNT(*) AS nb_trips,
             SUM(passenger_count) AS passagers
      FROM yellow_trips GROUP BY 1) h
LEFT JOIN {CALENDAR_WEATHER} c ON h.hour_start = c.obs_hour"""

TIPPING_BY_WEATHER_CALENDAR_SQL = tipping_sql(CALENDAR_FACTS)

TRIP_SUMMARY_PER_HOUR_CALENDAR_SQL = f"""SELECT COUNT(*) AS nombre_trajet_heure,
    pickup_hour AS heure, category_meteo AS categorie_meteo,
    {avg2('Duration_minutes')} AS duree_moyenne, {avg2('Pourcentage_pourboire')} AS pourboire_moyen
FROM {CALENDAR_FACTS} GROUP BY pickup_hour, category_meteo"""

TRIPS_BY_WEATHER_CALENDAR_SQL = f"""SELECT c.category_meteo, COUNT(*) AS nb_trips
FROM {FACTS} f JOIN {CALENDAR_WEATHER} c ON {hour_start('f.tpep_pickup_datetime')} = c.obs_hour
GROUP BY c.category_meteo ORDER BY nb_trips DESC, category_meteo"""

ZONE_WEATHER_DEMAND_SQL = f"""SELECT PULocationID, category_meteo, nb_trips,
    {pct2('nb_trips', 'SUM(nb_trips) OVER (PARTITION BY PULocationID)')} AS pct_zone
FROM (SELECT PULocationID, category_meteo, COUNT(*) AS nb_trips
      FROM {CALENDAR_FACTS} GROUP BY PULocationID, category_meteo)"""

# --- trip reports -------------------------------------------------------------

DEMAND_BY_WEEKDAY_HOUR_SQL = f"""SELECT pickup_day_of_week, pickup_hour, COUNT(*) AS nb_trips,
    {avg2('Duration_minutes')} AS duree_moyenne
FROM {FACTS} GROUP BY pickup_day_of_week, pickup_hour"""

TRIPS_PER_PICKUP_ZONE_SQL = f"""SELECT PULocationID, COUNT(*) AS nb_trips,
    {sum2('total_amount')} AS revenue, {avg2('Pourcentage_pourboire')} AS pourboire_moyen
FROM {FACTS} GROUP BY PULocationID"""

TOP_ZONE_PAIRS_SQL = """SELECT CAST(row_number() OVER (ORDER BY nb_trips DESC, PULocationID,
        DOLocationID) AS INTEGER) AS rang, PULocationID, DOLocationID, nb_trips
FROM (SELECT PULocationID, DOLocationID, COUNT(*) AS nb_trips FROM yellow_trips GROUP BY 1, 2)
ORDER BY nb_trips DESC, PULocationID, DOLocationID LIMIT 20"""

TIPPING_BY_PAYMENT_TYPE_SQL = f"""SELECT Type_paiement_desc, COUNT(*) AS nb_trips,
    {avg2('Pourcentage_pourboire')} AS pourboire_moyen,
    {pct2('COUNT(*) FILTER (WHERE Pourcentage_pourboire > 0)', 'COUNT(Pourcentage_pourboire)')}
        AS taux_avec_pourboire
FROM {FACTS} GROUP BY Type_paiement_desc"""

TIP_BY_DISTANCE_BAND_SQL = f"""SELECT Categorie_distance, COUNT(*) AS nb_trips,
    {avg2('Pourcentage_pourboire')} AS pourboire_moyen,
    {median2('Pourcentage_pourboire')} AS pourboire_median
FROM {FACTS} GROUP BY Categorie_distance"""

_BOTH = "fare_amount IS NOT NULL AND trip_distance IS NOT NULL AND trip_distance > 0"
FARE_STATS_BY_RATECODE_SQL = f"""SELECT RatecodeID, COUNT(*) AS nb_trips,
    {avg2('fare_amount')} AS fare_moyen, {avg2('trip_distance')} AS distance_moyenne,
    CAST({rr(f"CAST(SUM({hund('fare_amount')}) FILTER (WHERE {_BOTH}) AS HUGEINT) * 100",
             f"SUM({hund('trip_distance')}) FILTER (WHERE {_BOTH})")} AS DOUBLE) / 100.0
        AS fare_par_mile
FROM yellow_trips GROUP BY RatecodeID"""

DAILY_TRIP_TOTALS_SQL = f"""SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    COUNT(*) AS nb_trips, SUM(passenger_count) AS passagers, {sum2('total_amount')} AS revenue,
    COUNT(*) FILTER (WHERE total_amount < 0) AS refunds
FROM yellow_trips GROUP BY 1"""

TIP_PERCENT_HISTOGRAM_SQL = f"""SELECT bucket, nb_trips,
    {pct2('nb_trips', 'SUM(nb_trips) OVER ()')} AS pct
FROM (SELECT CASE WHEN Pourcentage_pourboire < 0 THEN 'negative'
                  WHEN Pourcentage_pourboire = 0 THEN 'zero'
                  WHEN Pourcentage_pourboire < 10 THEN '0-10'
                  WHEN Pourcentage_pourboire < 15 THEN '10-15'
                  WHEN Pourcentage_pourboire < 20 THEN '15-20'
                  WHEN Pourcentage_pourboire < 25 THEN '20-25'
                  WHEN Pourcentage_pourboire < 30 THEN '25-30' ELSE '30+' END AS bucket,
             COUNT(*) AS nb_trips
      FROM {FACTS} WHERE Pourcentage_pourboire IS NOT NULL GROUP BY 1)"""

PASSENGER_GROUP_SPEND_SQL = f"""SELECT passenger_count, COUNT(*) AS nombre_trajet,
    {sum2('total_amount')} AS total_depense,
    {avg2('Pourcentage_pourboire')} AS moyenne_pourcentage_pourboire
FROM {FACTS} GROUP BY passenger_count"""

VENDOR_MONTH_SUMMARY_SQL = f"""SELECT VendorID, source_file, COUNT(*) AS nb_trips,
    {sum2('total_amount')} AS revenue, {avg2('trip_distance')} AS distance_moyenne,
    {pct2("COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y')", 'COUNT(store_and_fwd_flag)')}
        AS pct_store_fwd
FROM yellow_trips GROUP BY VendorID, source_file"""

SURCHARGE_TOTALS_SQL = f"""SELECT source_file, {sum2('congestion_surcharge')} AS congestion,
    {sum2('Airport_fee')} AS airport, {sum2('cbd_congestion_fee')} AS cbd,
    COUNT(*) FILTER (WHERE cbd_congestion_fee > 0) AS trips_cbd
FROM yellow_trips GROUP BY source_file"""

ZONE_PEAK_HOUR_SQL = f"""SELECT PULocationID, pickup_hour AS peak_hour, n AS nb_trips_peak,
    nb_trips FROM (
  SELECT PULocationID, pickup_hour, n, SUM(n) OVER (PARTITION BY PULocationID) AS nb_trips,
         row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, pickup_hour) AS rn
  FROM (SELECT PULocationID, pickup_hour, COUNT(*) AS n FROM {FACTS} GROUP BY 1, 2))
WHERE rn = 1"""

_FILE_MONTH = "regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"
_PICK_MONTH = "strftime(tpep_pickup_datetime, '%Y-%m')"

OUT_OF_MONTH_TRIPS_SQL = f"""SELECT source_file, {_PICK_MONTH} AS pickup_month,
    COUNT(*) AS nb_trips, {_PICK_MONTH} <> {_FILE_MONTH} AS outside_month
FROM yellow_trips GROUP BY source_file, pickup_month"""

_DEFECTS = {
    "dropoff_null": "tpep_dropoff_datetime IS NULL",
    "negative_duration": "tpep_dropoff_datetime < tpep_pickup_datetime",
    "zero_distance": "trip_distance = 0",
    "distance_null": "trip_distance IS NULL",
    "fare_not_positive": "fare_amount <= 0",
    "outside_month": f"{_PICK_MONTH} <> {_FILE_MONTH}",
    "no_meter_data": "payment_type = 0",
    "payment_null": "payment_type IS NULL",
    "passenger_null": "passenger_count IS NULL",
}

TRIP_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{name}' AS defect, COUNT(*) FILTER (WHERE {cond}) AS n_rows "
    f"FROM yellow_trips GROUP BY source_file" for name, cond in _DEFECTS.items())

QUARANTINE_INVALID_TRIPS_SQL = f"""SELECT {RAW_COLUMNS}, reason FROM (
  SELECT *, CASE WHEN {_DEFECTS['dropoff_null']} THEN 'dropoff_null'
                 WHEN {_DEFECTS['negative_duration']} THEN 'negative_duration'
                 WHEN {_DEFECTS['outside_month']} THEN 'outside_month' END AS reason
  FROM yellow_trips) WHERE reason IS NOT NULL"""

DEDUPE_RAW_TRIPS_SQL = f"""SELECT {RAW_COLUMNS}, COUNT(*) AS n_copies
FROM yellow_trips GROUP BY ALL"""

REFUND_PAIRS_SQL = """SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    PULocationID, DOLocationID, abs(total_amount) AS amount,
    COUNT(*) FILTER (WHERE total_amount > 0) AS n_charges,
    COUNT(*) FILTER (WHERE total_amount < 0) AS n_refunds,
    COUNT(*) FILTER (WHERE total_amount > 0) < COUNT(*) FILTER (WHERE total_amount < 0) AS unmatched
FROM yellow_trips GROUP BY ALL HAVING COUNT(*) FILTER (WHERE total_amount < 0) > 0"""

TRIP_ROWS_SQL = f"SELECT {RAW_COLUMNS} FROM yellow_trips"

LAND_RAW_TRIPS_SQL = f"""SELECT {RAW_COLUMNS}, {_FILE_MONTH} AS year_month FROM yellow_trips
WHERE source_file IN (SELECT file_name FROM trip_files WHERE state = 'present'
                      AND year_month IN ('2026-01', '2026-02', '2026-03'))"""

APPEND_RAW_TRIPS_SQL = f"""SELECT {RAW_COLUMNS} FROM yellow_trips
WHERE source_file IN (SELECT file_name FROM trip_files WHERE state = 'present'
                      AND year_month IN ('2026-01', '2026-02', '2026-03'))
UNION ALL
SELECT {RAW_COLUMNS} FROM yellow_trips
WHERE source_file IN (SELECT file_name FROM trip_files WHERE state = 'present'
                      AND year_month IN ('2026-01', '2026-02', '2026-03'))"""

DAILY_TRIP_LOAD_SQL = f"""SELECT * EXCLUDE (source_file) FROM {FACTS}
WHERE source_file IN (SELECT file_name FROM trip_files WHERE state = 'present'
                      AND year_month IN ('2026-01', '2026-02', '2026-03'))"""

TRIP_WEATHER_STREAM_JOIN_SQL = f"""SELECT {ENRICHED_COLUMNS}, category_meteo
FROM {CALENDAR_FACTS}"""

TRIP_COUNTS_HOURLY_SQL = f"""SELECT {hour_start('tpep_pickup_datetime')} AS window_start,
    COUNT(*) AS nb_trips
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-01'
  AND tpep_pickup_datetime < TIMESTAMP '2026-04-01'
GROUP BY 1"""

WEATHER_SPEED_EFFECT_SQL = f"""WITH speeds AS (
  SELECT c.category_meteo, trip_distance / (epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 3600) AS speed,
         dayofweek(tpep_pickup_datetime) AS d, hour(tpep_pickup_datetime) AS h
  FROM yellow_trips t LEFT JOIN {CALENDAR_WEATHER} c ON {hour_start('tpep_pickup_datetime')} = c.obs_hour
  WHERE trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime),
usual AS (SELECT d, h, median(speed) AS usual FROM speeds GROUP BY d, h)
SELECT category_meteo, COUNT(*) AS nb_trajets, median(speed) AS vitesse_mediane,
    median(speed / usual) AS vitesse_relative
FROM speeds JOIN usual USING (d, h) GROUP BY category_meteo"""

WEATHER_DEMAND_EFFECT_SQL = f"""WITH hours AS (
  SELECT g.h, (SELECT COUNT(*) FROM yellow_trips WHERE {hour_start('tpep_pickup_datetime')} = g.h) AS trips
  FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-03-31 23:00', INTERVAL 1 HOUR) g(h)),
usual AS (SELECT *, AVG(trips) OVER (PARTITION BY dayofweek(h), hour(h)) AS usual FROM hours)
SELECT category_meteo, COUNT(*) AS nb_heures, CAST(SUM(trips) AS BIGINT) AS nb_trajets, SUM(usual) AS trajets_attendus,
    CASE WHEN SUM(usual) <> 0 THEN SUM(trips) / SUM(usual) END AS indice_demande
FROM usual LEFT JOIN {CALENDAR_WEATHER} c ON h = c.obs_hour GROUP BY category_meteo"""

REFRESH_MOBILITY_DASHBOARD_SQL = f"""WITH weather AS (
  SELECT meteo_timestamp, category_meteo FROM weather_history
  UNION ALL SELECT meteo_timestamp, category_meteo FROM (SELECT {DECODED_COLUMNS} FROM weather_docs)),
hours AS (SELECT h, category_meteo FROM (
    SELECT {hour_start('meteo_timestamp')} AS h, category_meteo,
           row_number() OVER (PARTITION BY {hour_start('meteo_timestamp')}
                              ORDER BY meteo_timestamp DESC, category_meteo DESC) AS rn
    FROM weather WHERE meteo_timestamp IS NOT NULL) WHERE rn = 1)
SELECT CAST(tpep_pickup_datetime AS DATE) AS jour, pickup_hour, PULocationID, any_value(category_meteo) AS category_meteo,
    COUNT(*) AS nb_trajets, CAST(SUM(passenger_count) AS BIGINT) AS passagers, {sum2('Duration_minutes')} AS duree_totale,
    {sum2('total_amount')} AS montant_total, {sum2('tip_amount')} AS pourboire_total
FROM {FACTS} f LEFT JOIN hours ON {hour_start('tpep_pickup_datetime')} = h
GROUP BY 1, 2, 3"""
