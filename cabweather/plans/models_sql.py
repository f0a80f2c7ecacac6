"""DuckDB statements of what the jobs in :mod:`cabweather.plans.models` return.

They spell out the hour-of-day fan-out literally (a many-to-many join), so
comparing them with the eager-aggregation jobs checks that rewrite.
"""

from cabweather.plans.sqlparts import (
    ENRICHED, FACTS, avg2, hund, mean2, median2, pct2,
)

FACT_TABLE_SQL = f"""SELECT * EXCLUDE (source_file) FROM {FACTS}"""

TRIP_ROW_COUNTS_SQL = """SELECT source_file, COUNT(*) AS rows_read, COUNT(*) AS rows_written
FROM yellow_trips GROUP BY source_file"""

TRIP_ENRICHED_SQL = f"SELECT * FROM {ENRICHED}"

TRIP_SUMMARY_PER_HOUR_SQL = f"""SELECT COUNT(*) AS nombre_trajet_heure, pickup_hour AS heure,
    category_meteo AS categorie_meteo,
    {avg2('Duration_minutes')} AS duree_moyenne,
    {avg2('Pourcentage_pourboire')} AS pourboire_moyen
FROM {ENRICHED} GROUP BY pickup_hour, category_meteo"""

_HV_GROUPS = f"""SELECT passenger_count, COUNT(*) AS nombre_trajet,
    SUM({hund('total_amount')}) AS amt_s,
    SUM({hund('Pourcentage_pourboire')}) AS tip_s, COUNT(Pourcentage_pourboire) AS tip_n
  FROM {{rows}} GROUP BY passenger_count
  HAVING COUNT(*) > 10 AND SUM({hund('total_amount')}) > 30000
     AND SUM({hund('Pourcentage_pourboire')}) > 1500 * COUNT(Pourcentage_pourboire)"""


def _hv_sql(rows: str) -> str:
    return f"""SELECT passenger_count, nombre_trajet,
    CAST(round_even(CAST(amt_s AS DECIMAL(38, 2)) / 100, 0) AS DOUBLE) AS total_depense,
    {mean2('tip_s', 'tip_n')} AS moyenne_pourcentage_pourboire
FROM ({_HV_GROUPS.format(rows=rows)})"""


HIGH_VALUE_CUSTOMERS_SQL = _hv_sql(ENRICHED)

HIGH_VALUE_CUSTOMERS_NO_FANOUT_SQL = _hv_sql(FACTS)

HIGH_VALUE_TRIPS_SQL = f"""SELECT e.* FROM {ENRICHED} e
WHERE e.passenger_count IN (SELECT passenger_count FROM ({HIGH_VALUE_CUSTOMERS_SQL})
                            WHERE passenger_count IS NOT NULL)"""

HIGH_VALUE_BY_HOUR_SQL = f"""SELECT e.pickup_hour AS heure,
    COUNT(e.passenger_count) AS nombre_clients_haute_valeur
FROM {ENRICHED} e JOIN ({HIGH_VALUE_CUSTOMERS_SQL}) h ON e.passenger_count = h.passenger_count
GROUP BY e.pickup_hour ORDER BY nombre_clients_haute_valeur DESC, heure"""

TRIPS_BY_WEATHER_SQL = f"""SELECT w.category_meteo, COUNT(*) AS nb_trips
FROM {FACTS} t JOIN weather_history w ON t.pickup_hour = w.heure
GROUP BY w.category_meteo ORDER BY nb_trips DESC, category_meteo"""


def tipping_sql(rows: str) -> str:
    """Tip statistics per category over rows with a known tip percentage."""
    return f"""SELECT category_meteo, COUNT(*) AS nb_trajets,
    {avg2('Pourcentage_pourboire')} AS pourboire_moyen_pct,
    {median2('Pourcentage_pourboire')} AS pourboire_median_pct,
    {pct2('COUNT(*) FILTER (WHERE Pourcentage_pourboire > 0)', 'COUNT(*)')}
        AS taux_trajets_avec_pourboire_pct,
    {avg2('total_amount')} AS montant_moyen
FROM {rows} WHERE Pourcentage_pourboire IS NOT NULL
GROUP BY category_meteo ORDER BY pourboire_moyen_pct DESC, category_meteo"""


TIPPING_BY_WEATHER_SQL = tipping_sql(ENRICHED)

TRIPS_WITH_WEATHER_SQL = f"""SELECT f.VendorID, f.tpep_pickup_datetime, f.tpep_dropoff_datetime,
    f.passenger_count, f.trip_distance, f.Categorie_distance, f.Type_paiement_desc,
    f.Pourcentage_pourboire, f.total_amount, f.Duration_minutes, f.pickup_hour,
    f.pickup_day_of_week, w.category_meteo, w.meteo_timestamp
FROM {FACTS} f JOIN weather_history w ON f.pickup_hour = w.heure"""

WEATHER_MOBILITY_QUESTIONS_SQL = f"""
SELECT 'high_value_by_hour' AS question, CAST(heure AS VARCHAR) AS label,
       nombre_clients_haute_valeur AS n FROM ({HIGH_VALUE_BY_HOUR_SQL})
UNION ALL
SELECT 'trips_by_weather', category_meteo, nb_trips FROM ({TRIPS_BY_WEATHER_SQL})
UNION ALL
SELECT 'tipping_by_weather', category_meteo, nb_trajets FROM ({TIPPING_BY_WEATHER_SQL})"""


PUBLISHED_OBJECTS_SQL = f"""
SELECT 'source_data' AS layer, 'raw_taxi_trips' AS object, 'table' AS kind, COUNT(*) AS n_rows FROM yellow_trips
UNION ALL SELECT 'processed_zone', 'fact_taxi_trips', 'table', COUNT(*) FROM yellow_trips
UNION ALL SELECT 'processed_zone', 'dim_weather', 'table', COUNT(*) FROM weather_history
UNION ALL SELECT 'data_warehouse', 'source_fact_taxi_trips', 'view', COUNT(*) FROM yellow_trips
UNION ALL SELECT 'data_warehouse', 'source_dim_weather', 'view', COUNT(*) FROM weather_history
UNION ALL SELECT 'data_warehouse', 'trip_enriched', 'table', COUNT(*) FROM {ENRICHED}
UNION ALL SELECT 'data_warehouse', 'trip_summary_per_hour', 'table', COUNT(*) FROM ({TRIP_SUMMARY_PER_HOUR_SQL})
UNION ALL SELECT 'data_warehouse', 'high_value_customers', 'table', COUNT(*) FROM ({HIGH_VALUE_CUSTOMERS_SQL})"""
