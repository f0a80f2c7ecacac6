"""Every batch job against a DuckDB statement of what it returns.

The statements spell the rules out directly (the hour-of-day fan-out as a
literal many-to-many join, medians with PERCENTILE_CONT, exact rounding in
integers), independently of the Spark plans.
"""

import pytest

from compare import diff
from cabweather.plans import calendar, dashboard, loads, models, trip_reports, weather_reports
from cabweather.plans import models_sql as MS
from cabweather.plans import reports_sql as RS
from cabweather.plans import weather_sql as WS

CASES = [
    (models.build_fact_taxi_trips, MS.FACT_TABLE_SQL),
    (models.trip_row_counts, MS.TRIP_ROW_COUNTS_SQL),
    (models.trip_enriched, MS.TRIP_ENRICHED_SQL),
    (models.trip_summary_per_hour, MS.TRIP_SUMMARY_PER_HOUR_SQL),
    (models.high_value_customers, MS.HIGH_VALUE_CUSTOMERS_SQL),
    (models.high_value_trips, MS.HIGH_VALUE_TRIPS_SQL),
    (models.high_value_by_hour, MS.HIGH_VALUE_BY_HOUR_SQL),
    (models.trips_by_weather, MS.TRIPS_BY_WEATHER_SQL),
    (models.tipping_by_weather, MS.TIPPING_BY_WEATHER_SQL),
    (models.trips_with_weather, MS.TRIPS_WITH_WEATHER_SQL),
    (models.high_value_customers_no_fanout, MS.HIGH_VALUE_CUSTOMERS_NO_FANOUT_SQL),
    (models.build_warehouse_models, MS.TRIP_SUMMARY_PER_HOUR_SQL),
    (models.weather_mobility_questions, MS.WEATHER_MOBILITY_QUESTIONS_SQL),
    (calendar.trip_weather_calendar_hour, RS.TRIP_WEATHER_CALENDAR_HOUR_SQL),
    (calendar.trip_behaviour_by_weather, RS.TRIP_BEHAVIOUR_BY_WEATHER_SQL),
    (calendar.hourly_demand_calendar, RS.HOURLY_DEMAND_CALENDAR_SQL),
    (calendar.tipping_by_weather_calendar, RS.TIPPING_BY_WEATHER_CALENDAR_SQL),
    (calendar.trip_summary_per_hour_calendar, RS.TRIP_SUMMARY_PER_HOUR_CALENDAR_SQL),
    (calendar.trips_by_weather_calendar, RS.TRIPS_BY_WEATHER_CALENDAR_SQL),
    (calendar.zone_weather_demand, RS.ZONE_WEATHER_DEMAND_SQL),
    (trip_reports.demand_by_weekday_hour, RS.DEMAND_BY_WEEKDAY_HOUR_SQL),
    (trip_reports.trips_per_pickup_zone, RS.TRIPS_PER_PICKUP_ZONE_SQL),
    (trip_reports.top_zone_pairs, RS.TOP_ZONE_PAIRS_SQL),
    (trip_reports.tipping_by_payment_type, RS.TIPPING_BY_PAYMENT_TYPE_SQL),
    (trip_reports.tip_by_distance_band, RS.TIP_BY_DISTANCE_BAND_SQL),
    (trip_reports.fare_stats_by_ratecode, RS.FARE_STATS_BY_RATECODE_SQL),
    (trip_reports.daily_trip_totals, RS.DAILY_TRIP_TOTALS_SQL),
    (trip_reports.tip_percent_histogram, RS.TIP_PERCENT_HISTOGRAM_SQL),
    (trip_reports.passenger_group_spend, RS.PASSENGER_GROUP_SPEND_SQL),
    (trip_reports.vendor_month_summary, RS.VENDOR_MONTH_SUMMARY_SQL),
    (trip_reports.surcharge_totals, RS.SURCHARGE_TOTALS_SQL),
    (trip_reports.zone_peak_hour, RS.ZONE_PEAK_HOUR_SQL),
    (trip_reports.out_of_month_trips, RS.OUT_OF_MONTH_TRIPS_SQL),
    (trip_reports.trip_quality_report, RS.TRIP_QUALITY_REPORT_SQL),
    (trip_reports.dedupe_raw_trips, RS.DEDUPE_RAW_TRIPS_SQL),
    (trip_reports.refund_pairs, RS.REFUND_PAIRS_SQL),
    (loads.land_raw_trips, RS.LAND_RAW_TRIPS_SQL),
    (loads.append_raw_trips, RS.APPEND_RAW_TRIPS_SQL),
    (loads.reload_trip_month, RS.LAND_RAW_TRIPS_SQL),
    (loads.daily_trip_load, RS.DAILY_TRIP_LOAD_SQL),
    (loads.quarantine_invalid_trips, RS.QUARANTINE_INVALID_TRIPS_SQL),
    (loads.ingest_weather_batch, WS.INGEST_WEATHER_BATCH_SQL),
    (loads.hourly_weather_load, WS.HOURLY_WEATHER_LOAD_SQL),
    (loads.consume_weather_files_once, WS.CONSUME_WEATHER_FILES_ONCE_SQL),
    (loads.weather_upsert_by_observation, WS.WEATHER_UPSERT_BY_OBSERVATION_SQL),
    (loads.weather_history_load_ledger, WS.WEATHER_HISTORY_LOAD_LEDGER_SQL),
    (loads.multi_city_weather_load, WS.MULTI_CITY_WEATHER_LOAD_SQL),
    (dashboard.refresh_mobility_dashboard, RS.REFRESH_MOBILITY_DASHBOARD_SQL),
    (models.publish_warehouse, MS.PUBLISHED_OBJECTS_SQL),
    (calendar.weather_speed_effect, RS.WEATHER_SPEED_EFFECT_SQL),
    (calendar.weather_demand_effect, RS.WEATHER_DEMAND_EFFECT_SQL),
    (weather_reports.decode_weather_docs, WS.DECODE_WEATHER_DOCS_SQL),
    (weather_reports.latest_weather_doc_per_hour, WS.LATEST_WEATHER_DOC_PER_HOUR_SQL),
    (weather_reports.weather_check_violations, WS.WEATHER_CHECK_VIOLATIONS_SQL),
    (weather_reports.weather_doc_parse_errors, WS.WEATHER_DOC_PARSE_ERRORS_SQL),
    (weather_reports.weather_doc_duplicates, WS.WEATHER_DOC_DUPLICATES_SQL),
    (weather_reports.late_weather_docs, WS.LATE_WEATHER_DOCS_SQL),
    (weather_reports.weather_history_dedupe, WS.WEATHER_HISTORY_DEDUPE_SQL),
    (weather_reports.weather_coverage_gaps, WS.WEATHER_COVERAGE_GAPS_SQL),
    (weather_reports.weather_category_episodes, WS.WEATHER_CATEGORY_EPISODES_SQL),
    (weather_reports.weather_daily_summary, WS.WEATHER_DAILY_SUMMARY_SQL),
    (weather_reports.category_share_by_hour, WS.CATEGORY_SHARE_BY_HOUR_SQL),
    (weather_reports.demand_temperature_correlation, WS.DEMAND_TEMPERATURE_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, small_dir, job, sql):
    assert diff(job(spark, small_dir), sql, small_dir) is None


# The odd tables carry NULLs, repeated rows and repeated keys.
ODD = [c for c in CASES if c[0] not in (models.trip_enriched, models.trips_with_weather,
                                        models.high_value_trips)]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_job_matches_statement_on_odd_rows(spark, data_root, job, sql):
    import os
    d = os.path.join(data_root, "odd")
    assert diff(job(spark, d), sql, d) is None


@pytest.mark.parametrize("job,count,label", [
    (models.high_value_by_hour, "nombre_clients_haute_valeur", "heure"),
    (models.trips_by_weather, "nb_trips", "category_meteo"),
    (models.tipping_by_weather, "pourboire_moyen_pct", "category_meteo")])
def test_rows_come_in_order(spark, medium_dir, job, count, label):
    rows = [(-r[count], r[label] is not None, r[label]) for r in job(spark, medium_dir).collect()]
    assert len(rows) > 1 and rows == sorted(rows)
