"""Physical plans: pruning, no shuffle where none is needed, no Python, no
Cartesian products, weather broadcast to the trips."""

import pytest

from cabweather.operators import joins as J
from cabweather.operators import quality
from cabweather.operators.facts import fact_taxi_trips
from cabweather.plans import calendar, models, trip_reports
from cabweather.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_projection_is_one_stage(spark, small_dir):
    p = plan(fact_taxi_trips(tables.trips(spark, small_dir)))
    assert "Exchange" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    facts = fact_taxi_trips(tables.trips(spark, small_dir)).select("pickup_hour", "Duration_minutes")
    p = plan(facts)
    assert "tpep_pickup_datetime" in p and "tip_amount" not in p and "total_amount" not in p


@pytest.mark.parametrize("job", [models.trip_summary_per_hour, models.tipping_by_weather,
                                 models.trips_by_weather, calendar.trip_behaviour_by_weather,
                                 trip_reports.trips_per_pickup_zone])
def test_no_python_and_no_cartesian(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "EvalPython" not in p


def test_calendar_join_broadcasts_weather(spark, small_dir):
    facts = fact_taxi_trips(tables.trips(spark, small_dir))
    df = J.trip_weather_calendar_hour(facts, tables.weather_history(spark, small_dir))
    p = plan(df)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_large_weather_is_shuffled_with_the_same_rows(spark, small_dir):
    trips, weather = tables.trips(spark, small_dir), tables.weather_history(spark, small_dir)
    conf = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")

    def rows():
        return J.trip_weather_calendar_hour(fact_taxi_trips(trips), weather)
    small = sorted(map(tuple, rows().collect()), key=repr)
    for k in conf:
        spark.conf.set(k, "-1")
    try:
        df = rows()
        assert "BroadcastHashJoin" not in plan(df)
        large = sorted(map(tuple, df.collect()), key=repr)
    finally:
        for k in conf:
            spark.conf.unset(k)
    assert small == large and len(small) == trips.count()


def test_medians_come_from_counts_per_value(spark, small_dir):
    for job in (trip_reports.tip_by_distance_band, calendar.tipping_by_weather_calendar):
        assert "percentile(tip_h" in plan(job(spark, small_dir))


def test_copies_are_counted_after_the_only_shuffle(spark, small_dir):
    df = trip_reports.dedupe_raw_trips(spark, small_dir)
    steps = plan(df).split("Exchange")
    assert len(steps) == 2 and "Aggregate" in steps[0] and "Aggregate" not in steps[1]


def test_zeros_and_missing_numbers_of_copies_are_equal(spark):
    rows = [(0.0, "a"), (-0.0, "a"), (float("nan"), None), (float("nan"), None), (None, None), (None, "a")]
    found = quality.dedupe(spark.createDataFrame(rows, "x double, y string").repartition(5)).collect()
    assert sorted((str(abs(r.x)) if r.x is not None else "", r.y or "", r.n_copies) for r in found) == [
        ("", "", 1), ("", "a", 1), ("0.0", "a", 2), ("nan", "", 2)]
