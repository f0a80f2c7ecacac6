"""The learned models on later data, and on made-up trips with a known effect."""

import datetime
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cabweather.operators import demand_model, tip_model
from cabweather.plans import predictions

TRIP = ("source_file string, tpep_pickup_datetime timestamp_ntz, PULocationID int, payment_type long, "
        "trip_distance double, fare_amount double, tip_amount double")
WEATHER = "meteo_timestamp timestamp_ntz, category_meteo string, temperature double"


def made_up_trips(draw, n):
    """Made-up card trips of two months; those from zone 7 are tipped far less often."""
    for i in range(n):
        month, zone = 1 + i % 2, draw.choice([5, 6, 7, None])
        tipped = draw.random() < (0.2 if zone == 7 else 0.9)
        yield (f"yellow_tripdata_2026-0{month}.parquet", datetime.datetime(2026, month, draw.randint(1, 28), draw.randint(0, 23)),
               zone, 1, draw.choice([None, 0.3, 4.0]), 10.0, 2.0 if tipped else 0.0)


def test_tips_are_learned_from_earlier_months(spark):
    rows = [*made_up_trips(random.Random(3), 6000)]
    odd = [(rows[1][0], None, 99, 1, 1.0, 5.0, 1.0),     # unknown time, and a zone of the later month only
           (rows[1][0], rows[1][1], 5, 2, 1.0, 5.0, 0.0), (rows[1][0], rows[1][1], 5, 1, 1.0, 5.0, None),
           (rows[1][0], rows[1][1], 5, 1, 1.0, -5.0, 0.0)]
    trips, weather = spark.createDataFrame(rows + odd, TRIP), spark.createDataFrame([], WEATHER)
    scores = tip_model.tip_scores(trips, weather).collect()
    assert [(r.month, r.nb_trips) for r in scores] == [("2026-02", 3001)]
    assert scores[0].log_loss < 0.8 * scores[0].base_log_loss
    assert scores[0].predicted_share == pytest.approx(scores[0].tipped_share, abs=0.03)
    with pytest.raises(ValueError):
        tip_model.tip_scores(trips, weather, held_out=2)


def test_tips_are_scored_after_an_observed_write(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    trips = spark.createDataFrame([*made_up_trips(random.Random(5), 600)], TRIP)
    scores = tip_model.tip_scores(trips, spark.createDataFrame([], WEATHER)).collect()
    assert [(r.month, r.nb_trips) for r in scores] == [("2026-02", 300)]


def test_tips_are_scored_without_the_model_in_tasks(spark):
    trips = spark.createDataFrame([*made_up_trips(random.Random(6), 600)], TRIP)
    scores = tip_model.tip_scores(trips, spark.createDataFrame([], WEATHER))
    assert "UDF" not in scores._jdf.queryExecution().optimizedPlan().toString()


def test_no_feature_reveals_the_tip(spark):
    rows = [*made_up_trips(random.Random(4), 200)]
    trips, weather = spark.createDataFrame(rows, TRIP), spark.createDataFrame([], WEATHER)
    def features(df):
        cases = tip_model.tip_cases(df, weather).groupBy("month", *tip_model.FEATURES).agg(F.sum("trips"))
        return sorted(map(tuple, cases.collect()))
    assert features(trips) == features(trips.withColumn("tip_amount", 9 - F.col("tip_amount")))


def test_tip_scores_of_the_tables(spark, medium_dir):
    rows = predictions.tip_given_classifier(spark, medium_dir, held_out=2).collect()
    assert len(rows) == 2 and all(abs(r.log_loss - r.base_log_loss) < 0.02 for r in rows)


def test_forecast_beats_the_usual_hour(spark, medium_dir):
    found = predictions.demand_weather_forecast(spark, medium_dir).toPandas()
    assert len(found) == found.PULocationID.nunique() * 21 * 24 and not found.duplicated(["PULocationID", "hour_start"]).any()
    error = {c: ((found[c] - found.nb_trips) ** 2).mean() for c in ("forecast", "usual")}
    assert error["forecast"] < 0.97 * error["usual"]
    assert found.forecast.sum() == pytest.approx(found.nb_trips.sum(), rel=0.1)


def test_rain_and_new_zones_in_the_forecast(spark):
    # Made-up demand: 12 trips an hour in zone 1 and 4 in zone 2, twice as many in rain; zone 3 opens late.
    first = datetime.datetime(2026, 1, 5)
    trips, weather = [], []
    for i in range(24 * 35):
        start, rain = first + datetime.timedelta(hours=i), i // 24 % 3 == 0
        weather.append((start, "Pluvieux" if rain else "Clair", None))
        for zone, n in ((1, 12), (2, 4), (3, 1 if i >= 24 * 28 else 0)):
            trips += [(start, zone)] * (n * (1 + rain))
    trips = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp_ntz, PULocationID int")
    found = demand_model.demand_forecast(trips, spark.createDataFrame(weather, WEATHER), first.date(),
                                         datetime.date(2026, 2, 2), datetime.date(2026, 2, 8)).toPandas()
    assert len(found) == 3 * 7 * 24 and (found[found.PULocationID == 3].forecast == 0).all()
    old = found[found.PULocationID < 3]
    error = {c: ((old[c] - old.nb_trips) ** 2).mean() for c in ("forecast", "usual")}
    assert error["forecast"] < 0.25 * error["usual"]
