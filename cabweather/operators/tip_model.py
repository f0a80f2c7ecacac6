"""Whether a card trip is tipped, learned from what is known before the tip.

All features are classes: day of week, hour, pick-up zone, bands of distance and fare, and the
weather of the hour.  Trips with the same classes are counted first, so the regression runs over
combinations, whose number has a bound, and weighs each by its trips.  That gives the same model as
the trips themselves.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabweather.functions.trips import file_year_month, pickup_day_of_week, pickup_hour
from cabweather.operators.joins import with_calendar_weather
from cabweather.sources.warehouse import stored

CARD = 1
DISTANCE_LIMITS = (0.5, 1, 2, 3, 5, 8, 12, 20)
FARE_LIMITS = (5, 10, 15, 20, 30, 50, 80)
FEATURES = ("weekday", "hour", "zone", "distance", "fare", "weather")
# Each class starts at no effect, held there as if by this many trips.
PRIOR_TRIPS = 10.0


def band(value: str, limits: tuple[float, ...]) -> Column:
    """How many of the limits ``value`` exceeds; NULL stays NULL."""
    return sum((F.col(value) > limit).cast("int") for limit in limits)


def tip_cases(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Card trips with a fare and a known tip, counted by ``month``, features and ``tipped``: ``trips``.

    The month is that of the trip's file.  Amounts that include the tip are no features.
    """
    rows = with_calendar_weather(
        trips.where((F.col("payment_type") == CARD) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()),
        weather, extra=())
    classes = {"weekday": pickup_day_of_week("tpep_pickup_datetime"), "hour": pickup_hour("tpep_pickup_datetime"),
               "zone": F.col("PULocationID"), "distance": band("trip_distance", DISTANCE_LIMITS),
               "fare": band("fare_amount", FARE_LIMITS), "weather": F.col("category_meteo")}
    return rows.groupBy(file_year_month("source_file").alias("month"),
                        *[F.coalesce(classes[c].cast("string"), F.lit("unknown")).alias(c) for c in FEATURES],
                        (F.col("tip_amount") > 0).cast("double").alias("tipped")).agg(F.count("*").alias("trips"))


def fit_tips(cases: DataFrame) -> Column:
    """The chance of a tip by a logistic regression on ``cases``; a class that it never saw has no effect.

    It is an expression over the features, which holds one number for each class.  The fitted model itself
    can't be sent to tasks when something in it refers to the session.
    """
    total = cases.agg(F.sum("trips")).first()[0]
    if not total:
        raise ValueError("no card trips to learn from")
    codes, flags = [f"{c}_code" for c in FEATURES], [f"{c}_flags" for c in FEATURES]
    classes, encoder, _, model = Pipeline(stages=[
        StringIndexer(inputCols=list(FEATURES), outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(labelCol="tipped", weightCol="trips", standardization=False, regParam=PRIOR_TRIPS / total),
    ]).fit(cases).stages
    effects, score, start = model.coefficients.toArray().tolist(), F.lit(model.intercept), 0
    for feature, known, size in zip(FEATURES, classes.labelsArray, encoder.categorySizes):
        effect = F.map_from_arrays(F.lit(list(known)), F.lit(effects[start:start + len(known)]))
        score += F.coalesce(effect[F.col(feature)], F.lit(0.0))
        start += size
    return 1 / (1 + F.exp(-score))


def log_loss(chance: Column) -> Column:
    """Mean loss per trip of predicting ``chance`` for ``tipped``."""
    chance = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
    loss = -F.when(F.col("tipped") == 1, F.log(chance)).otherwise(F.log(1 - chance))
    return F.sum(loss * F.col("trips")) / F.sum("trips")


def tip_scores(trips: DataFrame, weather: DataFrame, held_out: int = 1) -> DataFrame:
    """How well the last ``held_out`` months are predicted from all earlier ones, one row per month.

    ``tipped_share`` and ``predicted_share`` are the true and the predicted share of tipped trips.
    ``log_loss`` is the model's; ``base_log_loss`` is that of the share of the earlier months for every trip.
    """
    cases = stored(tip_cases(trips, weather), "tip-cases")
    # One name per month reaches the driver.
    months = sorted(r.month for r in cases.select("month").distinct().collect())
    if len(months) <= held_out:
        raise ValueError(f"{len(months)} months of trips leave none to learn from")
    first = months[-held_out]
    known = cases.where(F.col("month") < first)
    base = known.agg(F.sum(F.col("tipped") * F.col("trips")) / F.sum("trips")).first()[0]
    scored = cases.where(F.col("month") >= first).withColumn("chance", fit_tips(known))
    share = {c: F.sum(F.col(c) * F.col("trips")) / F.sum("trips") for c in ("tipped", "chance")}
    return scored.groupBy("month").agg(
        F.sum("trips").alias("nb_trips"), share["tipped"].alias("tipped_share"),
        share["chance"].alias("predicted_share"), log_loss(F.col("chance")).alias("log_loss"),
        log_loss(F.lit(base)).alias("base_log_loss"))
