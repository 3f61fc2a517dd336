"""Learned jobs: cancellation risk, review sentiment, occupancy forecast and guest segments.

All models are ``pyspark.ml`` pipelines: features are built with DataFrame
expressions and joins, fitting is distributed, and scoring is a map over the
rows. Each job saves its fitted model and its held-out metric next to it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.dates import DEFAULT_AS_OF, nights, parse_ts, ts_lit
from staylake.functions.text import strip_space
from staylake.operators.history import earlier_rows
from staylake.operators.nights import held_nights
from staylake.operators.reach import live
from staylake.plans.analytics import guest_lifetime_value
from staylake.sources import Tables, job
from staylake.sources.storage import work_dir

LABEL_CUTOFF = "2027-01-01 00:00:00"


def save_metric(spark: SparkSession, location: str, name: str, value: float) -> None:
    spark.createDataFrame([(name, float(value))], "metric string, value double").write.mode(
        "overwrite").parquet(os.path.join(location, "metrics"))


def read_metric(spark: SparkSession, location: str) -> float:
    return spark.read.parquet(os.path.join(location, "metrics")).first()["value"]


# ---------------------------------------------------------------- cancellation risk

CANCEL_FEATURES = ("lead_days", "lead_unknown", "stay_nights", "guests", "cost", "cost_per_night", "checkin_month",
                   "checkin_weekday", "rooms", "room_price", "meeting_rooms", "earlier_stays", "guest_unknown")


def cancellation_features(db: Tables) -> DataFrame:
    """Features from the stay itself, its guest's earlier stays and its rooms; status is never used."""
    res = db.reservation
    lead = F.datediff(F.col("check_in_date").cast("date"), F.col("created_at").cast("date"))
    rooms = (db.overnight_room_reservation.join(db.overnight_room.select("room_id", "price_per_night"), "room_id", "left")
             .groupBy("reservation_id").agg(F.count(F.lit(1)).alias("rooms"),
                                            F.avg("price_per_night").cast("double").alias("room_price")))
    meetings = db.meeting_room_reservation.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("meeting_rooms"))
    guest_rows = earlier_rows(res.filter(F.col("user_id").isNotNull()).select("reservation_id", "user_id",
                                                                                "check_in_date"),
                              "user_id", "check_in_date", "reservation_id", "earlier_stays").select(
        "reservation_id", "earlier_stays")
    n = nights()
    base = res.select(
        "reservation_id", "status", "check_in_date",
        F.coalesce(lead, F.lit(-1)).cast("double").alias("lead_days"),
        lead.isNull().cast("double").alias("lead_unknown"),
        n.cast("double").alias("stay_nights"),
        F.coalesce("guest_count", F.lit(0)).cast("double").alias("guests"),
        F.coalesce("total_cost", F.lit(0)).cast("double").alias("cost"),
        (F.coalesce("total_cost", F.lit(0)).cast("double") / F.greatest(n, F.lit(1))).alias("cost_per_night"),
        F.month("check_in_date").cast("double").alias("checkin_month"),
        F.dayofweek("check_in_date").cast("double").alias("checkin_weekday"),
        F.col("user_id").isNull().cast("double").alias("guest_unknown"))
    return (base.join(rooms, "reservation_id", "left").join(meetings, "reservation_id", "left")
            .join(guest_rows, "reservation_id", "left")
            .fillna(0, subset=["rooms", "room_price", "meeting_rooms", "earlier_stays"])
            .withColumn("rooms", F.col("rooms").cast("double"))
            .withColumn("meeting_rooms", F.col("meeting_rooms").cast("double"))
            .withColumn("earlier_stays", F.log1p(F.col("earlier_stays").cast("double"))))


def _split(rows: DataFrame, key: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Four fifths of the rows to fit on and the rest to test with, by id, so that no row is ever in both."""
    held_out = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(5)) == 0
    return rows.filter(~held_out), rows.filter(held_out)


def fit_cancellation_model(db: Tables, seed: int = 17) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on a random 80% of finished stays (completed = 0, canceled = 1); return model, held-out AUC, features."""
    feats = cancellation_features(db)
    labelled = (feats.filter(F.col("status").isin("completed", "canceled")
                             & (F.col("check_in_date") < ts_lit(LABEL_CUTOFF)))
                .withColumn("label", (F.col("status") == "canceled").cast("double")))
    train, test = _split(labelled, "reservation_id", seed)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(CANCEL_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc, feats


@job
def cancellation_risk_model(db: Tables, model_path: str | None = None, seed: int = 17) -> DataFrame:
    """Probability that each open ('reserved') reservation is canceled.

    Saves the fitted pipeline and its held-out area under the ROC curve under
    ``model_path``.
    """
    path = model_path or work_dir(db.spark, "cancellation_risk_model")
    model, auc, _ = fit_cancellation_model(db, seed)
    model.write().overwrite().save(os.path.join(path, "model"))
    save_metric(db.spark, path, "held_out_auc", auc)
    return score_cancellation_risk(db, path)


def score_cancellation_risk(db: Tables, model_path: str) -> DataFrame:
    """Score open reservations with a model saved by ``cancellation_risk_model``, without refitting."""
    model = PipelineModel.load(os.path.join(model_path, "model"))
    scored = model.transform(cancellation_features(db).filter(F.col("status") == "reserved"))
    return scored.select("reservation_id", vector_to_array("probability")[1].alias("cancel_probability"))


# ---------------------------------------------------------------- review sentiment

BANDS = ("negative", "neutral", "positive")


def sentiment_band(rating: str = "rating"):
    r = F.col(rating)
    return F.when(r.between(1, 2), "negative").when(r == 3, "neutral").when(r.between(4, 5), "positive")


def _review_text(feedback: DataFrame) -> DataFrame:
    return feedback.filter(F.col("feedback_response").isNotNull()).withColumn(
        "text", F.lower(strip_space(F.col("feedback_response"))))


def fit_sentiment_model(feedback: DataFrame, seed: int = 23) -> tuple[PipelineModel, float]:
    """Word and word-pair hashing features with IDF weights, multinomial logistic regression."""
    band_index = F.array_position(F.array(*[F.lit(b) for b in BANDS]), sentiment_band()) - 1
    labelled = _review_text(feedback).filter(F.col("rating").between(1, 5)).withColumn(
        "label", band_index.cast("double"))
    train, test = _split(labelled, "feedback_id", seed)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}']+", gaps=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 16),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=0),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01,
                           family="multinomial"),
    ])
    model = pipeline.fit(train)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(
        model.transform(test))
    return model, accuracy


@job
def feedback_sentiment_model(db: Tables, model_path: str | None = None, seed: int = 23) -> DataFrame:
    """Predicted band (negative, neutral, positive) for every review with text, labelled or not.

    Saves the fitted pipeline and its held-out accuracy under ``model_path``.
    """
    path = model_path or work_dir(db.spark, "feedback_sentiment_model")
    model, accuracy = fit_sentiment_model(db.feedback, seed)
    model.write().overwrite().save(os.path.join(path, "model"))
    save_metric(db.spark, path, "held_out_accuracy", accuracy)
    return predict_sentiment(db, path)


def predict_sentiment(db: Tables, model_path: str) -> DataFrame:
    """Band every review with text using a model saved by ``feedback_sentiment_model``, without refitting."""
    model = PipelineModel.load(os.path.join(model_path, "model"))
    predicted = model.transform(_review_text(db.feedback))
    band = F.element_at(F.array(*[F.lit(b) for b in BANDS]), F.col("prediction").cast("int") + 1)
    return predicted.select("feedback_id", band.alias("predicted_band"))


# ---------------------------------------------------------------- occupancy forecast

@job
def demand_forecast(db: Tables, as_of: str = DEFAULT_AS_OF, horizon_days: int = 28,
                    history_weeks: int = 8) -> DataFrame:
    """Forecast occupied bedrooms per branch for each of the next ``horizon_days`` nights.

    A booking-pace forecast: the rooms already on the books for a future night
    are scaled by how much a branch's occupancy grew, over the last
    ``history_weeks`` weeks, between the same lead time and the night itself.
    The pace comes from one pass over historical room-nights: each sold
    room-night is counted once, at the lead time of its earliest booking, and
    cumulative counts per lead give the rooms that were on the books at every
    lead. The forecast never exceeds the branch's room count. A same-weekday
    mean of recent nights is returned alongside as a naive baseline.
    """
    now = parse_ts(as_of)
    today = now.date()
    hist_first = today - dt.timedelta(weeks=history_weeks)
    last_night = today + dt.timedelta(days=horizon_days - 1)
    rooms = db.overnight_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    total_rooms = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("total_rooms"))
    links = db.overnight_room_reservation.filter(F.col("room_id").isNotNull()).join(rooms, "room_id")
    stays = live(db.reservation).select("reservation_id", "check_in_date", "check_out_date",
                                        F.col("created_at").cast("date").alias("booked"))
    held = held_nights(stays.join(links, "reservation_id"), ["hotel_id", "room_id", "booked"], hist_first, last_night)
    # One row per sold room-night with its earliest booking date (unknown booking dates count as late).
    sold = held.groupBy("hotel_id", "room_id", "night").agg(F.min("booked").alias("booked"))
    lead = F.greatest(F.coalesce(F.datediff("night", "booked"), F.lit(0)), F.lit(0))

    history = sold.filter(F.col("night") < F.lit(today))
    counted = (history.groupBy("hotel_id", F.least(lead, F.lit(horizon_days)).alias("lead"))
               .agg(F.count(F.lit(1)).alias("n")))
    # Every lead has a row, so that one at which nothing was sold has what longer leads had on the books.
    by_lead = (total_rooms.select("hotel_id", F.explode(F.sequence(F.lit(0), F.lit(horizon_days))).alias("lead"))
               .join(counted, ["hotel_id", "lead"], "left").fillna(0, subset=["n"]))
    on_books_at = F.sum("n").over(Window.partitionBy("hotel_id").orderBy(F.desc("lead"))
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    final = F.sum("n").over(Window.partitionBy("hotel_id"))
    pace = by_lead.select("hotel_id", "lead", F.try_divide(final, on_books_at).alias("pickup_factor"))

    weekday_mean = (history.groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("occupied"))
                    .groupBy("hotel_id", F.dayofweek("night").alias("weekday"))
                    .agg((F.sum("occupied") / F.lit(history_weeks)).alias("seasonal_baseline")))

    future = (sold.filter((F.col("night") >= F.lit(today))
                          & (F.col("booked").isNull() | (F.col("booked") <= F.lit(today))))
              .groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("on_the_books")))
    grid = total_rooms.select("hotel_id", "total_rooms",
                              F.explode(F.sequence(F.lit(today), F.lit(last_night))).alias("night"))
    rows = (grid.join(future, ["hotel_id", "night"], "left")
            .withColumn("lead", F.datediff("night", F.lit(today)))
            .join(pace, ["hotel_id", "lead"], "left")
            .join(weekday_mean, (grid["hotel_id"] == weekday_mean["hotel_id"])
                  & (F.dayofweek(grid["night"]) == weekday_mean["weekday"]), "left")
            .drop(weekday_mean["hotel_id"]))
    books = F.coalesce("on_the_books", F.lit(0)).cast("bigint")
    forecast = F.least(F.col("total_rooms").cast("double"),
                       books * F.coalesce("pickup_factor", F.lit(1.0)))
    return rows.select("hotel_id", "night", F.col("lead").alias("lead_days"), books.alias("on_the_books"),
                       F.coalesce("pickup_factor", F.lit(1.0)).alias("pickup_factor"),
                       forecast.alias("forecast_occupied"),
                       F.coalesce("seasonal_baseline", F.lit(0.0)).alias("seasonal_baseline"),
                       F.col("total_rooms").cast("bigint").alias("total_rooms"))


# ---------------------------------------------------------------- guest segments

SEGMENT_FEATURES = ("stays", "nights", "spend", "avg_lead_days", "cancel_rate")


def guest_profiles(db: Tables) -> DataFrame:
    """Per guest: stays, nights, de-duplicated spend, mean booking lead time and canceled share."""
    value = guest_lifetime_value(db).select("user_id", "stays", "nights", F.col("total").cast("double").alias("spend"))
    lead = F.datediff(F.col("check_in_date").cast("date"), F.col("created_at").cast("date"))
    habits = (db.reservation.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.avg(F.greatest(lead, F.lit(0))).alias("avg_lead_days"),
                   (F.count_if(F.col("status") == "canceled") / F.count(F.lit(1))).alias("cancel_rate")))
    return value.join(habits, "user_id").fillna(0.0, subset=["avg_lead_days"])


@job
def guest_segmentation(db: Tables, k: int = 5, model_path: str | None = None, seed: int = 29) -> DataFrame:
    """Behavioural segments of guests by k-means over scaled, log-compressed profile features.

    Saves the fitted pipeline and the clustering silhouette under ``model_path``.
    """
    path = model_path or work_dir(db.spark, "guest_segmentation")
    profiles = guest_profiles(db)
    logged = profiles.select("user_id", *SEGMENT_FEATURES,
                             *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}")
                               for c in SEGMENT_FEATURES])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(logged)
    assigned = model.transform(logged)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(assigned)
    model.write().overwrite().save(os.path.join(path, "model"))
    save_metric(db.spark, path, "silhouette", silhouette)
    return assigned.select("user_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)
