"""Learned jobs: held-out quality, output shape, a forecast backtest and the running-count operator."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylake.operators.history import earlier_rows
from staylake.plans import analytics, models
from staylake.sources import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def db(spark):
    return Tables.read(spark, data_dir("sf0.01"))


def test_cancellation_model_reaches_auc_and_scores_open_stays(spark, db, scratch_dir):
    scores = models.cancellation_risk_model(db, model_path=scratch_dir)
    assert models.read_metric(spark, scratch_dir) >= 0.62
    assert os.path.isdir(os.path.join(scratch_dir, "model"))
    reserved = db.reservation.filter(F.col("status") == "reserved").count()
    assert scores.count() == reserved == scores.select("reservation_id").distinct().count()
    bounds = scores.agg(F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    again = models.score_cancellation_risk(db, scratch_dir)
    assert sorted(again.collect()) == sorted(scores.collect())


def test_sentiment_model_reaches_accuracy(spark, db, scratch_dir):
    out = models.feedback_sentiment_model(db, model_path=scratch_dir)
    assert models.read_metric(spark, scratch_dir) >= 0.85
    assert out.count() == db.feedback.filter(F.col("feedback_response").isNotNull()).count()
    assert {r.predicted_band for r in out.select("predicted_band").distinct().collect()} <= set(models.BANDS)
    assert sorted(models.predict_sentiment(db, scratch_dir).collect()) == sorted(out.collect())


def test_forecast_beats_bookings_on_hand_in_backtest(spark):
    db = Tables.read(spark, data_dir("sf0.1"))
    fc = models.demand_forecast(db, as_of="2026-06-01 12:00:00", horizon_days=28)
    actual = analytics.daily_occupancy(db, from_date="2026-06-01", to_date="2026-06-28")
    joined = fc.join(actual.drop("total_rooms"), ["hotel_id", "night"]).toPandas()
    assert len(joined) == fc.count() == actual.count()
    assert (joined.forecast_occupied <= joined.total_rooms.astype(float) + 1e-9).all()
    err_forecast = (joined.forecast_occupied - joined.occupied_rooms).abs().mean()
    err_books = (joined.on_the_books - joined.occupied_rooms).abs().mean()
    assert err_forecast < err_books


def test_segments_cover_every_guest(spark, db, scratch_dir):
    out = models.guest_segmentation(db, k=4, model_path=scratch_dir)
    guests = db.reservation.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert out.count() == guests
    assert {r.segment for r in out.select("segment").distinct().collect()} <= set(range(4))


def test_earlier_rows_match_ranking(spark):
    res = pd.read_parquet(os.path.join(data_dir("odd"), "reservation.parquet")).dropna(subset=["user_id"])
    df = spark.createDataFrame(res[["reservation_id", "user_id", "check_in_date"]])
    got = {r.reservation_id: r.n for r in earlier_rows(df, "user_id", "check_in_date", "reservation_id", "n")
           .collect()}
    ranked = res.sort_values(["user_id", "check_in_date", "reservation_id"])
    ranked["n"] = ranked.groupby("user_id").cumcount()
    assert got == dict(zip(ranked.reservation_id, ranked.n))
