"""Reports on small made-up hotels, with answers worked out by hand."""

from decimal import Decimal

from staylake.plans import approx, ingest
from tests.builders import db_of, hotel, link, room, stay, user

AS_OF = "2026-11-15 12:00:00"


def test_values_that_do_not_convert_reject_the_batch(spark):
    db = db_of(spark, users=[user(1)], reservation=[stay(1, 1, "2026-01-05", "2026-01-07")])
    for amount in ("12,50", "99999999999.00"):
        batch = spark.createDataFrame([(1, amount), (1, "3.00")], "reservation_id long, amount string")
        assert ingest.place_food_orders(db, batch).problems == ["type:amount"]
    rating = spark.createDataFrame([(1, "five"), (1, "5")], "reservation_id long, rating string")
    assert "type:rating" in ingest.add_feedback(db, rating).problems


def test_small_groups_of_guests_are_counted_exactly(spark):
    stays = [stay(k, k, "2026-01-01", "2026-01-02") for k in range(600)]
    db = db_of(spark, hotel=[hotel(k, str(k)) for k in range(60)], overnight_room=[room(k, k) for k in range(60)], reservation=stays,
               overnight_room_reservation=[link(k, k // 10) for k in range(600)])
    assert {round(r.est_guests, 2) for r in approx.approx_distinct_guests_by_hotel_month(db).collect()} == {10.0}
