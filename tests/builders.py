"""Small hand-made hotel databases for semantic tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from staylake.schema import SCHEMAS
from staylake.sources import Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def db_of(spark: SparkSession, **tables: list[dict]) -> Tables:
    """A bundle whose named tables hold the given rows (missing columns null) and whose others are empty."""
    frames = {}
    for name, rows in tables.items():
        fields = SCHEMAS[name].fieldNames()
        frames[name] = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])
    return Tables(spark, **frames)


def hotel(hotel_id, name, city="Arlenport"):
    return {"hotel_id": hotel_id, "name": name, "hotel_address": (f"{hotel_id} Main St", city, "Aldoria")}


def room(room_id, hotel_id, number=None, price=100, room_type="double"):
    return {"room_id": room_id, "hotel_id": hotel_id, "room_number": number or str(100 + room_id),
            "price_per_night": money(price), "capacity": 2, "room_type": room_type}


def stay(rid, user, ci, co, cost=100, status="completed", created=None):
    return {"reservation_id": rid, "user_id": user, "check_in_date": ts(ci), "check_out_date": ts(co),
            "total_cost": money(cost), "guest_count": 2, "created_at": ts(created) if created else ts(ci),
            "status": status}


def user(uid, first="Ann", last="Doe", email=None, phone=None):
    return {"user_id": uid, "first_name": first, "last_name": last, "email": email or f"u{uid}@example.test",
            "phone_number": phone, "created_at": ts("2024-01-01 00:00:00")}


def pay(pid, rid, amount, created):
    return {"payment_id": pid, "reservation_id": rid, "transaction_id": f"t{pid}", "payment_method": "visa",
            "amount": money(amount), "created_at": ts(created) if created else None}


def food(oid, rid, amount, created, details="Club Sandwich"):
    return {"order_id": oid, "reservation_id": rid, "order_details": details, "amount": money(amount),
            "created_at": ts(created) if created else None}


def link(rid, room_id):
    return {"reservation_id": rid, "room_id": room_id}
