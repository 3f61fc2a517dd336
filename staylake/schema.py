"""Declared schema of the hotel-chain database.

Every table has an explicit ``StructType``; nothing is inferred. The module also
records the declared rules (keys, uniqueness, required columns, references,
ranges, enumerations, text limits and defaults) so that the integrity checks,
the loaders and the truncation job all read one description of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ADDRESS = _fields(("street", T.StringType()), ("city", T.StringType()), ("country", T.StringType()))

SCHEMAS: dict[str, T.StructType] = {
    "users": _fields(
        ("user_id", T.LongType()), ("first_name", T.StringType()), ("middle_name", T.StringType()),
        ("last_name", T.StringType()), ("email", T.StringType()), ("phone_number", T.StringType()),
        ("created_at", TS)),
    "user_authentication": _fields(
        ("user_id", T.LongType()), ("password_hash", T.StringType()), ("password_last_updated", TS),
        ("totp_secret", T.StringType()), ("security_question", T.StringType()),
        ("security_question_hash", T.StringType())),
    "hotel": _fields(
        ("hotel_id", T.LongType()), ("name", T.StringType()), ("hotel_address", ADDRESS),
        ("branch_manager_id", T.LongType())),
    "employee_details": _fields(
        ("user_id", T.LongType()), ("role", T.StringType()), ("contract_start", T.DateType()),
        ("supervisor_id", T.LongType()), ("salary", MONEY), ("salary_transaction_account", T.StringType()),
        ("hotel_id", T.LongType())),
    "overnight_room": _fields(
        ("room_id", T.LongType()), ("hotel_id", T.LongType()), ("room_number", T.StringType()),
        ("price_per_night", MONEY), ("capacity", T.IntegerType()), ("room_type", T.StringType())),
    "meeting_room": _fields(
        ("room_id", T.LongType()), ("hotel_id", T.LongType()), ("room_number", T.StringType()),
        ("hourly_rate", MONEY), ("capacity", T.IntegerType()), ("room_type", T.StringType()),
        ("room_equipment", T.StringType())),
    "reservation": _fields(
        ("reservation_id", T.LongType()), ("user_id", T.LongType()), ("check_in_date", TS),
        ("check_out_date", TS), ("total_cost", MONEY), ("guest_count", T.IntegerType()),
        ("created_at", TS), ("status", T.StringType())),
    "overnight_room_reservation": _fields(("reservation_id", T.LongType()), ("room_id", T.LongType())),
    "meeting_room_reservation": _fields(("reservation_id", T.LongType()), ("room_id", T.LongType())),
    "feedback": _fields(
        ("feedback_id", T.LongType()), ("reservation_id", T.LongType()), ("feedback_response", T.StringType()),
        ("rating", T.IntegerType()), ("created_at", TS)),
    "payment": _fields(
        ("payment_id", T.LongType()), ("reservation_id", T.LongType()), ("transaction_id", T.StringType()),
        ("payment_method", T.StringType()), ("amount", MONEY), ("created_at", TS)),
    "food_order": _fields(
        ("order_id", T.LongType()), ("reservation_id", T.LongType()), ("order_details", T.StringType()),
        ("amount", MONEY), ("created_at", TS)),
}

# Tables in load order: every table comes after the tables it references.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Primary keys of the ten keyed tables; the two bridges have none.
PRIMARY_KEYS: dict[str, str] = {
    "users": "user_id",
    "user_authentication": "user_id",
    "hotel": "hotel_id",
    "employee_details": "user_id",
    "overnight_room": "room_id",
    "meeting_room": "room_id",
    "reservation": "reservation_id",
    "feedback": "feedback_id",
    "payment": "payment_id",
    "food_order": "order_id",
}

# Serial (generated) id columns: the primary keys that the database numbers itself.
SERIAL_IDS: dict[str, str] = {
    "users": "user_id",
    "hotel": "hotel_id",
    "overnight_room": "room_id",
    "meeting_room": "room_id",
    "reservation": "reservation_id",
    "feedback": "feedback_id",
    "payment": "payment_id",
    "food_order": "order_id",
}

# Unique rules: (table, rule name, columns). Rows with a null in any column never clash.
UNIQUE_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("users", "users.email", ("email",)),
    ("users", "users.phone_number", ("phone_number",)),
    ("hotel", "hotel.name", ("name",)),
    ("overnight_room", "overnight_room.hotel_id,room_number", ("hotel_id", "room_number")),
)

# Columns declared NOT NULL (beyond the primary keys).
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("first_name", "last_name", "email"),
    "user_authentication": ("password_hash", "password_last_updated"),
    "hotel": ("name",),
    "employee_details": ("role", "contract_start", "salary"),
    "overnight_room": ("room_number",),
    "meeting_room": ("room_number",),
    "reservation": ("check_in_date", "check_out_date"),
    "feedback": ("rating",),
}


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"fk:{self.column}->{self.parent}"


# The fifteen declared foreign keys. A null reference always passes.
REFERENCES: tuple[Reference, ...] = (
    Reference("user_authentication", "user_id", "users", "user_id"),
    Reference("hotel", "branch_manager_id", "users", "user_id"),
    Reference("employee_details", "user_id", "users", "user_id"),
    Reference("employee_details", "supervisor_id", "users", "user_id"),
    Reference("employee_details", "hotel_id", "hotel", "hotel_id"),
    Reference("overnight_room", "hotel_id", "hotel", "hotel_id"),
    Reference("meeting_room", "hotel_id", "hotel", "hotel_id"),
    Reference("reservation", "user_id", "users", "user_id"),
    Reference("overnight_room_reservation", "reservation_id", "reservation", "reservation_id"),
    Reference("overnight_room_reservation", "room_id", "overnight_room", "room_id"),
    Reference("meeting_room_reservation", "reservation_id", "reservation", "reservation_id"),
    Reference("meeting_room_reservation", "room_id", "meeting_room", "room_id"),
    Reference("feedback", "reservation_id", "reservation", "reservation_id"),
    Reference("payment", "reservation_id", "reservation", "reservation_id"),
    Reference("food_order", "reservation_id", "reservation", "reservation_id"),
)

# Enumerated types, labels in declaration (and sort) order.
EMPLOYEE_ROLES = ("branch_manager", "cleaner", "support_agent", "front_desk_agent", "lobby_attendant",
                  "security_guard")
OVERNIGHT_ROOM_TYPES = ("single", "double", "twin", "suite", "studio", "quad", "villa", "penthouse")
MEETING_ROOM_TYPES = ("u-shaped", "circular", "classroom", "conference", "theater", "cluster")
MEETING_ROOM_EQUIPMENT = ("screen", "projector", "video-conferencing", "whiteboard")
RESERVATION_STATUSES = ("reserved", "canceled", "in process", "terminated", "completed")
PAYMENT_METHODS = ("visa", "master card", "arca", "cash", "check")

ENUMS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("employee_details", "role", EMPLOYEE_ROLES),
    ("overnight_room", "room_type", OVERNIGHT_ROOM_TYPES),
    ("meeting_room", "room_type", MEETING_ROOM_TYPES),
    ("meeting_room", "room_equipment", MEETING_ROOM_EQUIPMENT),
    ("reservation", "status", RESERVATION_STATUSES),
    ("payment", "payment_method", PAYMENT_METHODS),
)

# Range rules: (table, rule name, column, low, high); None is an open end, nulls pass.
RANGES: tuple[tuple[str, str, str, int | None, int | None], ...] = (
    ("overnight_room", "price_per_night>=0", "price_per_night", 0, None),
    ("meeting_room", "hourly_rate>=0", "hourly_rate", 0, None),
    ("feedback", "rating between 1 and 5", "rating", 1, 5),
)

# Character limits of varchar columns: (table, column path, limit).
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("users", "first_name", 50),
    ("users", "middle_name", 50),
    ("users", "last_name", 50),
    ("users", "email", 100),
    ("users", "phone_number", 20),
    ("hotel", "name", 100),
    ("hotel", "hotel_address.city", 255),
    ("hotel", "hotel_address.country", 255),
    ("overnight_room", "room_number", 10),
    ("meeting_room", "room_number", 10),
    ("payment", "transaction_id", 255),
)

# Column defaults for omitted columns. "now" means the as-of time of the load.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"created_at": NOW},
    "reservation": {"created_at": NOW, "status": "reserved"},
    "feedback": {"created_at": NOW},
    "payment": {"created_at": NOW},
    "overnight_room": {"price_per_night": "50.00", "capacity": 2},
    "meeting_room": {"hourly_rate": "50.00", "capacity": 10},
}


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()


def referencing(tables: set[str]) -> set[str]:
    """Tables with a declared reference into any of ``tables``."""
    return {r.table for r in REFERENCES if r.parent in tables}


def cascade_closure(tables: list[str] | tuple[str, ...]) -> set[str]:
    """The named tables plus, transitively, every table that references one of them."""
    closed = set(tables)
    while True:
        grown = closed | referencing(closed)
        if grown == closed:
            return closed
        closed = grown
