"""How stays reach rooms and branches.

A reservation has no hotel column: it reaches branches through its bedroom
links, possibly several, and the bridge may repeat a link. These helpers turn
the bridge into distinct (stay, room, hotel) facts, shuffling once on the link
keys after a map-side de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIVE_STATUSES = ("reserved", "in process", "terminated", "completed")


def stay_rooms(links: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct (reservation_id, room_id, hotel_id) over links whose room exists."""
    return (links.filter(F.col("room_id").isNotNull())
            .join(rooms.select("room_id", "hotel_id"), "room_id")
            .select("reservation_id", "room_id", "hotel_id")
            .distinct())


def stay_hotels(links: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct (reservation_id, hotel_id) reached through bedroom links, non-null hotels only."""
    return (links.filter(F.col("room_id").isNotNull())
            .join(rooms.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id"), "room_id")
            .select("reservation_id", "hotel_id")
            .distinct())


def live(reservations: DataFrame) -> DataFrame:
    """Stays that hold their rooms: status exactly reserved, in process, terminated or completed."""
    return reservations.filter(F.col("status").isin(*LIVE_STATUSES))
