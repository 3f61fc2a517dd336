"""Operational analytics against DuckDB SQL, and text-normalising reports against pandas."""

import pandas as pd
import pytest

from staylake.plans import analytics
from staylake.sources import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, norm, rows_of_duck, rows_of_spark

CASES = [
    (analytics.staffing_summary, analytics.STAFFING_SUMMARY_SQL),
    (analytics.length_of_stay_distribution, analytics.LENGTH_OF_STAY_DISTRIBUTION_SQL),
    (analytics.payment_method_mix, analytics.PAYMENT_METHOD_MIX_SQL),
    (analytics.stays_spanning_branches, analytics.STAYS_SPANNING_BRANCHES_SQL),
    (analytics.hotel_rating_summary, analytics.HOTEL_RATING_SUMMARY_SQL),
    (analytics.repeat_guest_rate_by_hotel, analytics.REPEAT_GUEST_RATE_BY_HOTEL_SQL),
    (analytics.cancellation_rate_by_lead_time, analytics.CANCELLATION_RATE_BY_LEAD_TIME_SQL),
    (analytics.guest_lifetime_value, analytics.GUEST_LIFETIME_VALUE_SQL),
    (analytics.payment_reconciliation, analytics.PAYMENT_RECONCILIATION_SQL),
    (analytics.daily_occupancy, analytics.DAILY_OCCUPANCY_SQL),
    (analytics.occupancy_rate_by_hotel_month, analytics.OCCUPANCY_RATE_BY_HOTEL_MONTH_SQL),
    (analytics.double_booked_rooms, analytics.DOUBLE_BOOKED_ROOMS_SQL),
    (analytics.meeting_room_utilisation, analytics.MEETING_ROOM_UTILISATION_SQL),
    (analytics.room_type_demand, analytics.ROOM_TYPE_DEMAND_SQL),
    (analytics.feedback_topics, analytics.FEEDBACK_TOPICS_SQL),
    (analytics.guest_contact_duplicate_members, analytics.GUEST_CONTACT_DUPLICATE_MEMBERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analytics_match_sql(spark, scale, report, sql):
    folder = data_dir(scale)
    actual = rows_of_spark(report(Tables.read(spark, folder)))
    expected = rows_of_duck(duck(folder), sql)
    assert_same_rows(actual, expected)


def _key(s: str) -> str:
    return s.strip().lower()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contact_duplicates_match_pandas(spark, scale):
    folder = data_dir(scale)
    users = pd.read_parquet(f"{folder}/users.parquet")
    users = users[users.email.notna()].assign(email_key=lambda d: d.email.map(_key))
    groups = users.groupby("email_key").user_id.apply(sorted)
    expected = [(k, len(v), tuple(v), v[0]) for k, v in groups.items() if len(v) >= 2]
    actual = rows_of_spark(analytics.guest_contact_duplicates(Tables.read(spark, folder)))
    assert_same_rows(actual, [tuple(norm(x) for x in r) for r in expected])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_items_by_month_match_pandas(spark, scale):
    folder = data_dir(scale)
    fo = pd.read_parquet(f"{folder}/food_order.parquet")
    fo = fo[fo.created_at.notna() & fo.order_details.notna()].drop_duplicates("order_id")
    fo = fo.assign(item=fo.order_details.map(lambda s: " ".join(s.split()).lower()),
                   month=fo.created_at.dt.to_period("M").dt.to_timestamp())
    counts = fo.groupby(["month", "item"]).size().reset_index(name="times_ordered")
    counts = counts.sort_values(["month", "times_ordered", "item"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("month").cumcount() + 1
    top = counts[counts["rank"] <= 5]
    expected = [tuple(norm(x) for x in (r.month.to_pydatetime(), r.rank, r.item, r.times_ordered))
                for r in top.itertuples()]
    actual = rows_of_spark(analytics.top_food_items_by_month(Tables.read(spark, folder)))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_per_available_room_matches_sql_to_the_cent(spark, scale):
    """Shares are exact decimals in Spark and doubles in DuckDB, so money may differ by rounding only."""
    folder = data_dir(scale)
    actual = {r[:2]: r[2:] for r in rows_of_spark(analytics.revenue_per_available_room(Tables.read(spark, folder)))}
    expected = {r[:2]: r[2:] for r in rows_of_duck(duck(folder), analytics.REVENUE_PER_AVAILABLE_ROOM_SQL)}
    assert actual.keys() == expected.keys()
    for key, (available, sold, revenue, occupancy, adr, revpar) in expected.items():
        got = actual[key]
        assert got[:2] == (available, sold) and got[3] == occupancy
        assert abs(got[2] - revenue) <= 0.011
        if adr is not None:
            assert abs(got[4] - adr) <= 1e-6 * max(1.0, abs(adr)) + 0.011 / max(sold, 1)
        assert abs(got[5] - revpar) <= 1e-6 * max(1.0, abs(revpar)) + 0.011 / available
