"""Names of the batch reports and jobs a data team runs from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from staylake.plans import analytics, approx, balances, graphs, guests, operations, planning, quality, rebooking, revenue, rooms

REPORTS: dict[str, Callable[..., DataFrame]] = {
    fn.__name__: fn for fn in (
        rooms.overnight_room_extremes, rooms.meeting_room_extremes, rooms.available_rooms, rooms.occupied_rooms,
        rooms.room_availability_status, rooms.average_room_price, rooms.room_satisfaction_trend,
        rooms.room_price_bands, rooms.combined_room_reservation,
        guests.stay_history, guests.last_stay_food_orders, guests.high_cancellation_users, guests.top_spenders,
        guests.most_active_users, guests.guest_churn, guests.repeat_booking_interval,
        operations.food_bill, operations.active_food_orders, operations.top_food_items,
        operations.reservation_details, operations.reservations_in_range, operations.branch_reservations,
        operations.employee_directory,
        revenue.monthly_revenue, revenue.revenue_by_room_type, revenue.hotel_revenue_ranking,
        quality.check_primary_keys, quality.check_unique, quality.check_not_null, quality.check_foreign_keys,
        quality.check_ranges, quality.check_enums, quality.check_type_bounds, quality.integrity_report,
        analytics.staffing_summary, analytics.length_of_stay_distribution, analytics.payment_method_mix,
        analytics.stays_spanning_branches, analytics.guest_contact_duplicates,
        analytics.guest_contact_duplicate_members, analytics.hotel_rating_summary,
        analytics.repeat_guest_rate_by_hotel, analytics.cancellation_rate_by_lead_time,
        analytics.guest_lifetime_value, analytics.payment_reconciliation, analytics.top_food_items_by_month,
        analytics.daily_occupancy, analytics.occupancy_rate_by_hotel_month, analytics.double_booked_rooms,
        analytics.revenue_per_available_room, analytics.meeting_room_utilisation, analytics.room_type_demand,
        analytics.feedback_topics, rebooking.rebooking_plan,
        planning.free_room_periods, planning.housekeeping_plan, planning.booking_pace, balances.month_end_balances,
        approx.approx_distinct_guests_by_hotel_month, approx.approx_stay_length_quantiles,
        approx.approx_heavy_food_items, graphs.supervisor_chain, graphs.guest_identity_clusters,
    )
}
