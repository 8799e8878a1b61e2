"""Tests for the standalone study queries, using small synthetic datasets."""

import math
from datetime import date

from metricmill.sources import schemas
from tests.tables import at, moment


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TRACK_PLAY_TABLES = {
    schemas.TRACK_PLAYS: rows(
        "listener_id played_at city genre",
        *[(1, at("2023-03-06 05:59"), "X", " Rock")] * 2,
        (2, at("2023-03-06 06:00"), "X", "rock"),
        (1, at("2023-03-06 06:30"), "X", "pop"),
        (3, at("2023-03-12 23:00"), "Y", "pop"),
        (3, at("2023-03-12 23:30"), "Y", "jazz"),
        (4, at("2023-03-06 12:00"), None, "pop"),
        (4, at("2023-03-06 12:00"), "X", " "),
    )
}

MOBILE_TABLES = {
    schemas.MOBILE_PLANS: rows(
        " ".join(schemas.MOBILE_PLANS.types),
        (1, "small", 100, 10, 1, 5, 2, 3, 4),
        (2, "unused", 900, 0, 0, 0, 1, 1, 1),
    ),
    schemas.MOBILE_SUBSCRIBERS: rows("subscriber_id plan_id", (1, 1), (2, 99), (3, 2)),
    schemas.MOBILE_USAGE: rows(
        "record_id subscriber_id used_at kind quantity",
        *[(1, 1, at("2023-02-01"), "call", 8)] * 2,
        (2, 1, at("2023-02-28 23:59"), "call", 7),
        (3, 1, at("2023-02-02"), "sms", 1),
        (4, 1, at("2023-02-02"), "data", -1),
        (5, 1, at("2023-03-01"), "data", 6),
        (6, 2, at("2023-03-01"), "call", 50),
        (7, 3, at("2023-03-01"), "Call", 50),
    ),
}


def test_city_genre_preferences(check):
    expected = [
        ("X", 1, "rock", 2, 2, 2 / 3, 0.4),
        ("X", 2, "pop", 1, 1, 1 / 3, 0.4),
        ("Y", 1, "jazz", 1, 1, 0.5, 0.2),
        ("Y", 2, "pop", 1, 1, 0.5, 0.4),
    ]
    check("city_genre_preferences", TRACK_PLAY_TABLES, expected)


def test_city_listening_week(check):
    expected = [
        ("X", 1, "night", 1, "rock", 1.0),
        ("X", 1, "morning", 2, "pop", 0.5),
        ("Y", 7, "evening", 2, "jazz", 0.5),
    ]
    check("city_listening_week", TRACK_PLAY_TABLES, expected)


def test_loan_overdue_by_factor(check):
    customers = rows(
        "customer_id loan_overdue children family_status city",
        (1, 1, -1, " Married", "X"),
        (2, 0, 0, "married", ""),
        (3, 0, 0, "single", None),
        (4, None, 0, "single", "X"),
        (5, 2, 0, "single", "X"),
    )
    expected = [
        ("children", "-1", 1, 1, 1.0, 3.0),
        ("children", "0", 2, 0, 0.0, 0.0),
        ("family_status", "married", 2, 1, 0.5, 1.5),
        ("family_status", "single", 1, 0, 0.0, 0.0),
        ("city", "x", 1, 1, 1.0, 3.0),
        ("city", None, 2, 0, 0.0, 0.0),
        ("education", None, 3, 1, 1 / 3, 1.0),
        ("loan_purpose", None, 3, 1, 1 / 3, 1.0),
    ]
    check("loan_overdue_by_factor", {schemas.BANK_CUSTOMERS: customers}, expected)


def test_listing_price_correlations(check):
    listings = rows(
        "listing_id price total_area kitchen_area rooms floor_no ceiling_height centre_km",
        *[(1, 1, 1, 1, 3, 5, 2, 2)] * 2,
        (2, 2, 2, 3, 1, 5, math.nan, 1),
        (3, 3, 3, 2, 2, 5, None, math.inf),
        (4, 0, 9, 9, 9, 9, 9, 9),
    )
    expected = [
        ("centre_km", 2, -1.0, 1),
        ("total_area", 3, 1.0, 2),
        ("kitchen_area", 3, 0.5, 3),
        ("rooms", 3, -0.5, 4),
        ("built_year", 0, None, 5),
        ("ceiling_height", 1, None, 6),
        ("floor_no", 3, None, 7),
    ]
    check("listing_price_correlations", {schemas.PROPERTY_LISTINGS: listings}, expected)


def test_subscriber_monthly_bills(check):
    expected = [
        (1, date(2023, 2, 1), 1, 15, 1, 0, 10, 110),
        (1, date(2023, 3, 1), 1, 0, 0, 6, 4, 104),
    ]
    check("subscriber_monthly_bills", MOBILE_TABLES, expected)


def test_plan_revenue(check):
    expected = [
        (1, "small", 1, 2, 200, 10, 0, 4, 214, 107.0),
        (2, "unused", *[0] * 7, None),
    ]
    check("plan_revenue", MOBILE_TABLES, expected)


def test_taxi_hourly_features(check):
    orders = rows(
        "order_id ordered_at zone_id",
        *[(1, at("2023-01-30 00:00"), 7)] * 2,
        (2, at("2023-01-30 00:59"), 7),
        (3, at("2023-01-30 23:00"), 7),
        (4, at("2023-01-30 23:00"), None),
    )
    features_by_hour = {
        "2023-01-30 00:00": (2, 0, 1, None, None, None, None),
        "2023-01-30 01:00": (0, 1, 1, 2, None, None, None),
        "2023-01-30 23:00": (1, 23, 1, 0, None, None, None),
        "2023-01-31 00:00": (0, 0, 2, 1, 2, None, 3 / 24),
        "2023-01-31 23:00": (0, 23, 2, 0, 1, None, 1 / 24),
        "2023-02-06 00:00": (0, 0, 1, 0, 0, 2, 0.0),
        "2023-02-06 23:00": (0, 23, 1, 0, 0, 1, 0.0),
    }
    expected = [
        (7, moment(hour), *features) for hour, features in features_by_hour.items()
    ]
    nonzero_orders_filter = "greatest(orders, lag_1, lag_24, lag_168) > 0"
    check(
        "taxi_hourly_features",
        {schemas.TAXI_ORDERS: orders},
        expected,
        where=nonzero_orders_filter,
    )


def test_comment_tfidf(check):
    comments = rows("comment_id body", (1, "Да, да: b_2 x"), (2, "ДА"), (3, None))
    common_tfidf = 2 * (math.log(4 / 3) + 1)
    rare_tfidf = math.log(4 / 2) + 1
    l2_norm = math.hypot(common_tfidf, rare_tfidf)
    expected = [
        (1, "да", 2, 2, common_tfidf / l2_norm),
        (1, "b_2", 1, 1, rare_tfidf / l2_norm),
        (2, "да", 1, 2, 1.0),
    ]
    check("comment_tfidf", {schemas.SHOP_COMMENTS: comments}, expected)
