"""Shopper reports and bank utilization on small rows; all rows are made up for the tests."""

from datetime import date, datetime, timedelta

from clickpath.operators import lifts, shoppers

START = datetime(2026, 3, 2)  # a Monday
EVENTS = "event_id long, user_id string, category string, product string, event_time timestamp_ntz, event_type string"


def events(spark, *rows):
    return spark.createDataFrame([(i, *row[:3], row[3] and START + timedelta(minutes=row[3]), row[4]) for i, row in enumerate(rows)], EVENTS)


def test_funnel_needs_each_step_after_the_one_before(spark):
    found = shoppers.purchase_funnel(
        events(
            spark,
            *[("ann", None, "mug", 5, step) for step in ("purchase", "add to cart", "page open", "impression")],  # equal times count
            ("bob", None, "mug", 1, "page open"),
            ("bob", None, "mug", 2, "impression"),
            ("bob", None, "mug", 3, "add to cart"),
            ("cho", "toys", "kite", 1, "page open"),
        )
    )
    assert [tuple(r) for r in found.collect()] == [(None, 2, 1, 1, 1)]


def test_heavy_users_reach_either_limit(spark):
    rows = [("ann", None, None, minute, "impression") for minute in (1, 2, 3)] + [("bob", None, None, 1, "impression"), (None, None, None, 1, "impression")]
    clicks = events(spark, *rows, ("cho", None, None, None, "impression"))
    sessions = spark.createDataFrame([("ann",), ("bob",), ("bob",)], "user_id string")
    found = shoppers.heavy_users(clicks.union(clicks), sessions, min_clicks_per_day=3, min_sessions=2)
    assert sorted(map(tuple, found.collect())) == [("ann", 3, 3.0, 1, 6, 0.5), ("bob", 1, 1.0, 2, 2, 1 / 6)]


def test_bank_time_is_cut_at_midnight(spark):
    log = spark.createDataFrame(
        [
            (1, 7, 1, 4, [9], START + timedelta(hours=23)),
            (2, 7, 1, 9, [], START + timedelta(hours=25)),
            (3, 7, 2, 9, [2], START + timedelta(hours=26, seconds=0.5)),
        ],
        "update_id long, bank_id long, car_id long, floor long, goal_floors array<long>, reported_at timestamp_ntz",
    )
    found = lifts.bank_utilization(log.union(log)).orderBy("day").collect()
    assert [tuple(r) for r in found] == [(7, date(2026, 3, 2), 0.0, 3600.0, 0.0), (7, date(2026, 3, 3), 3600.5, 3600.0, 0.0)]
