"""Small invented inputs covering session, band, ranking and matching edge cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickpath.operators import lifts, quality, stats
from clickpath.operators.companions import companions
from clickpath.operators.sessions import change_rule, gap_and_change_rule, gap_rule, sessionize

T0 = datetime(2026, 3, 1, 12, 0, 0)
EVENT_SCHEMA = "event_id bigint, user_id string, category string, product string, event_time timestamp_ntz"


def events(spark, rows):
    """rows: (event_id, user, category, product, seconds after T0)."""
    data = [(i, u, c, p, None if s is None else T0 + timedelta(seconds=s)) for i, u, c, p, s in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def ids(df, col="session_id"):
    return [r[col] for r in df.orderBy("event_id").collect()]


def test_category_change_splits_but_gap_rule_ignores_it(spark):
    ev = events(spark, [(1, "u", "A", "p", 0), (2, "u", "B", "p", 10), (3, "u", "A", "p", 20)])
    assert ids(sessionize(ev, gap_rule(5)).events()) == [1, 1, 1]
    assert ids(sessionize(ev, gap_and_change_rule(5, "category")).events()) == [1, 2, 3]


def test_exact_threshold(spark):
    ev = events(spark, [(1, "u", "A", "p", 0), (2, "u", "A", "p", 299), (3, "u", "A", "p", 599), (4, "u", "A", "p", 900)])
    assert ids(sessionize(ev, gap_rule(5)).events()) == [1, 1, 2, 3]
    assert ids(sessionize(ev, gap_and_change_rule(5, "category")).events()) == [1, 1, 1, 2]
    counts = sorted(r["event_count"] for r in sessionize(ev, gap_rule(5)).sessions().collect())
    assert counts == [1, 1, 2]


def test_ties_and_nulls_in_product_sessions(spark):
    ev = events(spark, [(3, "u", "c", "a", 10), (1, "u", "c", "a", 0), (2, "u", "c", "b", 10)])
    got = {r["event_id"]: r["session_id"] for r in sessionize(ev, change_rule("product")).events().collect()}
    assert got[1] == got[3] == 1 and got[2] == 2
    ev = events(spark, [(1, "u", "c", "a", 0), (2, "u", "c", None, 1), (3, "u", "c", None, 2), (4, "u", "c", "a", 3)])
    assert ids(sessionize(ev, change_rule("product")).events()) == [1, 2, 2, 3]


def test_null_user_first_then_code_point_order(spark):
    ev = events(spark, [(1, None, "c", "a", 0), (2, "u10", "c", "a", 0), (3, "u2", "c", "a", 0)])
    assert ids(sessionize(ev, gap_rule(5)).events()) == [1, 2, 3]


def test_missing_times_are_left_out(spark):
    ev = events(spark, [(1, "u", "c", "a", 0), (2, "u", "c", "a", None)])
    assert sessionize(ev, gap_rule(5)).events().count() == 1


def test_result_does_not_depend_on_chunk_size(spark):
    rnd = random.Random(7)
    rows, t = [], 0
    for i in range(400):
        t += rnd.choice([0, 1, 30, 299, 300, 301, 900, 5000])
        rows.append((i, rnd.choice(["a", "b", None]), rnd.choice(["x", "y"]), rnd.choice(["p", "q", None]), t))
    ev = events(spark, rows)
    for rule in (gap_rule(5), change_rule("product"), gap_and_change_rule(5, "category")):
        base = sorted(map(tuple, sessionize(ev, rule).events().collect()))
        for chunk, heavy in ((1, 0), (60, 0), (301, 130), (3600, 0)):  # 130: some users are cut into chunks, some aren't
            assert sorted(map(tuple, sessionize(ev, rule, chunk_seconds=chunk, heavy_rows=heavy).events().collect())) == base


def _facts(spark, rows, by="category"):
    return spark.createDataFrame(rows, f"session_no bigint, user_id string, {by} string, duration bigint")


def test_median_is_the_true_median(spark):
    f = _facts(
        spark,
        [(i, "u", c, d) for i, (c, d) in enumerate(
            [("a", 10), ("a", 10), ("a", 10), ("b", 10), ("b", 10), ("b", 20), ("c", 10), ("c", 10), ("c", 20),
             ("c", 30), ("d", 0), ("d", 0), ("e", 0), ("e", 10), ("e", 21)]
        )],
    )
    got = {r["category"]: r["median"] for r in stats.median_duration(f).collect()}
    assert got == {"a": 10.0, "b": 10.0, "c": 15.0, "e": 15.5}


def test_band_edges(spark):
    f = _facts(spark, [(1, "u1", "a", 59), (2, "u2", "a", 60), (3, "u3", "a", 299), (4, "u4", "a", 300)])
    bands = {r["user_id"]: r["band"] for r in stats.users_by_band(f).collect()}
    assert bands == {"u1": "lessMin", "u2": "minMax", "u3": "minMax", "u4": "grtrMax"}
    row = stats.user_counts_by_band(f).collect()[0]
    assert (row["less_min"], row["min_max"], row["grtr_max"]) == (1, 2, 1)
    with pytest.raises(ValueError):
        stats.users_by_band(f, 6, 5)


def test_top_products_keep_ties(spark):
    f = spark.createDataFrame(
        [(1, "x", "a", 50), (2, "x", "a", 50), (3, "x", "b", 40)],
        "session_no bigint, category string, product string, duration bigint",
    )
    got = sorted((r["product"], r["duration"]) for r in stats.top_longest(f, 2).collect())
    assert got == [("a", 50), ("a", 50)]
    totals = sorted((r["product"], r["total_seconds"]) for r in stats.top_by_total(f, 2).collect())
    assert totals == [("a", 100), ("b", 40)]
    f = spark.createDataFrame(
        [(1, "x", "a", 50), (2, "x", "b", 40), (3, "x", "c", 40), (4, "x", "d", 30)],
        "session_no bigint, category string, product string, duration bigint",
    )
    assert sorted(r["product"] for r in stats.top_longest(f, 2).collect()) == ["a", "b", "c"]


CAR_SCHEMA = "bank_id bigint, car_id bigint, floor bigint, heading bigint, goal_floors array<bigint>"
REQ_SCHEMA = "request_id bigint, bank_id bigint, floor bigint, direction bigint, requested_at timestamp_ntz"


def cars(spark, rows):
    out = []
    for bank, cid, floor, goals in rows:
        h = (min(goals) - floor) if goals else 0
        out.append((bank, cid, floor, h, goals))
    return spark.createDataFrame(out, CAR_SCHEMA)


def reqs(spark, rows):
    return spark.createDataFrame([(i, 1, f, d, T0) for i, f, d in rows], REQ_SCHEMA)


def test_idle_cars_serve_the_nearest_call(spark):
    # A 40-floor bank with three parked cars; calls beside, between and above them.
    c = cars(spark, [(1, 41, 0, []), (1, 42, 18, []), (1, 43, 36, [])])
    r = reqs(spark, [(1, 8, 12), (2, 10, -4), (3, 39, -39), (4, 18, 3)])
    got = {x["request_id"]: (x["car_id"], x["distance"]) for x in lifts.nearest_car(r, c).collect()}
    assert got == {1: (41, 8), 2: (42, 8), 3: (43, 3), 4: (42, 0)}


def test_travelling_car_takes_only_calls_on_its_way(spark):
    # Car 51 climbs from floor 12 to 30; car 52 is parked far below.
    c = cars(spark, [(1, 51, 12, [30]), (1, 52, 1, [])])
    r = reqs(spark, [(1, 15, 5), (2, 15, -5), (3, 11, 5)])
    got = {x["request_id"]: x["car_id"] for x in lifts.nearest_car(r, c).collect()}
    assert got == {1: 51, 2: 52, 3: 52}


def test_equally_near_cars_go_by_id(spark):
    c = cars(spark, [(1, 64, 20, []), (1, 63, 26, [])])
    assert [x["car_id"] for x in lifts.nearest_car(reqs(spark, [(1, 23, 2)]), c).collect()] == [63]


def test_calls_against_all_traffic_wait(spark):
    c = cars(spark, [(1, 71, 22, [2]), (1, 72, 14, [0, 6])])
    r = reqs(spark, [(1, 12, 9), (2, 25, -3), (3, 12, -9)])
    assert sorted(x["request_id"] for x in lifts.unmatched_requests(r, c).collect()) == [1, 2]


def test_goals_gain_pickup_and_destination_floors(spark):
    c = cars(spark, [(1, 81, 9, [17, 13]), (1, 82, 9, [])])
    m = spark.createDataFrame(
        [(1, 1, 11, 6, 81, 9), (2, 1, 13, 1, 81, 9)],
        "request_id bigint, bank_id bigint, floor bigint, direction bigint, car_id bigint, car_floor bigint",
    )
    got = {x["car_id"]: x["goal_floors"] for x in lifts.merge_stops(c, m).collect()}
    assert got == {81: [11, 13, 14, 17], 82: []}


def _brute_queue(car_rows, req_rows):
    """Sequential reference for queued dispatch: {request_id: (car, distance)}."""
    state = {}
    for bank, cid, floor, goals in car_rows:
        state.setdefault(bank, {})[cid] = [floor, set(goals)]
    out, blocked = {}, set()
    for rid, bank, floor, direction, t in sorted(req_rows, key=lambda r: (r[1], r[4], r[0])):
        s = (direction > 0) - (direction < 0)
        best = None
        if bank not in blocked:
            for cid, (cf, goals) in state.get(bank, {}).items():
                h = (min(goals) - cf) if goals else 0
                if h == 0 or (h * s > 0 and (floor - cf) * s >= 0):
                    cand = (abs(floor - cf), cid)
                    best = cand if best is None or cand < best else best
        if best is None:
            blocked.add(bank)
            out[rid] = (None, None)
            continue
        cf, goals = state[bank][best[1]]
        goals.add(floor + direction)
        if (floor - cf) * s > 0:
            goals.add(floor)
        out[rid] = (best[1], best[0])
    return out


def test_queued_dispatch_matches_sequential_reference(spark):
    rnd = random.Random(3)
    car_rows = [(b, b * 100 + i, rnd.randrange(0, 20), rnd.choice([[], [rnd.randrange(0, 20)]])) for b in (1, 2, 3)
                for i in range(4)]
    req_rows = [(i, rnd.choice([1, 2, 3, 4]), rnd.randrange(0, 20), rnd.randrange(-5, 6),
                 T0 + timedelta(seconds=rnd.randrange(0, 50))) for i in range(300)]
    got = {r["request_id"]: (r["car_id"], r["distance"])
           for r in lifts.queued_dispatch(spark.createDataFrame(req_rows, REQ_SCHEMA), cars(spark, car_rows)).collect()}
    assert got == _brute_queue(car_rows, req_rows)


def test_problem_tags(spark):
    rows = [(1, "u", "c", "p", T0, "view", T0), (1, "u", "c", "p", T0, "view", T0), (2, None, None, None, None, "x", T0)]
    df = spark.createDataFrame(
        rows, "event_id bigint, user_id string, category string, product string, event_time timestamp_ntz,"
        " event_type string, received_at timestamp_ntz"
    )
    tags = sorted((r["event_id"], r["problem"] or "") for r in quality.tag_problems(df).collect())
    assert tags == [(1, ""), (1, "repeat"), (2, "no_event_time")]


def test_empty_input_keeps_schema(spark):
    ev = events(spark, [])
    out = sessionize(ev, gap_rule(5)).events()
    assert out.count() == 0 and "session_start" in out.columns
    assert stats.median_duration(sessionize(ev, gap_rule(5)).facts(("category",))).count() == 0


def test_latest_state_as_of(spark):
    log = spark.createDataFrame(
        [(1, 1, 7, 1, [], T0 + timedelta(seconds=s)) for s in (1, 2, 3)],
        "update_id bigint, bank_id bigint, car_id bigint, floor bigint, goal_floors array<bigint>,"
        " reported_at timestamp_ntz",
    ).withColumn("update_id", F.monotonically_increasing_id())
    got = lifts.car_states(log, as_of=T0 + timedelta(seconds=2)).collect()
    assert [r["reported_at"] for r in got] == [T0 + timedelta(seconds=2)]


@pytest.mark.parametrize("span_rows", [3, 40])
def test_matches_as_of_a_moment_do_not_depend_on_the_span(spark, small_dir, span_rows):
    log, requests = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("car_updates", "pickup_requests"))
    whole = lifts.asof_nearest_car(requests, log)
    cut = lifts.asof_nearest_car(requests, log, span_rows=span_rows)
    assert cut.exceptAll(whole).count() == whole.exceptAll(cut).count() == 0 < whole.count()


def test_companions_of_a_long_session_are_counted_in_blocks(spark):
    rows = [("crawler", 1, f"p{i:02}") for i in range(30)] + [("u", 1, "p03"), ("u", 1, "p07"), ("u", 2, "p07"), (None, 1, "p03"), (None, 1, "p07"), (None, 2, None)]
    visits = spark.createDataFrame(rows, "user_id string, session_no long, product string")
    got = companions(visits, n=3, block_products=4).filter("product = 'p03'").orderBy("position").collect()
    assert [tuple(r)[1:] for r in got] == [("p07", 3, 1), ("p00", 1, 2), ("p01", 1, 3)]
