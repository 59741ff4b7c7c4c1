"""Matching requests takes few calls however many banks there are."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from clickpath.operators import lifts

START = datetime(2026, 3, 1)
REPORTS = "update_id long, bank_id long, car_id long, floor long, goal_floors array<long>, reported_at timestamp_ntz"
REQUESTS = "request_id long, bank_id long, floor long, direction long, requested_at timestamp_ntz"


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up reports and requests of thirty banks with three cars each."""
    rng = random.Random(5)
    at = lambda: START + timedelta(minutes=rng.randint(0, 600))
    cars = [(bank, 2**60 + 3 * bank + car) for bank in range(30) for car in range(3)]
    reports = [(i, *rng.choice(cars), rng.randint(0, 20), rng.sample(range(20), rng.randint(0, 2)), at()) for i in range(900)]
    requests = [(i, rng.randint(0, 31), rng.randint(0, 20), rng.randint(-5, 5), at()) for i in range(600)]
    return reports, requests, spark.createDataFrame(reports, REPORTS), spark.createDataFrame(requests, REQUESTS)


def nearest(reports, request):
    """The answer for one request, found by looking at every report."""
    number, bank, floor, direction, asked = request
    states = {}
    for update, of, car, at, goals, told in sorted(reports, key=lambda r: (r[5], r[0])):
        if of == bank and told <= asked:
            states[car] = (at, min(goals) - at if goals else 0)
    way = (direction > 0) - (direction < 0)
    fits = [(abs(floor - at), car) for car, (at, to) in states.items() if to == 0 or (to * way > 0 and (floor - at) * way >= 0)]
    distance, car = min(fits, default=(None, None))
    return number, bank, car, distance


@pytest.mark.parametrize(("span_rows", "batch"), [(50_000, 10_000), (50_000, 7), (10, 7)])
def test_spans_are_matched_together(spark, tables, span_rows, batch):
    reports, requests, log, asked = tables
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = lifts.asof_nearest_car(asked, log, span_rows)
        assert sorted(map(tuple, found.collect())) == [nearest(reports, r) for r in requests]
        assert "FlatMapGroups" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
