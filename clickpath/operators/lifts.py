"""Lift-car state and pickup matching as table operators.

Cars report ``(bank, car, floor, goal floors, time)``; pickup requests carry a bank,
a floor and a signed trip length ``direction`` (destination = floor + direction).

* A car's **heading** is its lowest goal floor minus its floor, 0 without goals.
* A car is **eligible** for a request in its bank when it is idle (heading 0), or
  when, with ``s = sign(direction)``, ``heading * s > 0`` and
  ``(request floor - car floor) * s >= 0``: it already travels the request's way
  and has not passed it.  A request with direction 0 only takes idle cars.
* The **nearest** eligible car minimises ``|request floor - car floor|``; ties go to
  the lowest car id.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import heading, sign, sorted_set, unix_seconds_ntz

STATE_COLUMNS = ["car_id", "bank_id", "floor", "goal_floors", "heading", "reported_at", "update_id"]


def normalize_car_updates(log: DataFrame) -> DataFrame:
    """One row per update id with its goal floors as a sorted set."""
    return log.dropDuplicates(["update_id"]).withColumn("goal_floors", sorted_set(F.col("goal_floors")))


def latest_state(
    log: DataFrame,
    key: str,
    order_by: list[str],
    as_of: Column | None = None,
    as_of_col: str | None = None,
) -> DataFrame:
    """The last row per ``key`` by ``order_by``, optionally among rows with
    ``as_of_col <= as_of``.  Uses ``max_by`` so each task pre-aggregates."""
    rows = log if as_of is None else log.where(F.col(as_of_col or order_by[0]) <= as_of)
    others = [c for c in log.columns if c != key]
    last = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order_by)).alias("_s"))
    return last.select(key, *[F.col(f"_s.{c}").alias(c) for c in others])


def car_states(log: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Each car's last report by ``(reported_at, update_id)``, normalized, with heading.

    With ``as_of`` only reports made at or before it count.
    """
    if isinstance(as_of, datetime):
        as_of = as_of.isoformat(sep=" ")
    # Text cast to a zone-less timestamp does not depend on any time zone.
    cutoff = None if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    last = latest_state(log, "car_id", ["reported_at", "update_id"], cutoff, "reported_at")
    goals = sorted_set(F.col("goal_floors"))
    return last.select(
        "car_id",
        "bank_id",
        "floor",
        goals.alias("goal_floors"),
        heading(F.col("floor"), goals).alias("heading"),
        "reported_at",
        "update_id",
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (copies are identical)."""
    return requests.dropDuplicates(["request_id"])


def _best(*cands: Column) -> Column:
    """The least ``(distance, car_id)`` struct among non-null candidates."""
    return F.least(*cands)


def nearest_answers(request_keys: DataFrame, cars: DataFrame) -> DataFrame:
    """Nearest eligible car per distinct ``(bank_id, floor, s)`` request key.

    Cars are first reduced to the lowest car id per ``(bank, floor, heading sign)``;
    then one window per bank, ordered by floor, finds four candidates for each
    request key: the closest idle car at or below it, the closest idle car at or
    above it, the closest rising car at or below it (upward requests) and the
    closest falling car at or above it (downward requests).  Window partitions
    hold one row per floor and class, however many requests a bank gets.
    Returns ``bank_id, floor, s, car_id, car_floor, distance`` (null car when none).
    """
    car_keys = cars.groupBy("bank_id", "floor", sign(F.col("heading")).alias("cls")).agg(
        F.min("car_id").alias("car_id")
    )
    rows = car_keys.select(
        "bank_id", "floor", F.lit(0).alias("kind"), "cls", "car_id", F.lit(None).cast("long").alias("s")
    ).unionByName(
        request_keys.select(
            "bank_id",
            "floor",
            F.lit(1).alias("kind"),
            F.lit(None).cast("long").alias("cls"),
            F.lit(None).cast("long").alias("car_id"),
            "s",
        )
    )
    up = Window.partitionBy("bank_id").orderBy("floor").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = (
        Window.partitionBy("bank_id")
        .orderBy(F.col("floor").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_car = F.col("kind") == 0

    def below(cls: int) -> Column:
        key = F.struct(F.col("floor").alias("floor"), (-F.col("car_id")).alias("neg_id"))
        return F.max(F.when(is_car & (F.col("cls") == cls), key)).over(up)

    def above(cls: int) -> Column:
        key = F.struct(F.col("floor").alias("floor"), F.col("car_id").alias("car_id"))
        return F.min(F.when(is_car & (F.col("cls") == cls), key)).over(down)

    cand = (
        rows.withColumn("_ib", below(0))
        .withColumn("_rb", below(1))
        .withColumn("_ia", above(0))
        .withColumn("_fa", above(-1))
        .where(F.col("kind") == 1)
    )
    f = F.col("floor")

    def from_below(c: str) -> Column:
        return F.struct(
            (f - F.col(f"{c}.floor")).alias("distance"),
            (-F.col(f"{c}.neg_id")).alias("car_id"),
            F.col(f"{c}.floor").alias("car_floor"),
        )

    def from_above(c: str) -> Column:
        return F.struct(
            (F.col(f"{c}.floor") - f).alias("distance"),
            F.col(f"{c}.car_id").alias("car_id"),
            F.col(f"{c}.floor").alias("car_floor"),
        )

    best = _best(
        F.when(F.col("_ib").isNotNull(), from_below("_ib")),
        F.when(F.col("_ia").isNotNull(), from_above("_ia")),
        F.when((F.col("s") > 0) & F.col("_rb").isNotNull(), from_below("_rb")),
        F.when((F.col("s") < 0) & F.col("_fa").isNotNull(), from_above("_fa")),
    )
    return cand.select(
        "bank_id",
        "floor",
        "s",
        best["car_id"].alias("car_id"),
        best["car_floor"].alias("car_floor"),
        best["distance"].alias("distance"),
    )


def match_requests(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Every distinct request with its nearest eligible car (null when none).

    Columns: the request's columns plus ``car_id``, ``car_floor``, ``distance``.
    Requests are judged alone against one snapshot of ``cars``
    (``bank_id, car_id, floor, heading``).
    """
    reqs = distinct_requests(requests).withColumn("s", sign(F.col("direction")))
    keys = reqs.select("bank_id", "floor", "s").distinct()
    answers = nearest_answers(keys, cars)
    return reqs.join(answers, on=["bank_id", "floor", "s"], how="left")


def nearest_car(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """``request_id, bank_id, car_id, distance`` for requests with an eligible car."""
    return match_requests(requests, cars).where(F.col("car_id").isNotNull()).select(
        "request_id", "bank_id", "car_id", "distance"
    )


def unmatched_requests(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Distinct requests no car is eligible for, with their own columns."""
    return match_requests(requests, cars).where(F.col("car_id").isNull()).select(
        "request_id", "bank_id", "floor", "direction", "requested_at"
    )


def added_floors(matches: DataFrame) -> DataFrame:
    """Floors each assignment adds to its car: ``car_id, added``.

    The destination ``floor + direction`` always; the pickup floor only when the
    car must move toward it first, i.e. ``(pickup - car floor) * s > 0``.
    """
    s = sign(F.col("direction"))
    dest = F.array(F.col("floor") + F.col("direction"))
    with_pickup = F.when(
        (F.col("floor") - F.col("car_floor")) * s > 0, F.array_union(dest, F.array(F.col("floor")))
    ).otherwise(dest)
    return matches.where(F.col("car_id").isNotNull()).select("car_id", F.explode(with_pickup).alias("added"))


def merge_stops(cars: DataFrame, matches: DataFrame) -> DataFrame:
    """Each car's goals after adding its assigned requests' floors.

    ``car_id, bank_id, floor, goal_floors, assigned, heading``; a car without
    assignments keeps its goals (empty stays empty).
    """
    adds = added_floors(matches).groupBy("car_id").agg(F.collect_set("added").alias("_add"))
    counts = matches.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(F.count(F.lit(1)).alias("assigned"))
    merged = cars.join(adds, on="car_id", how="left").join(counts, on="car_id", how="left")
    goals = sorted_set(F.concat(F.col("goal_floors"), F.coalesce(F.col("_add"), F.array().cast("array<bigint>"))))
    return merged.select(
        "car_id",
        "bank_id",
        "floor",
        goals.alias("goal_floors"),
        F.coalesce(F.col("assigned"), F.lit(0)).cast("long").alias("assigned"),
        heading(F.col("floor"), goals).alias("heading"),
    )


def bank_status(cars: DataFrame, matches: DataFrame) -> DataFrame:
    """Per bank: cars idle, rising and falling; distinct and unserved requests."""
    c = cars.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("cars"),
        F.count_if(F.col("heading") == 0).alias("idle_cars"),
        F.count_if(F.col("heading") > 0).alias("up_cars"),
        F.count_if(F.col("heading") < 0).alias("down_cars"),
    )
    r = matches.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("car_id").isNull()).alias("unserved")
    )
    out = c.join(r, on="bank_id", how="full")
    return out.select(
        "bank_id",
        *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in
          ["cars", "idle_cars", "up_cars", "down_cars", "requests", "unserved"]],
    )


def report_cadence(log: DataFrame) -> DataFrame:
    """Per car: bank, distinct reports, first and last report, longest silence (s)."""
    from clickpath.operators.sessions import consecutive_gaps

    reports = log.dropDuplicates(["update_id"])
    per_car = reports.groupBy("car_id").agg(
        F.max("bank_id").alias("bank_id"),
        F.count(F.lit(1)).alias("reports"),
        F.min("reported_at").alias("first_report"),
        F.max("reported_at").alias("last_report"),
    )
    gaps = consecutive_gaps(reports, user="car_id", time="reported_at", tie_breakers=("update_id",))
    longest = gaps.groupBy("car_id").agg(F.max("gap_seconds").alias("longest_gap_seconds"))
    return per_car.join(longest, on="car_id", how="left").select(
        "car_id",
        "bank_id",
        "reports",
        "first_report",
        "last_report",
        F.coalesce(F.col("longest_gap_seconds"), F.lit(0)).cast("long").alias("longest_gap_seconds"),
    )


def bank_utilization(log: DataFrame) -> DataFrame:
    """Per bank and day, the seconds its cars stood idle, headed up and headed down.

    A car keeps a reported state until its next report, the last one until the latest
    report of any car.  Reports are put in order within each car and hour; only
    an hour's last report looks for the next hour that has any.  Returns ``bank_id,
    day, idle_seconds, up_seconds, down_seconds``.
    """
    goals = sorted_set(F.col("goal_floors"))
    states = log.select(
        "car_id",
        "bank_id",
        "update_id",
        "reported_at",
        sign(heading(F.col("floor"), goals)).alias("way"),
        F.floor(unix_seconds_ntz("reported_at") / 3600).alias("hour"),
    )
    in_hour = Window.partitionBy("car_id", "hour")
    states = states.withColumn("until", F.lead("reported_at").over(in_hour.orderBy("reported_at", "update_id"))).withColumn(
        "first", F.min("reported_at").over(in_hour)
    )
    next_hour = F.lead("first").over(Window.partitionBy("car_id").orderBy("hour"))
    end = log.agg(F.max("reported_at")).scalar()
    last = states.where(F.col("until").isNull()).withColumn("until", F.coalesce(next_hour, end))
    spans = states.where(F.col("until").isNotNull()).unionByName(last).where(F.col("until") > F.col("reported_at"))
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("reported_at"), F.to_date("until"))))
    midnight = F.col("day").cast("timestamp_ntz")
    part = F.timestamp_diff(
        "MICROSECOND", F.greatest("reported_at", midnight), F.least("until", midnight + F.expr("INTERVAL 1 DAY"))
    )
    seconds = lambda way: (F.sum(F.when(F.col("way") == way, F.col("part")).otherwise(0)) / 1_000_000).cast("double")
    return (
        days.withColumn("part", part)
        .where(F.col("part") > 0)
        .groupBy("bank_id", "day")
        .agg(seconds(0).alias("idle_seconds"), seconds(1).alias("up_seconds"), seconds(-1).alias("down_seconds"))
    )


def pickup_demand(requests: DataFrame) -> DataFrame:
    """Per bank, floor and way (up, down, none): requests, mean trip, first and last."""
    way = F.when(F.col("direction") > 0, "up").when(F.col("direction") < 0, "down").otherwise("none")
    return (
        distinct_requests(requests)
        .withColumn("way", way)
        .groupBy("bank_id", "floor", "way")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg(F.abs(F.col("direction"))).cast("double").alias("mean_trip"),
            F.min("requested_at").alias("first_request"),
            F.max("requested_at").alias("last_request"),
        )
    )


# -- queues and moments ---------------------------------------------------------------
def _queue_pass():
    """The per-partition function that serves sorted queues.

    It is built inside this factory so that it is shipped to the Python workers by
    value, with no import of this package needed there.
    """

    def eligible_nearest(cars: dict, floor: int, direction: int):
        """Nearest eligible ``(distance, car_id)`` among ``{car_id: (floor, heading)}``."""
        s = (direction > 0) - (direction < 0)
        best = None
        for cid, (cf, hd) in cars.items():
            if hd == 0 or (hd * s > 0 and (floor - cf) * s >= 0):
                cand = (abs(floor - cf), cid)
                if best is None or cand < best:
                    best = cand
        return best

    def queue_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Serve each bank's queue in order; rows arrive sorted by bank, kind, time, id."""
        bank = None
        cars: dict = {}
        goals: dict = {}
        blocked = False
        pos = 0
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                if r.bank_id != bank:
                    bank, cars, goals, blocked, pos = r.bank_id, {}, {}, False, 0
                if r.kind == 0:
                    g = set(int(x) for x in r.goals)
                    goals[r.car_id] = g
                    cars[r.car_id] = (int(r.floor), (min(g) - int(r.floor)) if g else 0)
                    continue
                pos += 1
                choice = None if blocked else eligible_nearest(cars, int(r.floor), int(r.direction))
                if choice is None:
                    blocked = True
                    out.append((r.id, r.bank_id, pos, None, None))
                    continue
                dist, cid = choice
                cf = cars[cid][0]
                s = (r.direction > 0) - (r.direction < 0)
                goals[cid].add(int(r.floor + r.direction))
                if (r.floor - cf) * s > 0:
                    goals[cid].add(int(r.floor))
                cars[cid] = (cf, min(goals[cid]) - cf)
                out.append((r.id, r.bank_id, pos, cid, dist))
            yield pd.DataFrame(out, columns=["request_id", "bank_id", "queue_pos", "car_id", "distance"]).astype(
                {"request_id": "int64", "bank_id": "int64", "queue_pos": "int64", "car_id": "Int64", "distance": "Int64"}
            )

    return queue_pass


def queued_dispatch(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Serve each bank's queue in request order, each assignment changing its car.

    Requests are ordered by ``requested_at`` then ``request_id`` and numbered
    ``queue_pos`` per bank.  A chosen car gains the request's floors (as in
    :func:`merge_stops`), which changes its heading for later requests; the first
    request without an eligible car blocks the rest of its bank's queue.

    The order makes each bank one sequential scan.  Spark hash-partitions by bank
    and sorts within partitions; a Pandas iterator then streams the sorted rows,
    holding only the current bank's cars in memory.
    """
    reqs = distinct_requests(requests)
    rows = cars.select(
        "bank_id",
        F.lit(0).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("t"),
        F.col("car_id").alias("id"),
        "car_id",
        "floor",
        F.lit(None).cast("long").alias("direction"),
        "heading",
        F.col("goal_floors").alias("goals"),
    ).unionByName(
        reqs.select(
            "bank_id",
            F.lit(1).alias("kind"),
            F.col("requested_at").alias("t"),
            F.col("request_id").alias("id"),
            F.lit(None).cast("long").alias("car_id"),
            "floor",
            "direction",
            F.lit(None).cast("long").alias("heading"),
            F.array().cast("array<bigint>").alias("goals"),
        )
    )
    ordered = rows.repartition("bank_id").sortWithinPartitions("bank_id", "kind", "t", "id")
    queue_pass = _queue_pass()
    return ordered.mapInPandas(queue_pass, "request_id long, bank_id long, queue_pos long, car_id long, distance long")


#: Reports and requests of a bank that one task matches at once.
SPAN_ROWS = 50_000


def bank_spans(rows: DataFrame, span_rows: int = SPAN_ROWS) -> DataFrame:
    """Each bank's minutes (``bank_id, minute``) dealt to ``span``s, numbered in time order from 0.

    A span holds about ``span_rows`` of ``rows`` (``bank_id, t``), so a busy bank gets many
    short ones and a quiet bank a single one.
    """
    minutes = rows.groupBy("bank_id", _minute(F.col("t")).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("bank_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return minutes.select(
        "bank_id", "minute", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / span_rows).cast("long").alias("span")
    )


def _minute(t: Column) -> Column:
    return F.floor(unix_seconds_ntz(t) / 60).cast("long")


def _match_spans():
    """The function that matches each bank's requests span by span; shipped by value, as above.

    Rows come sorted by bank and span, reports before requests and reports by car and time.
    """

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        none = np.iinfo(np.int64).max

        def matched(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
            kind, t, cars = rows["kind"].to_numpy(), rows["t"].to_numpy(), rows["car_id"].to_numpy(np.int64)
            floors, headings = rows["floor"].to_numpy(np.int64), rows["heading"].to_numpy(np.int64)
            ways = np.sign(rows["direction"].to_numpy(np.int64))
            best, chosen = np.full(len(rows), none), np.full(len(rows), -1)
            for start, stop in zip(edges[:-1], edges[1:]):
                split = start + np.searchsorted(kind[start:stop], 1)
                if split == start or split == stop:
                    continue
                asked, floor, way = t[split:stop], floors[split:stop], ways[split:stop]
                changes = start + 1 + np.flatnonzero(cars[start + 1 : split] != cars[start : split - 1])
                for begin, end in zip([start, *changes], [*changes, split]):  # cars in ascending order, so ties keep the lowest
                    last = begin + np.searchsorted(t[begin:end], asked, side="right") - 1
                    at, heading = floors[last], headings[last]
                    eligible = (last >= begin) & ((heading == 0) | ((heading * way > 0) & ((floor - at) * way >= 0)))
                    distance = np.where(eligible, np.abs(floor - at), none)
                    closer = distance < best[split:stop]
                    best[split:stop][closer], chosen[split:stop][closer] = distance[closer], begin
            asks = kind == 1
            answer = rows.loc[asks, ["id", "bank_id"]].set_axis(["request_id", "bank_id"], axis=1).reset_index(drop=True)
            best, chosen = best[asks], chosen[asks]
            answer["car_id"] = pd.arrays.IntegerArray(cars[chosen], chosen < 0)
            answer["distance"] = pd.arrays.IntegerArray(best, chosen < 0)
            return answer

        waiting = []  # rows of the last span seen, which may go on in the next batch
        for batch in batches:
            keys = batch[["bank_id", "span"]].to_numpy()
            if not len(keys):
                continue
            starts = 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if waiting and (waiting[-1][["bank_id", "span"]].to_numpy()[-1] != keys[0]).any():
                starts = np.concatenate([[0], starts])
            if not len(starts):
                waiting.append(batch)
                continue
            before = sum(map(len, waiting))
            whole = pd.concat([*waiting, batch.iloc[: starts[-1]]], ignore_index=True)
            yield matched(whole, np.concatenate([[0], before + starts]))
            waiting = [batch.iloc[starts[-1] :]]
        if waiting:
            whole = pd.concat(waiting, ignore_index=True)
            yield matched(whole, np.array([0, len(whole)]))

    return match


def asof_nearest_car(requests: DataFrame, log: DataFrame, span_rows: int = SPAN_ROWS) -> DataFrame:
    """Nearest eligible car per request, each car as last reported at or before
    the request time (greatest ``(reported_at, update_id)``).

    Each bank's time is cut into spans of about ``span_rows`` rows.  A car's last state
    before a span is carried into it, so spans are matched independently of each other.
    Returns ``request_id, bank_id, car_id, distance``, the car null when none is eligible.
    """
    reports = log.dropDuplicates(["update_id"])
    rep = reports.select(
        "bank_id",
        F.lit(0).alias("kind"),
        F.col("reported_at").alias("t"),
        F.col("update_id").alias("id"),
        "car_id",
        "floor",
        F.lit(0).cast("long").alias("direction"),
        heading(F.col("floor"), sorted_set(F.col("goal_floors"))).alias("heading"),
    )
    req = distinct_requests(requests).select(
        "bank_id",
        F.lit(1).alias("kind"),
        F.col("requested_at").alias("t"),
        F.col("request_id").alias("id"),
        F.lit(0).cast("long").alias("car_id"),
        "floor",
        "direction",
        F.lit(0).cast("long").alias("heading"),
    )
    rows = rep.unionByName(req).withColumn("minute", _minute(F.col("t")))
    rows = rows.join(bank_spans(rows, span_rows), on=["bank_id", "minute"]).drop("minute")

    # A car's last report of a span holds for every span up to the next one in which it reports.
    last = rows.where(F.col("kind") == 0).groupBy("bank_id", "car_id", "span").agg(
        F.max_by(F.struct("t", "id", "floor", "heading"), F.struct("t", "id")).alias("state")
    )
    spans = rows.groupBy("bank_id").agg(F.max("span").alias("last_span"))
    following = F.lead("span").over(Window.partitionBy("bank_id", "car_id").orderBy("span"))
    until = last.withColumn("following", following).join(spans, on="bank_id").withColumn("until", F.coalesce("following", "last_span"))
    carried = until.where(F.col("until") > F.col("span")).select(
        "bank_id",
        "car_id",
        "state.*",
        F.explode(F.sequence(F.col("span") + 1, F.col("until"))).alias("span"),
        F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("direction"),
    )
    dealt = rows.unionByName(carried).repartition("bank_id", "span")
    ordered = dealt.sortWithinPartitions("bank_id", "span", "kind", "car_id", "t", "id")
    return ordered.mapInPandas(_match_spans(), "request_id long, bank_id long, car_id long, distance long")
