"""Reference SQL (DuckDB dialect) for the lift reports in :mod:`clickpath.plans.lifts`.

Matching is stated as a plain theta join of each request with every car of its
bank followed by ``row_number() = 1``, independent of the Spark plan's as-of
windows; the tests compare the two on small tables.
"""

from __future__ import annotations

CAR_STATES_CTE = """
cars AS (
  SELECT car_id,
    arg_max(bank_id, (reported_at, update_id)) AS bank_id,
    arg_max(floor, (reported_at, update_id)) AS floor,
    list_sort(list_distinct(arg_max(goal_floors, (reported_at, update_id)))) AS goal_floors,
    max(reported_at) AS reported_at,
    arg_max(update_id, (reported_at, update_id)) AS update_id
  FROM car_updates {where} GROUP BY car_id),
states AS (
  SELECT car_id, bank_id, floor, goal_floors,
    CAST(coalesce(list_min(goal_floors) - floor, 0) AS BIGINT) AS heading, reported_at, update_id
  FROM cars)"""

CAR_STATE_LATEST = "WITH " + CAR_STATES_CTE.format(where="") + " SELECT * FROM states"
CAR_STATE_AS_OF = (
    "WITH " + CAR_STATES_CTE.format(where="WHERE reported_at <= TIMESTAMP '2026-03-15 12:00:00'")
    + " SELECT * FROM states"
)

NORMALIZE_CAR_UPDATES = """
SELECT DISTINCT update_id, bank_id, car_id, floor, list_sort(list_distinct(goal_floors)) AS goal_floors, reported_at
FROM car_updates"""

_MATCH_CTE = (
    "WITH "
    + CAR_STATES_CTE.format(where="")
    + """,
req AS (SELECT DISTINCT * FROM pickup_requests),
cand AS (
  SELECT r.request_id, c.car_id, c.floor AS car_floor, abs(r.floor - c.floor) AS distance,
    row_number() OVER (PARTITION BY r.request_id ORDER BY abs(r.floor - c.floor), c.car_id) AS rn
  FROM req r JOIN states c ON c.bank_id = r.bank_id
  WHERE c.heading = 0
     OR (c.heading * sign(r.direction) > 0 AND (r.floor - c.floor) * sign(r.direction) >= 0)),
m AS (
  SELECT r.*, c.car_id, c.car_floor, c.distance
  FROM req r LEFT JOIN cand c ON c.request_id = r.request_id AND c.rn = 1)"""
)

NEAREST_CAR = _MATCH_CTE + " SELECT request_id, bank_id, car_id, distance FROM m WHERE car_id IS NOT NULL"
UNMATCHED_PICKUPS = (
    _MATCH_CTE + " SELECT request_id, bank_id, floor, direction, requested_at FROM m WHERE car_id IS NULL"
)
DISPATCH_ROUND = _MATCH_CTE + " SELECT request_id, bank_id, car_id, distance FROM m"

MERGED_GOAL_FLOORS = (
    _MATCH_CTE
    + """,
adds AS (
  SELECT car_id, floor + direction AS f FROM m WHERE car_id IS NOT NULL
  UNION ALL
  SELECT car_id, floor FROM m WHERE car_id IS NOT NULL AND (floor - car_floor) * sign(direction) > 0),
per AS (SELECT car_id, list(f) AS added FROM adds GROUP BY car_id),
cnt AS (SELECT car_id, count(*) AS assigned FROM m WHERE car_id IS NOT NULL GROUP BY car_id),
g AS (
  SELECT s.car_id, s.bank_id, s.floor,
    list_sort(list_distinct(list_concat(s.goal_floors, coalesce(per.added, [])))) AS goal_floors,
    coalesce(cnt.assigned, 0) AS assigned
  FROM states s LEFT JOIN per USING (car_id) LEFT JOIN cnt USING (car_id))
SELECT car_id, bank_id, floor, goal_floors, assigned,
  CAST(coalesce(list_min(goal_floors) - floor, 0) AS BIGINT) AS heading
FROM g"""
)

BANK_STATUS_SUMMARY = (
    _MATCH_CTE
    + """,
c AS (SELECT bank_id, count(*) AS cars, count(*) FILTER (WHERE heading = 0) AS idle_cars,
        count(*) FILTER (WHERE heading > 0) AS up_cars, count(*) FILTER (WHERE heading < 0) AS down_cars
      FROM states GROUP BY bank_id),
r AS (SELECT bank_id, count(*) AS requests, count(*) FILTER (WHERE car_id IS NULL) AS unserved
      FROM m GROUP BY bank_id)
SELECT coalesce(c.bank_id, r.bank_id) AS bank_id,
  coalesce(cars, 0) AS cars, coalesce(idle_cars, 0) AS idle_cars, coalesce(up_cars, 0) AS up_cars,
  coalesce(down_cars, 0) AS down_cars, coalesce(requests, 0) AS requests, coalesce(unserved, 0) AS unserved
FROM c FULL JOIN r ON c.bank_id = r.bank_id"""
)

ASOF_NEAREST_CAR = """
WITH rep AS (SELECT DISTINCT * FROM car_updates),
req AS (SELECT DISTINCT * FROM pickup_requests),
st AS (
  SELECT r.request_id, r.floor AS rf, r.direction, c.car_id,
    arg_max(c.floor, (c.reported_at, c.update_id)) AS cf,
    arg_max(c.goal_floors, (c.reported_at, c.update_id)) AS g
  FROM req r JOIN rep c ON c.bank_id = r.bank_id AND c.reported_at <= r.requested_at
  GROUP BY r.request_id, r.floor, r.direction, c.car_id),
h AS (SELECT *, coalesce(list_min(g) - cf, 0) AS heading FROM st),
e AS (
  SELECT request_id, car_id, abs(rf - cf) AS distance,
    row_number() OVER (PARTITION BY request_id ORDER BY abs(rf - cf), car_id) AS rn
  FROM h WHERE heading = 0 OR (heading * sign(direction) > 0 AND (rf - cf) * sign(direction) >= 0))
SELECT r.request_id, r.bank_id, e.car_id, e.distance
FROM req r LEFT JOIN e ON e.request_id = r.request_id AND e.rn = 1"""

CAR_REPORT_CADENCE = """
WITH r AS (SELECT DISTINCT * FROM car_updates),
g AS (
  SELECT car_id, bank_id, reported_at,
    epoch_us(reported_at) - epoch_us(lag(reported_at) OVER (PARTITION BY car_id ORDER BY reported_at)) AS gap_us
  FROM r)
SELECT car_id, max(bank_id) AS bank_id, count(*) AS reports, min(reported_at) AS first_report,
  max(reported_at) AS last_report, coalesce(CAST(floor(max(gap_us) / 1000000) AS BIGINT), 0) AS longest_gap_seconds
FROM g GROUP BY car_id"""

PICKUP_DEMAND = """
WITH r AS (SELECT DISTINCT * FROM pickup_requests)
SELECT bank_id, floor,
  CASE WHEN direction > 0 THEN 'up' WHEN direction < 0 THEN 'down' ELSE 'none' END AS way,
  count(*) AS requests, avg(abs(direction)) AS mean_trip,
  min(requested_at) AS first_request, max(requested_at) AS last_request
FROM r GROUP BY ALL"""

ADAPTED_NEAREST_CAR = """
WITH cars AS (
  SELECT s_suppkey AS car_id, s_nationkey AS bank, CAST(floor(s_acctbal / 100) AS BIGINT) AS floor,
    (s_suppkey % 3) - 1 AS heading
  FROM supplier WHERE s_nationkey IS NOT NULL AND s_acctbal IS NOT NULL),
req AS (
  SELECT c_custkey AS request_id, c_nationkey AS bank, CAST(floor(c_acctbal / 100) AS BIGINT) AS floor,
    (c_custkey % 7) - 3 AS direction
  FROM customer WHERE c_nationkey IS NOT NULL AND c_acctbal IS NOT NULL),
cand AS (
  SELECT r.request_id, c.car_id, abs(r.floor - c.floor) AS distance,
    row_number() OVER (PARTITION BY r.request_id ORDER BY abs(r.floor - c.floor), c.car_id) AS rn
  FROM req r JOIN cars c ON c.bank = r.bank
  WHERE c.heading = 0 OR (c.heading * sign(r.direction) > 0 AND (r.floor - c.floor) * sign(r.direction) >= 0))
SELECT request_id, car_id, distance FROM cand WHERE rn = 1"""

BANK_UTILIZATION = """
WITH r AS (SELECT DISTINCT ON (update_id) * FROM car_updates),
x AS (SELECT bank_id, coalesce(list_min(goal_floors) - floor, 0) AS heading, reported_at AS a,
             coalesce(lead(reported_at) OVER (PARTITION BY car_id ORDER BY reported_at, update_id),
                      (SELECT max(reported_at) FROM car_updates)) AS b FROM r),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS t FROM x),
p AS (SELECT bank_id, CAST(t AS DATE) AS day, heading,
             date_diff('microsecond', greatest(a, t), least(b, t + INTERVAL 1 DAY)) AS part FROM d)
SELECT bank_id, day,
       coalesce(sum(part) FILTER (WHERE heading = 0), 0) / 1e6 AS idle_seconds,
       coalesce(sum(part) FILTER (WHERE heading > 0), 0) / 1e6 AS up_seconds,
       coalesce(sum(part) FILTER (WHERE heading < 0), 0) / 1e6 AS down_seconds
FROM p WHERE part > 0 GROUP BY bank_id, day"""
