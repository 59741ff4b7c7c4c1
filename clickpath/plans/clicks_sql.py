"""Reference SQL (DuckDB dialect) for the click-event reports in :mod:`clickpath.plans.clicks`.

Each constant states what a report returns, over the tables registered as views
under their own names.  They number sessions with one global running sum in a
single ordered pass, a formulation independent of the chunked Spark plan, and are
used by the tests to check the Spark queries on small tables.
"""

from __future__ import annotations


def _sessions(split: str, order: str, events: str = "page_events") -> str:
    """CTE ``s``: every event with a timed row, its global ``session_id``, per-user
    ``session_no`` and session bounds; ``split`` decides a boundary given the
    previous row's ``prev_time`` and ``prev_category``/``prev_product``."""
    return f"""
ev AS (SELECT * FROM {events} WHERE event_time IS NOT NULL),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY {order}) AS rn,
    lag(event_time) OVER (PARTITION BY user_id ORDER BY {order}) AS prev_time,
    lag(category) OVER (PARTITION BY user_id ORDER BY {order}) AS prev_category,
    lag(product) OVER (PARTITION BY user_id ORDER BY {order}) AS prev_product
  FROM ev),
f AS (SELECT *, CASE WHEN rn = 1 OR ({split}) THEN 1 ELSE 0 END AS starts FROM o),
g AS (
  SELECT *,
    sum(starts) OVER (ORDER BY user_id NULLS FIRST, rn ROWS UNBOUNDED PRECEDING) AS session_id,
    sum(starts) OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS session_no
  FROM f),
s AS (
  SELECT *,
    min(event_time) OVER (PARTITION BY session_id) AS session_start,
    max(event_time) OVER (PARTITION BY session_id) AS session_end,
    CAST(date_diff('second', min(event_time) OVER (PARTITION BY session_id),
                   max(event_time) OVER (PARTITION BY session_id)) AS BIGINT) AS duration
  FROM g)"""


GAP_SPLIT = "date_diff('second', prev_time, event_time) >= 300"
GAP_ORDER = "event_time, event_id"
PRODUCT_SPLIT = "prev_product IS DISTINCT FROM product"
PRODUCT_ORDER = "event_time, product NULLS FIRST, event_id"
CATEGORY_SPLIT = "date_diff('second', prev_time, event_time) > 300 OR prev_category IS DISTINCT FROM category"
CATEGORY_ORDER = "event_time, category NULLS FIRST, event_id"

GAP_SESSIONS_CTE = _sessions(GAP_SPLIT, GAP_ORDER)
PRODUCT_SESSIONS_CTE = _sessions(PRODUCT_SPLIT, PRODUCT_ORDER)
CATEGORY_SESSIONS_CTE = _sessions(CATEGORY_SPLIT, CATEGORY_ORDER)

_EVENT_COLS = (
    "event_id, event_time, event_type, category, user_id, product, "
    "CAST(session_id AS BIGINT) AS session_id, session_start, session_end"
)

SESSIONIZED_EVENTS = f"WITH {GAP_SESSIONS_CTE} SELECT {_EVENT_COLS} FROM s"
PRODUCT_SESSIONIZED_EVENTS = f"WITH {PRODUCT_SESSIONS_CTE} SELECT {_EVENT_COLS} FROM s"
CATEGORY_SESSIONIZED_EVENTS = f"WITH {CATEGORY_SESSIONS_CTE} SELECT {_EVENT_COLS} FROM s"

SESSIONS_BY_DATE = (
    f"WITH {GAP_SESSIONS_CTE} SELECT {_EVENT_COLS}, CAST(session_start AS DATE) AS session_date FROM s"
)

GAP_SESSIONS_PER_USER = f"""WITH {GAP_SESSIONS_CTE}
SELECT event_id, user_id, event_time, category, product, event_type,
       CAST(session_no AS BIGINT) AS session_no, session_start, session_end FROM s"""

AGGREGATED_SESSIONS = f"""WITH {GAP_SESSIONS_CTE}
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count
FROM s GROUP BY session_id, user_id"""


def _facts(cte: str, by: str) -> str:
    return f"""WITH {cte},
facts AS (SELECT DISTINCT session_id, user_id, {by}, duration, session_start FROM s)"""


SESSION_DURATIONS = f"""{_facts(GAP_SESSIONS_CTE, 'category')}
SELECT CAST(session_id AS BIGINT) AS session_id, category, user_id, duration FROM facts"""

LATEST_USER_EVENT = """
SELECT user_id, event_id, category, product, event_time, event_type, received_at
FROM page_events WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1"""


def _median(cte: str) -> str:
    return f"""{_facts(cte, 'category')}
SELECT category, CAST(median(duration) AS DOUBLE) AS median FROM facts WHERE duration > 0 GROUP BY category"""


MEDIAN_DURATION = _median(GAP_SESSIONS_CTE)
MEDIAN_DURATION_PRODUCT_SESSIONS = _median(PRODUCT_SESSIONS_CTE)
MEDIAN_DURATION_CATEGORY_SESSIONS = _median(CATEGORY_SESSIONS_CTE)

_BAND = "CASE WHEN duration < 60 THEN 'lessMin' WHEN duration < 300 THEN 'minMax' ELSE 'grtrMax' END"

USERS_BY_BAND = f"""{_facts(GAP_SESSIONS_CTE, 'category')}
SELECT DISTINCT {_BAND} AS band, category, user_id FROM facts"""


def _band_counts(cte: str) -> str:
    return f"""{_facts(cte, 'category')},
b AS (SELECT DISTINCT {_BAND} AS band, category, user_id FROM facts)
SELECT category,
  count(*) FILTER (WHERE band = 'lessMin') AS less_min,
  count(*) FILTER (WHERE band = 'minMax') AS min_max,
  count(*) FILTER (WHERE band = 'grtrMax') AS grtr_max
FROM b GROUP BY category"""


USER_COUNTS_BY_BAND = _band_counts(GAP_SESSIONS_CTE)
USER_COUNTS_BY_BAND_CATEGORY_SESSIONS = _band_counts(CATEGORY_SESSIONS_CTE)


def _top_longest(cte: str, n: int = 10) -> str:
    return f"""{_facts(cte, 'category, product')},
kept AS (
  SELECT category, product, duration,
    max(duration) OVER (PARTITION BY category, product) AS longest
  FROM facts),
ranked AS (
  SELECT category, product, duration,
    rank() OVER (PARTITION BY category ORDER BY duration DESC) AS rk
  FROM kept WHERE duration = longest)
SELECT category, product, duration FROM ranked WHERE rk <= {n}"""


TOP_PRODUCTS = _top_longest(GAP_SESSIONS_CTE)
TOP_PRODUCTS_PRODUCT_SESSIONS = _top_longest(PRODUCT_SESSIONS_CTE)

TOP_PRODUCTS_TOTAL = f"""{_facts(PRODUCT_SESSIONS_CTE, 'category, product')},
t AS (SELECT category, product, CAST(sum(duration) AS BIGINT) AS total_seconds FROM facts GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY total_seconds DESC) AS rk FROM t)
SELECT category, product, total_seconds FROM r WHERE rk <= 10"""

TOP_USERS_BY_TIME = f"""{_facts(GAP_SESSIONS_CTE, 'category')},
t AS (SELECT category, user_id, CAST(sum(duration) AS BIGINT) AS total_seconds, count(*) AS sessions
      FROM facts GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY total_seconds DESC) AS rk FROM t)
SELECT category, user_id, total_seconds, sessions FROM r WHERE rk <= 10"""

USER_SESSION_SUMMARY = f"""WITH {GAP_SESSIONS_CTE},
ss AS (SELECT session_id, user_id, min(session_start) AS st, max(session_end) AS en, max(duration) AS d,
              count(*) AS n FROM s GROUP BY session_id, user_id)
SELECT user_id, count(*) AS sessions, CAST(sum(d) AS BIGINT) AS total_seconds, max(d) AS longest_seconds,
       CAST(sum(n) AS BIGINT) AS events, min(st) AS first_seen, max(en) AS last_seen
FROM ss GROUP BY user_id"""

CATEGORY_SESSION_SUMMARY = f"""{_facts(GAP_SESSIONS_CTE, 'category')}
SELECT category, count(*) AS sessions,
  count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
  CAST(sum(duration) AS BIGINT) AS total_seconds,
  CAST(sum(duration) AS DOUBLE) / count(*) AS mean_seconds,
  count(*) FILTER (WHERE duration = 0) AS zero_sessions
FROM facts GROUP BY category"""

SESSION_LENGTH_HISTOGRAM = f"""{_facts(GAP_SESSIONS_CTE, 'category')}
SELECT category, CAST(floor(duration / 60) AS BIGINT) AS minutes, count(*) AS sessions
FROM facts GROUP BY ALL"""

DAILY_CATEGORY_SESSIONS = f"""{_facts(GAP_SESSIONS_CTE, 'category')}
SELECT CAST(session_start AS DATE) AS day, category, count(*) AS sessions,
  count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
  CAST(sum(duration) AS BIGINT) AS total_seconds
FROM facts GROUP BY ALL"""

SESSION_CONVERSION = f"""WITH {GAP_SESSIONS_CTE},
c AS (SELECT session_id, category, bool_or(coalesce(event_type = 'purchase', false)) AS conv
      FROM s GROUP BY session_id, category)
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE conv) AS purchases,
  CAST(count(*) FILTER (WHERE conv) AS DOUBLE) / count(*) AS rate
FROM c GROUP BY category"""

MULTI_CATEGORY_SESSIONS = f"""WITH {GAP_SESSIONS_CTE},
c AS (SELECT DISTINCT session_id, category FROM s WHERE category IS NOT NULL)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS sessions
FROM c a JOIN c b ON a.session_id = b.session_id AND a.category < b.category
GROUP BY ALL"""

PRODUCT_REVISITS = f"""WITH {PRODUCT_SESSIONS_CTE},
p AS (SELECT DISTINCT session_id, user_id, product, duration FROM s)
SELECT user_id, product, count(*) AS visits, CAST(sum(duration) AS BIGINT) AS seconds FROM p GROUP BY ALL"""

ACTIVE_SESSIONS_BY_HOUR = f"""WITH {GAP_SESSIONS_CTE},
ss AS (SELECT DISTINCT session_id, user_id, session_start, session_end FROM s),
h AS (SELECT session_id, user_id,
        unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end),
                               INTERVAL 1 HOUR)) AS hour FROM ss)
SELECT CAST(hour AS TIMESTAMP) AS hour, count(*) AS sessions,
  count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users
FROM h GROUP BY hour"""

SESSION_GAP_HISTOGRAM = """
WITH g AS (
  SELECT user_id,
    date_diff('second', lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id),
              event_time) AS gap
  FROM page_events WHERE event_time IS NOT NULL)
SELECT CAST(floor(gap / 60) AS BIGINT) AS gap_minutes, count(*) AS gaps,
  count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users
FROM g WHERE gap IS NOT NULL GROUP BY ALL"""

LATE_EVENT_REPORT = """
WITH d AS (
  SELECT CAST(event_time AS DATE) AS day,
    CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay
  FROM page_events WHERE event_time IS NOT NULL)
SELECT day, count(*) AS events, count(*) FILTER (WHERE delay > 600) AS late_10m,
  count(*) FILTER (WHERE delay > 3600) AS late_1h, max(delay) AS max_delay_seconds
FROM d GROUP BY day"""

VALIDATE_PAGE_EVENTS = """
SELECT event_id, user_id, category, product, event_time, event_type, received_at,
  CASE WHEN event_time IS NULL THEN 'no_event_time'
       WHEN row_number() OVER (PARTITION BY event_id ORDER BY received_at) > 1 THEN 'repeat' END AS problem
FROM page_events"""

DEDUP_PAGE_EVENTS = "SELECT DISTINCT * FROM page_events"

CATEGORY_VARIANTS = """
WITH r AS (SELECT category, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS folded, count(*) AS rows
           FROM page_events WHERE category IS NOT NULL GROUP BY category)
SELECT category, folded, rows FROM r
WHERE folded IN (SELECT folded FROM r GROUP BY folded HAVING count(*) >= 2)"""

PRODUCT_CATEGORY_CONFLICTS = """
WITH p AS (SELECT product, category, count(*) AS rows FROM page_events
           WHERE product IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
n AS (SELECT product, count(*) AS categories FROM p GROUP BY product HAVING count(*) >= 2)
SELECT p.product, p.category, p.rows, n.categories FROM p JOIN n USING (product)"""

ADAPTED_MEDIAN_DURATION = """
WITH a AS (
  SELECT e.event_id, e.user_id,
    CAST(date_trunc('second', e.ts) AS TIMESTAMP) AS event_time,
    p.p_type AS category
  FROM events e
  LEFT JOIN part p ON p.p_partkey = TRY_CAST(json_extract(e.props, '$.k') AS BIGINT)
    AND json_type(json_extract(e.props, '$.k')) IN ('BIGINT', 'UBIGINT')
  WHERE e.ts IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS rn,
        lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev_time FROM a),
f AS (SELECT *, CASE WHEN rn = 1 OR date_diff('second', prev_time, event_time) >= 43200 THEN 1 ELSE 0 END AS st
      FROM o),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sno FROM f),
s AS (SELECT user_id, sno, category,
        date_diff('second', min(event_time) OVER (PARTITION BY user_id, sno),
                  max(event_time) OVER (PARTITION BY user_id, sno)) AS duration FROM g),
facts AS (SELECT DISTINCT user_id, sno, category, duration FROM s)
SELECT category, CAST(median(duration) AS DOUBLE) AS median FROM facts WHERE duration > 0 GROUP BY category"""

LATE_EVENTS = """
WITH t AS (SELECT * FROM page_events WHERE event_time IS NOT NULL),
a AS (SELECT received_at, max(event_time) AS m FROM t GROUP BY received_at),
k AS (SELECT received_at,
        max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL 10 MINUTE AS mark FROM a)
SELECT t.event_id, t.user_id, t.event_time, t.received_at, k.mark,
  CAST(floor((epoch_us(k.mark) - epoch_us(t.event_time)) / 1000000) AS BIGINT) AS behind_seconds
FROM t JOIN k USING (received_at) WHERE t.event_time < k.mark"""

PRODUCT_SESSION_ROWS = f"""WITH {PRODUCT_SESSIONS_CTE}
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, product, min(event_time) AS session_start,
  max(event_time) AS session_end, count(*) AS event_count
FROM s GROUP BY session_id, user_id, session_no, product"""

CATEGORY_SESSION_ROWS = f"""WITH {CATEGORY_SESSIONS_CTE}
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, category, min(event_time) AS session_start,
  max(event_time) AS session_end, count(*) AS event_count
FROM s GROUP BY session_id, user_id, session_no, category"""

_FOLDED = r"""
folded AS (SELECT * REPLACE (lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category) FROM page_events)"""

FOLDED_CATEGORY_REPORTS = f"""WITH {_FOLDED}, {_sessions(GAP_SPLIT, GAP_ORDER, "folded")},
facts AS (SELECT DISTINCT session_id, user_id, category, duration FROM s),
b AS (SELECT DISTINCT {_BAND} AS band, category, user_id FROM facts),
names AS (SELECT unnest(['lessMin', 'minMax', 'grtrMax']) AS band),
longest AS (
  SELECT category, product, duration, max(duration) OVER (PARTITION BY category, product) AS longest
  FROM (SELECT DISTINCT session_id, category, product, duration FROM s)),
ranked AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY duration DESC) AS rk FROM longest WHERE duration = longest)
SELECT 'median' AS report, category, CAST(NULL AS VARCHAR) AS item, CAST(median(duration) AS DOUBLE) AS value
FROM facts WHERE duration > 0 GROUP BY category
UNION ALL
SELECT 'users', category, names.band, CAST(count(*) FILTER (WHERE b.band = names.band) AS DOUBLE)
FROM b, names GROUP BY category, names.band
UNION ALL
SELECT 'top', category, product, CAST(duration AS DOUBLE) FROM ranked WHERE rk <= 10"""

PURCHASE_FUNNEL = """
WITH e AS (SELECT * FROM page_events WHERE user_id IS NOT NULL AND product IS NOT NULL AND event_time IS NOT NULL),
i AS (SELECT user_id, category, product, min(event_time) AS t FROM e WHERE event_type = 'impression' GROUP BY ALL),
o AS (SELECT i.user_id, i.category, i.product, min(event_time) AS t FROM i JOIN e
      ON e.user_id = i.user_id AND e.product = i.product AND e.category IS NOT DISTINCT FROM i.category
      AND event_type = 'page open' AND event_time >= t GROUP BY ALL),
a AS (SELECT o.user_id, o.category, o.product, min(event_time) AS t FROM o JOIN e
      ON e.user_id = o.user_id AND e.product = o.product AND e.category IS NOT DISTINCT FROM o.category
      AND event_type = 'add to cart' AND event_time >= t GROUP BY ALL),
p AS (SELECT a.user_id, a.category, a.product, min(event_time) AS t FROM a JOIN e
      ON e.user_id = a.user_id AND e.product = a.product AND e.category IS NOT DISTINCT FROM a.category
      AND event_type = 'purchase' AND event_time >= t GROUP BY ALL),
r AS (SELECT 1 AS stage, category FROM i UNION ALL SELECT 2, category FROM o
      UNION ALL SELECT 3, category FROM a UNION ALL SELECT 4, category FROM p)
SELECT category, count(*) FILTER (WHERE stage = 1) AS seen, count(*) FILTER (WHERE stage = 2) AS opened,
       count(*) FILTER (WHERE stage = 3) AS added, count(*) FILTER (WHERE stage = 4) AS bought
FROM r GROUP BY category"""

OPEN_CARTS = """
WITH l AS (
  SELECT * FROM page_events
  WHERE user_id IS NOT NULL AND product IS NOT NULL AND event_time IS NOT NULL
    AND event_type IN ('add to cart', 'remove from cart', 'purchase')
  QUALIFY row_number() OVER (PARTITION BY user_id, product ORDER BY event_time DESC, event_id DESC) = 1)
SELECT user_id, product, category, event_time AS added_at FROM l WHERE event_type = 'add to cart'"""

WEEKLY_RETENTION = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
           FROM page_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS BIGINT) AS weeks_later,
       count(*) AS users, count(*) / any_value(size) AS share
FROM w JOIN c USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL"""

HEAVY_USER_REPORT = f"""WITH {GAP_SESSIONS_CTE},
n AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM s GROUP BY user_id),
u AS (SELECT user_id, count(DISTINCT event_id) FILTER (WHERE event_time IS NOT NULL) AS clicks,
             count(DISTINCT CAST(event_time AS DATE)) AS days, count(*) AS row_count
      FROM page_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, clicks, clicks / days AS clicks_per_day, sessions, row_count,
       row_count / (SELECT count(*) FROM page_events) AS share
FROM u JOIN n USING (user_id) WHERE clicks / days >= 1000 OR sessions >= 500"""

COMPANION_PRODUCTS = f"""WITH {GAP_SESSIONS_CTE},
p AS (SELECT DISTINCT session_id, product FROM s WHERE product IS NOT NULL),
c AS (SELECT a.product, b.product AS companion, count(*) AS sessions
      FROM p a JOIN p b ON a.session_id = b.session_id AND a.product <> b.product GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY sessions DESC, companion) AS position FROM c)
SELECT * FROM r WHERE position <= 10"""
