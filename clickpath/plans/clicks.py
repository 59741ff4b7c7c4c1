"""Click-event reports over the ``page_events`` table.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The session definitions used by the
reports are:

* 5-minute sessions: a gap of at least 300 s splits; category and product ignored;
  events ordered by time, then event id.
* product sessions: a change of product splits, no time limit; events ordered by
  time, then product, then event id.
* category sessions: a change of category or a gap of more than 300 s splits;
  events ordered by time, then category, then event id.

Null user ids form one user; text compares exactly; null is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import seconds_between
from clickpath.operators import stats
from clickpath.operators.sessions import (
    SessionPlan,
    change_rule,
    consecutive_gaps,
    gap_and_change_rule,
    gap_rule,
    sessionize,
)
from clickpath.sources.tables import page_events

SESSION_EVENT_COLUMNS = [
    "event_id",
    "event_time",
    "event_type",
    "category",
    "user_id",
    "product",
    "session_id",
    "session_start",
    "session_end",
]


# -- session definitions ---------------------------------------------------------
def gap_session_plan(events: DataFrame, minutes: int = 5) -> SessionPlan:
    """Inactivity sessions: a new session after a gap of at least ``minutes``."""
    return sessionize(events, gap_rule(minutes), tie_breakers=("event_id",))


def product_session_plan(events: DataFrame) -> SessionPlan:
    """Product sessions: a new session whenever the product changes."""
    return sessionize(events, change_rule("product"), tie_breakers=("product", "event_id"))


def category_session_plan(events: DataFrame, minutes: int = 5) -> SessionPlan:
    """Category sessions: a new session on a category change or a gap over ``minutes``."""
    return sessionize(events, gap_and_change_rule(minutes, "category"), tie_breakers=("category", "event_id"))


def sessionized_events(plan: SessionPlan) -> DataFrame:
    """Events with globally numbered ``session_id`` and session bounds."""
    return plan.events(numbering="global", id_col="session_id").select(*SESSION_EVENT_COLUMNS)


def durations(plan: SessionPlan, by: tuple[str, ...] = ("category",), **kw) -> DataFrame:
    """One row per session and distinct value of ``by`` with its ``duration``."""
    return plan.facts(by, **kw)


# -- sessionized events ------------------------------------------------------------
def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with 5-minute sessions numbered per user from 1."""
    ev = gap_session_plan(page_events(spark, data_dir)).events(numbering="per_user", id_col="session_no")
    return ev.select(
        "event_id",
        "user_id",
        "event_time",
        "category",
        "product",
        "event_type",
        "session_no",
        "session_start",
        "session_end",
    )


def duration_sessions(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Events with globally numbered inactivity sessions."""
    return sessionized_events(gap_session_plan(page_events(spark, data_dir), minutes))


def product_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with globally numbered product sessions."""
    return sessionized_events(product_session_plan(page_events(spark, data_dir)))


def category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with globally numbered sessions confined to one category."""
    return sessionized_events(category_session_plan(page_events(spark, data_dir)))


def aggregated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 5-minute session: user, first and last event time, events."""
    s = gap_session_plan(page_events(spark, data_dir)).sessions()
    return s.select("user_id", "session_start", "session_end", "event_count")


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 5-minute session and category it touched, with its length."""
    f = durations(gap_session_plan(page_events(spark, data_dir)), numbering="global", id_col="session_id")
    return f.select("session_id", "category", "user_id", "duration")


def latest_user_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last event by event time, then event id (null user is one user).

    Found per day first, so that no task sorts a whole input split or all events of a busy user.
    """
    ev = page_events(spark, data_dir).where(F.col("event_time").isNotNull())
    cols = ["event_id", "category", "product", "event_time", "event_type", "received_at"]
    dealt = ev.withColumn("_day", F.to_date("event_time")).repartition("user_id", "_day")
    latest = lambda row: F.max_by(row, F.struct("event_time", "event_id"))
    of_day = dealt.groupBy("user_id", "_day").agg(latest(F.struct(*cols)).alias("_e")).select("user_id", "_e.*")
    last = of_day.groupBy("user_id").agg(latest(F.struct(*cols)).alias("_e"))
    return last.select("user_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


# -- medians, bands, rankings ------------------------------------------------------
def median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median positive 5-minute session length per category."""
    return stats.median_duration(durations(gap_session_plan(page_events(spark, data_dir))))


def median_duration_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median positive length of sessions confined to one category."""
    return stats.median_duration(durations(category_session_plan(page_events(spark, data_dir))))


def median_duration_product_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median positive product-session length per category."""
    return stats.median_duration(durations(product_session_plan(page_events(spark, data_dir))))


def users_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per category and session-length band (1 and 5 minutes)."""
    return stats.users_by_band(durations(gap_session_plan(page_events(spark, data_dir))))


def user_counts_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, distinct users with a session under 1, 1 to 5, and 5+ minutes."""
    return stats.user_counts_by_band(durations(gap_session_plan(page_events(spark, data_dir))))


def user_counts_by_band_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts over sessions confined to one category."""
    return stats.user_counts_by_band(durations(category_session_plan(page_events(spark, data_dir))))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per category, products by their longest 5-minute session, top n with ties."""
    f = durations(gap_session_plan(page_events(spark, data_dir)), ("category", "product"))
    return stats.top_longest(f, n)


def top_products_product_sessions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per category, products by their longest product-page visit, top n with ties."""
    f = durations(product_session_plan(page_events(spark, data_dir)), ("category", "product"))
    return stats.top_longest(f, n)


def top_products_total(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per category, products by total product-session time, top n with ties."""
    f = durations(product_session_plan(page_events(spark, data_dir)), ("category", "product"))
    return stats.top_by_total(f, n)


def top_users_by_time(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per category, users by total 5-minute session time, top n with ties."""
    f = durations(gap_session_plan(page_events(spark, data_dir)))
    return stats.top_by_total(f, n, item="user_id", count_col="sessions")


# -- summaries ---------------------------------------------------------------------
def user_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: 5-minute sessions, total and longest length, events, first/last seen."""
    return stats.user_session_summary(gap_session_plan(page_events(spark, data_dir)).sessions())


def category_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: sessions, users, total and mean length, zero-length sessions."""
    return stats.category_session_summary(durations(gap_session_plan(page_events(spark, data_dir))))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, 5-minute sessions by length in whole minutes."""
    return stats.session_length_histogram(durations(gap_session_plan(page_events(spark, data_dir))))


def daily_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of session start and category: sessions, users, total length."""
    return stats.daily_category_sessions(durations(gap_session_plan(page_events(spark, data_dir))))


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: sessions touching it and those with a purchase in it."""
    f = durations(
        gap_session_plan(page_events(spark, data_dir)),
        aggs={"converted": ("max", F.coalesce(F.col("event_type") == "purchase", F.lit(False)))},
    )
    return stats.session_conversion(f)


def multi_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of categories, the 5-minute sessions touching both."""
    f = durations(gap_session_plan(page_events(spark, data_dir)))
    return stats.category_pairs(f, ["user_id", "session_no"])


def product_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: separate product sessions on it and their total length."""
    f = durations(product_session_plan(page_events(spark, data_dir)), ("product",))
    return stats.product_revisits(f)


def active_sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: active 5-minute sessions and their distinct users."""
    return stats.active_sessions_by_hour(gap_session_plan(page_events(spark, data_dir)).sessions())


def session_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactivity gaps between a user's consecutive events, by whole minutes."""
    return stats.gap_histogram(consecutive_gaps(page_events(spark, data_dir)))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of event time: events, those over 10 minutes and 1 hour late, max delay."""
    ev = page_events(spark, data_dir).where(F.col("event_time").isNotNull())
    delay = seconds_between("event_time", "received_at")
    return (
        ev.select(F.to_date("event_time").alias("day"), delay.alias("_d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_d") > 600).alias("late_10m"),
            F.count_if(F.col("_d") > 3600).alias("late_1h"),
            F.max("_d").alias("max_delay_seconds"),
        )
    )


# -- stand-in clicks from the shared event table ----------------------------------------
def adapted_click_events(events: DataFrame, part: DataFrame) -> DataFrame:
    """Shared ``events`` rows as click events.

    user = ``user_id``; time = ``ts`` truncated to the second; product = the integer
    JSON field ``k`` of ``props`` (null when absent or not an integer); category =
    the ``p_type`` of the part whose key is the product.
    """
    from clickpath.functions.columns import ntz_from_seconds, unix_seconds_ntz

    k = F.from_json(F.col("props"), "k BIGINT")["k"]
    clicks = events.where(F.col("ts").isNotNull()).select(
        "event_id",
        "user_id",
        ntz_from_seconds(unix_seconds_ntz("ts")).alias("event_time"),
        k.alias("product"),
    )
    types = part.select(F.col("p_partkey").alias("product"), F.col("p_type").alias("category"))
    return clicks.join(types, on="product", how="left")


def adapted_median_duration(spark: SparkSession, data_dir: str, minutes: int = 720) -> DataFrame:
    """Median positive session length per category on the shared event table,
    with sessions split after ``minutes`` of inactivity."""
    from clickpath.sources.tables import read_table

    ev = adapted_click_events(read_table(spark, data_dir, "events"), read_table(spark, data_dir, "part"))
    return stats.median_duration(durations(gap_session_plan(ev, minutes)))


# -- approximate reports ----------------------------------------------------------------
def approx_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median positive 5-minute session length per category."""
    from clickpath.operators import approx

    return approx.approx_median(durations(gap_session_plan(page_events(spark, data_dir))))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of positive session length per category."""
    from clickpath.operators import approx

    return approx.approx_quantiles(durations(gap_session_plan(page_events(spark, data_dir))))


def approx_distinct_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users who clicked in each category."""
    from clickpath.operators import approx

    return approx.approx_distinct_users(page_events(spark, data_dir))


def approx_user_counts_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per category and session-length band."""
    from clickpath.operators import approx

    return approx.approx_user_counts_by_band(durations(gap_session_plan(page_events(spark, data_dir))))


def approx_top_products_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, products holding at least 1% of all product-session time."""
    from clickpath.operators import approx

    f = durations(product_session_plan(page_events(spark, data_dir)), ("category", "product"))
    return approx.heavy_items(f, 0.01)
