"""Batch-by-batch upserts into stored tables, resumable after a stop.

The tables are :class:`clickpath.sources.buckets.BucketedTable`: a batch rewrites only the
buckets of the users or cars that it names.  A step that is finished is skipped, so
re-running changes nothing and a restart resumes at the first step that isn't.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import lifts
from clickpath.operators.sessions import gap_rule, sessionize
from clickpath.sources.buckets import BucketedTable
from clickpath.sources.tables import new_run_dir, table_path

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "event_count"]
SESSION_SCHEMA = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"
STATE_SCHEMA = (
    "car_id bigint, bank_id bigint, floor bigint, goal_floors array<bigint>, heading bigint,"
    " reported_at timestamp_ntz, update_id bigint"
)


# -- sessions ----------------------------------------------------------------------------
def merge_sessions(stored: DataFrame, new_events: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Stored inactivity sessions updated with newly received events.

    Only sessions that new events can reach are touched: they are merged with the new
    events as intervals, so a late event can widen a session or join two.
    The result equals sessionizing all events of both inputs at once.
    """
    ev = new_events.where(F.col("event_time").isNotNull()).select(
        "user_id",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).cast("long").alias("event_count"),
    )
    first = ev.groupBy(F.col("user_id").alias("new_user")).agg(F.min("session_start").alias("first_new"))
    # A session that ended a whole gap before the user's first new event can't change any more.
    reached = F.col("user_id").eqNullSafe(F.col("new_user")) & (
        F.col("session_end") + F.make_dt_interval(secs=F.lit(int(gap_minutes * 60))) > F.col("first_new")
    )
    touched = stored.join(first, reached, "left_semi")
    kept = stored.join(first, reached, "left_anti")
    plan = sessionize(
        touched.select(*SESSION_COLUMNS).unionByName(ev),
        gap_rule(gap_minutes),
        user="user_id",
        time="session_start",
        end="session_end",
        weight="event_count",
        tie_breakers=(),
    )
    merged = plan.sessions().select(*SESSION_COLUMNS)
    return kept.select(*SESSION_COLUMNS).unionByName(merged)


def session_table(spark: SparkSession, store: str) -> BucketedTable:
    """The inactivity sessions stored at ``store``, in buckets by user."""
    return BucketedTable(spark, store, "user_id", SESSION_SCHEMA)


def run_incremental_sessions(spark: SparkSession, events_path: str, store: str, gap_minutes: int = 5) -> DataFrame:
    """Merge the events of each calendar day of ``received_at`` into the session
    table at ``store``, oldest day first, skipping days already merged; returns the table."""
    table = session_table(spark, store)
    last, _ = table.manifest()
    events = spark.read.parquet(events_path).select("user_id", "event_time", F.to_date("received_at").alias("_day"))
    if last is not None:
        events = events.where(F.col("_day") > F.lit(date.fromordinal(last)))
    # Dealt by day once, so that merging a day reads that day only.
    by_day = f"{store}/days-{uuid4().hex[:12]}"
    events.hint("rebalance", "_day").write.partitionBy("_day").parquet(by_day)
    events = spark.read.schema(events.schema).parquet(by_day)
    for day in sorted(r["_day"] for r in events.select("_day").distinct().collect()):
        batch = events.where((F.col("_day") == F.lit(day)) & F.col("event_time").isNotNull()).drop("_day")
        table.merge(day.toordinal(), batch.select("user_id"), lambda stored, batch=batch: merge_sessions(stored, batch, gap_minutes))
    return table.read()


def incremental_sessions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions after merging every day of received events one day at a time."""
    store = new_run_dir(spark, "session-store")
    return run_incremental_sessions(spark, table_path(data_dir, "page_events"), store).select(*SESSION_COLUMNS)


# -- car states -----------------------------------------------------------------------------
def merge_car_states(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored car states replaced by newer reports, by ``(reported_at, update_id)``.

    Older late reports and repeated copies change nothing.
    """
    new = lifts.car_states(reports).select(*lifts.STATE_COLUMNS)
    both = stored.select(*lifts.STATE_COLUMNS).unionByName(new)
    return lifts.latest_state(both, "car_id", ["reported_at", "update_id"]).select(*lifts.STATE_COLUMNS)


def state_table(spark: SparkSession, store: str) -> BucketedTable:
    """The car states stored at ``store``, in buckets by car."""
    return BucketedTable(spark, store, "car_id", STATE_SCHEMA)


def run_car_state_upsert(spark: SparkSession, updates_path: str, store: str, rows_per_batch: int = 1_000_000) -> DataFrame:
    """Upsert the car log into the state table at ``store``, in update-id order; returns the table.

    Each step is the greatest id merged so far.  A run merges whatever lies above it, in
    batches of about ``rows_per_batch`` reports, however far apart their ids are.
    """
    log = spark.read.parquet(updates_path)
    table = state_table(spark, store)
    last, _ = table.manifest()
    while True:
        new = log if last is None else log.where(F.col("update_id") > last)
        waiting, greatest = new.agg(F.count(F.lit(1)), F.max("update_id")).first()
        if not waiting:
            return table.read()
        last = greatest if waiting <= rows_per_batch else new.agg(F.percentile_approx("update_id", rows_per_batch / waiting)).first()[0]
        batch = new.where(F.col("update_id") <= last)
        table.merge(last, batch.select("car_id"), lambda stored, batch=batch: merge_car_states(stored, batch))


def car_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car state table after upserting the whole log batch by batch."""
    store = new_run_dir(spark, "car-state-store")
    return run_car_state_upsert(spark, table_path(data_dir, "car_updates"), store).select(*lifts.STATE_COLUMNS)
