"""Batch jobs that read tables, run the operators and write their outputs.

Each ``run_*`` function takes input paths and an output folder and writes there;
an existing output is an error, never overwritten.  The ``(spark, data_dir)``
functions run a job into a fresh folder under the shared checkpoint folder and
return the written result read back, so the whole write/read path is exercised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import fold_text
from clickpath.operators import lifts, quality, stats
from clickpath.operators.sessions import SessionPlan, written
from clickpath.plans import clicks
from clickpath.sources import landing
from clickpath.sources.csv import SESSION_EVENT_TYPES, read_csv_typed, write_csv
from clickpath.sources.landing import LOADED_COLUMNS, QUARANTINE_COLUMNS, load_event_lines, parse_event_lines, read_csv_events
from clickpath.sources.tables import new_run_dir, table_path


def _events(spark: SparkSession, events_path: str, file_format: str = "parquet", on_bad_time: str = "error") -> DataFrame:
    """Click events from a Parquet table or, with ``file_format="csv"``, from header CSV files."""
    if file_format == "csv":  # stored, as sessionizing reads its events several times and parsing is slow
        return written(read_csv_events(spark, events_path, on_bad_time), "parsed-events")
    return spark.read.parquet(events_path)


# -- sessionizing jobs ---------------------------------------------------------------
def _write_sessions(plan: SessionPlan, out: str) -> None:
    """Write sessionized events as header CSV, sorted by event time; gzipped, as they are many times the input's size."""
    write_csv(clicks.sessionized_events(plan), out, order_by=["event_time"], compression="gzip")


def run_duration_sessions(
    spark: SparkSession, events_path: str, out: str, minutes: int = 5, file_format: str = "parquet", on_bad_time: str = "error"
) -> str:
    """Write events with inactivity sessions (threshold ``minutes``) as header CSV,
    sorted by event time."""
    _write_sessions(clicks.gap_session_plan(_events(spark, events_path, file_format, on_bad_time), minutes), out)
    return out


def run_product_sessions(
    spark: SparkSession, events_path: str, out: str, file_format: str = "parquet", on_bad_time: str = "error"
) -> str:
    """Write events with product sessions as header CSV, sorted by event time."""
    _write_sessions(clicks.product_session_plan(_events(spark, events_path, file_format, on_bad_time)), out)
    return out


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read sessionized events written as header CSV, binding columns by name."""
    return read_csv_typed(spark, path, SESSION_EVENT_TYPES)


def session_facts(sessions: DataFrame, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """One row per distinct session and ``by`` value of sessionized events, with
    ``duration`` = session end minus start in whole seconds."""
    # Aggregated by itself, so that reports on lengths don't shuffle starts and ends.
    duration = F.max(F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))).alias("duration")
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end")
    return sessions.groupBy("session_id", "user_id", *by).agg(*bounds, duration)


# -- report jobs over written sessions -----------------------------------------------
def stored_facts(spark: SparkSession, sessions_path: str, out: str) -> str:
    """Store the sessions' ``session_facts`` by category and product at ``out``, for several reports to read."""
    session_facts(read_sessions(spark, sessions_path), ("category", "product")).write.parquet(out)
    return out


def _report_facts(spark: SparkSession, sessions_path: str, facts_path: str | None, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """The sessions' ``session_facts``, taken from stored ones where there are any."""
    return session_facts(spark.read.parquet(facts_path) if facts_path else read_sessions(spark, sessions_path), by)


def run_median_duration(spark: SparkSession, sessions_path: str, out: str, facts_path: str | None = None) -> str:
    """Write each category's exact median positive session length as one CSV file."""
    report = stats.median_duration(_report_facts(spark, sessions_path, facts_path))
    write_csv(report, out, single_file=True, order_by=["category"])
    return out


def run_unique_users(
    spark: SparkSession, sessions_path: str, out: str, min_minutes: float = 1, max_minutes: float = 5, facts_path: str | None = None
) -> str:
    """Write users per category and session-length band, one folder per band
    (``band=lessMin`` ...), sorted by category and user; empty bands write nothing."""
    bands = stats.users_by_band(_report_facts(spark, sessions_path, facts_path), min_minutes, max_minutes)
    write_csv(bands, out, partition_by=["band"], order_by=["category", "user_id"])
    return out


def run_top_products(spark: SparkSession, sessions_path: str, out: str, n: int = 10, facts_path: str | None = None) -> str:
    """Write the top ``n`` products per category by longest session as one CSV file."""
    facts = _report_facts(spark, sessions_path, facts_path, ("category", "product"))
    report = stats.top_longest(facts, n)
    write_csv(report, out, single_file=True, order_by=["category", F.col("duration").desc(), "product"])
    return out


def run_folded_reports(spark: SparkSession, events_path: str, out: str, n: int = 10) -> DataFrame:
    """Write the median, users and top-products reports with category spellings folded.

    Surrounding white space and letter case make no difference, so a session counts
    once per folded category.  Each report is a Parquet folder under ``out``; all
    have the columns ``category, item, value``.  Returns them together, named by
    ``report``.
    """
    events = spark.read.parquet(events_path).withColumn("category", fold_text(F.col("category")))
    facts_path = f"{out}/facts"
    clicks.gap_session_plan(events).facts(("category", "product")).write.parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    per_category = facts.select("user_id", "session_no", "category", "duration").distinct()
    bands = stats.user_counts_by_band(per_category).withColumnsRenamed({"less_min": "lessMin", "min_max": "minMax", "grtr_max": "grtrMax"})
    reports = {
        "median": stats.median_duration(per_category).select("category", F.lit(None).cast("string").alias("item"), F.col("median").alias("value")),
        "users": bands.unpivot("category", list(stats.BANDS), "item", "value"),
        "top": stats.top_longest(facts, n).select("category", F.col("product").alias("item"), F.col("duration").alias("value")),
    }
    written = []
    for name, report in reports.items():
        report.withColumn("value", F.col("value").cast("double")).write.parquet(f"{out}/{name}")
        written.append(spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("report"), "category", "item", "value"))
    return reduce(DataFrame.unionByName, written)


def folded_category_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three session reports per category with 'Toys ' and 'toys' as one."""
    return run_folded_reports(spark, table_path(data_dir, "page_events"), new_run_dir(spark, "folded-reports"))


REPORT_TYPES = {
    "median": {"category": "string", "median": "double"},
    "bands": {"band": "string", "category": "string", "user_id": "string"},
    "top": {"category": "string", "product": "string", "duration": "bigint"},
}


def duration_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 5-minute sessionizing job and read its output back."""
    out = run_duration_sessions(spark, table_path(data_dir, "page_events"), new_run_dir(spark, "duration-sessions"))
    return read_sessions(spark, out)


def product_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product sessionizing job and read its output back."""
    out = run_product_sessions(spark, table_path(data_dir, "page_events"), new_run_dir(spark, "product-sessions"))
    return read_sessions(spark, out)


def median_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize, then compute and write the median report; read it back."""
    run = new_run_dir(spark, "median-duration")
    sessions = run_duration_sessions(spark, table_path(data_dir, "page_events"), f"{run}/sessions")
    out = run_median_duration(spark, sessions, f"{run}/median")
    return read_csv_typed(spark, out, REPORT_TYPES["median"])


def unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize, then write users per band; read all bands back."""
    run = new_run_dir(spark, "unique-users")
    sessions = run_duration_sessions(spark, table_path(data_dir, "page_events"), f"{run}/sessions")
    out = run_unique_users(spark, sessions, f"{run}/bands")
    return read_csv_typed(spark, out, REPORT_TYPES["bands"])


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize, then write the top-products report; read it back."""
    run = new_run_dir(spark, "top-products")
    sessions = run_duration_sessions(spark, table_path(data_dir, "page_events"), f"{run}/sessions")
    out = run_top_products(spark, sessions, f"{run}/top")
    return read_csv_typed(spark, out, REPORT_TYPES["top"])


def reload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionized events written as header CSV and read back by column name."""
    return duration_sessions_job(spark, data_dir)


# -- sessions partitioned by date --------------------------------------------------------
def write_sessions_by_date(df: DataFrame, out: str) -> None:
    """Write sessionized events into one folder per ``session_date``.

    Every event goes under its session's start date, so no session is cut at a date
    edge.  Only the dates present in ``df`` are replaced (dynamic partition
    overwrite); other dates already in ``out`` stay as they are.

    Rows are dealt by date first, so a date gets one file, or several of an even size if
    it is large; without that, every task would write a file to every date.
    """
    dated = df.withColumn("session_date", F.to_date("session_start")).hint("rebalance", "session_date")
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("session_date")
        .parquet(out)
    )


def sessions_by_date_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 5-minute sessionized events by session date and read them all back."""
    out = new_run_dir(spark, "sessions-by-date")
    write_sessions_by_date(clicks.duration_sessions(spark, data_dir), out)
    return spark.read.parquet(out).select(*clicks.SESSION_EVENT_COLUMNS, "session_date")


# -- cleaning and loading ------------------------------------------------------------------
def run_validate_events(spark: SparkSession, events_path: str, out: str) -> DataFrame:
    """Tag events and write clean rows to ``out/table=events`` and tagged rows to
    ``out/table=quarantine`` in one pass.  Returns the tagged events read back."""
    tagged = quality.tag_problems(_events(spark, events_path))
    table = F.when(F.col("problem").isNull(), F.lit("events")).otherwise(F.lit("quarantine"))
    tagged.withColumn("table", table).write.mode("errorifexists").partitionBy("table").parquet(out)
    return spark.read.parquet(out).drop("table")


def validate_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event tagged clean or with its first problem, after writing both tables."""
    df = run_validate_events(spark, table_path(data_dir, "page_events"), new_run_dir(spark, "validate"))
    return df.select(
        "event_id", "user_id", "category", "product", "event_time", "event_type", "received_at", "problem"
    )


def run_load_event_files(spark: SparkSession, lines_path: str, out: str) -> str:
    """Parse landed CSV lines; write typed events to ``out/events`` and bad lines
    with a reason to ``out/quarantine``.  Bad lines never stop the job."""
    parsed = parse_event_lines(spark.read.parquet(lines_path))
    table = F.when(F.col("reason").isNull(), F.lit("events")).otherwise(F.lit("quarantine"))
    parsed.withColumn("table", table).write.mode("errorifexists").partitionBy("table").parquet(out)
    return out


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events parsed from landed CSV lines (bad lines quarantined)."""
    out = run_load_event_files(spark, table_path(data_dir, "event_lines"), new_run_dir(spark, "load-events"))
    return read_loaded_events(spark, out)


def event_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that each landed file lacks, and how many of its lines load."""
    return landing.event_file_report(spark.read.parquet(table_path(data_dir, "event_lines")))


def read_loaded_events(spark: SparkSession, out: str) -> DataFrame:
    """The typed events a loading run wrote."""
    return spark.read.parquet(f"{out}/table=events").select(*LOADED_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The bad lines a loading run wrote, with their reason."""
    return spark.read.parquet(f"{out}/table=quarantine").select(*QUARANTINE_COLUMNS)


def parse_lines(spark: SparkSession, lines_path: str) -> tuple[DataFrame, DataFrame]:
    """Lazy ``(events, quarantine)`` of landed lines, without writing."""
    return load_event_lines(spark.read.parquet(lines_path))


# -- dispatch round ------------------------------------------------------------------------
def run_dispatch_round(spark: SparkSession, updates_path: str, requests_path: str, out: str) -> str:
    """Assign every pending request to its nearest eligible car in the current
    snapshot; write ``assignments``, the new car states (``cars``) and the still
    pending requests (``pending``)."""
    log = spark.read.parquet(updates_path)
    reqs = spark.read.parquet(requests_path)
    cars = lifts.car_states(log)
    matches = lifts.match_requests(reqs, cars)
    matches.select("request_id", "bank_id", "car_id", "distance").write.mode("errorifexists").parquet(
        f"{out}/assignments"
    )
    assigned = spark.read.parquet(f"{out}/assignments")
    with_floor = assigned.join(
        lifts.distinct_requests(reqs).select("request_id", "floor", "direction"), on="request_id", how="inner"
    ).join(cars.select("car_id", F.col("floor").alias("car_floor")), on="car_id", how="left")
    lifts.merge_stops(cars, with_floor).write.mode("errorifexists").parquet(f"{out}/cars")
    pending = assigned.where(F.col("car_id").isNull()).select("request_id")
    lifts.distinct_requests(reqs).join(pending, on="request_id", how="left_semi").write.mode(
        "errorifexists"
    ).parquet(f"{out}/pending")
    return out


def dispatch_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one dispatch round and return its assignments (null car when pending)."""
    out = run_dispatch_round(
        spark,
        table_path(data_dir, "car_updates"),
        table_path(data_dir, "pickup_requests"),
        new_run_dir(spark, "dispatch"),
    )
    return spark.read.parquet(f"{out}/assignments")
