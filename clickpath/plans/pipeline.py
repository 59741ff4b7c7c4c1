"""One resumable run of sessionizing and the three category reports.

Steps run in order and each writes its own output folder; a step whose progress
marker exists is skipped, so a run stopped half-way resumes without redoing
finished outputs.
"""

from __future__ import annotations

from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.plans import jobs
from clickpath.sources.csv import CSV_OPTIONS
from clickpath.sources.tables import done_steps, mark_done, new_run_dir, table_path


def run_session_reports(
    spark: SparkSession,
    events_path: str,
    out: str,
    *,
    minutes: int = 5,
    min_minutes: float = 1,
    max_minutes: float = 5,
    n: int = 10,
) -> DataFrame:
    """Sessionize ``events_path`` and write the median, band and top-products
    reports under ``out``; returns one row per step with its output folder."""
    outputs = {r["step"]: r["output"] for r in done_steps(spark, out).collect()}
    sessions = lambda: outputs["sessions"]
    # The written sessions are parsed once for all reports that are still to be made.
    facts = cache(lambda: jobs.stored_facts(spark, sessions(), f"{out}/facts-{uuid4().hex[:12]}"))
    steps = {
        "sessions": lambda path: jobs.run_duration_sessions(spark, events_path, path, minutes),
        "median": lambda path: jobs.run_median_duration(spark, sessions(), path, facts()),
        "bands": lambda path: jobs.run_unique_users(spark, sessions(), path, min_minutes, max_minutes, facts()),
        "top_products": lambda path: jobs.run_top_products(spark, sessions(), path, n, facts()),
    }
    for name, run in steps.items():
        if name not in outputs:
            # Every attempt has a folder of its own, so one cut short is no obstacle to the next.
            path = f"{out}/{name}-{uuid4().hex[:12]}"
            run(path)
            mark_done(spark, out, name, output=path)
            outputs[name] = path
    return done_steps(spark, out).select("step", "output")


def session_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all session reports into a fresh folder, then once more to show that a
    finished run is resumed without redoing anything; returns the steps with the
    row count of each output."""
    out = new_run_dir(spark, "session-reports")
    events = table_path(data_dir, "page_events")
    run_session_reports(spark, events, out)
    steps = run_session_reports(spark, events, out)
    total = None
    for name, path in steps.collect():
        rows = spark.read.options(**CSV_OPTIONS).csv(path).agg(F.count(F.lit(1)).alias("rows"))
        rows = rows.withColumn("step", F.lit(name))
        total = rows if total is None else total.unionByName(rows)
    return steps.join(total, on="step", how="left")
