"""What keeps jobs within memory and disk on large tables."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

from clickpath.operators import quality
from clickpath.plans import clicks, incremental, jobs

EVENTS = (
    "event_id long, user_id string, category string, product string, event_time timestamp_ntz,"
    " event_type string, received_at timestamp_ntz"
)
START = datetime(2026, 3, 1, 12)


def events(spark, rows):
    """Made-up events: (event_id, user_id, minute of the event, day of arrival)."""
    made = [(i, u, "toys", f"p{i}", START + timedelta(minutes=m), "page open", START + timedelta(days=d)) for i, u, m, d in rows]
    return spark.createDataFrame(made, EVENTS)


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_copies_are_looked_for_after_dealing_by_key(spark):
    found = quality.dedup_events(events(spark, [(1, "a", 0, 0), (1, "a", 0, 0), (2, None, 1, 0)]))
    assert sorted(r["event_id"] for r in found.collect()) == [1, 2]
    plan = plan_of(found)  # printed from the last step to the first
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]


def test_latest_event_of_a_user_over_several_days(spark, tmp_path):
    rows = [(1, "a", 0, 0), (3, "a", 3000, 3), (2, "a", 3000, 3), (4, None, 5, 0), (5, None, 4, 0)]
    events(spark, rows).write.parquet(f"{tmp_path}/page_events.parquet")
    latest = clicks.latest_user_event(spark, str(tmp_path))
    assert {r["user_id"]: r["event_id"] for r in latest.collect()} == {"a": 3, None: 4}
    plan = plan_of(latest)
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]


def test_sessionized_events_are_written_compressed(spark, tmp_path):
    events(spark, [(1, "a", 0, 0), (2, "a", 9, 0)]).write.parquet(f"{tmp_path}/in")
    out = jobs.run_duration_sessions(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    parts = list(Path(out).glob("part-*"))
    assert parts and all(p.name.endswith(".csv.gz") for p in parts)
    assert sorted(r["session_id"] for r in jobs.read_sessions(spark, out).collect()) == [1, 2]


def test_late_events_join_sessions_and_days_are_read_once(spark, tmp_path, monkeypatch):
    rows = [(1, "a", 0, 0), (2, "a", 8, 0), (3, "a", 60, 1), (4, "a", 4, 2), (5, None, 0, 0), (6, None, 5, 1)]
    events(spark, rows).write.parquet(f"{tmp_path}/in")
    read = []
    merge = incremental.merge_sessions
    monkeypatch.setattr(incremental, "merge_sessions", lambda stored, new, gap: read.append(new.inputFiles()) or merge(stored, new, gap))
    table = incremental.run_incremental_sessions(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    minutes = lambda t: int((t - START).total_seconds() / 60)
    found = {(r["user_id"], minutes(r["session_start"]), minutes(r["session_end"]), r["event_count"]) for r in table.collect()}
    assert found == {("a", 0, 8, 3), ("a", 60, 60, 1), (None, 0, 0, 1), (None, 5, 5, 1)}
    assert len(read) == 3 and not any(f"{tmp_path}/in/" in name for files in read for name in files)


def test_csv_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("category,product,userId,eventTime,eventType\ntoys,x,u,2026-03-01 10:00:00,view\n")
    parsed = jobs._events(spark, f"{tmp_path}/in", "csv")
    assert parsed.count() == 1
    assert all(name.endswith(".parquet") for name in parsed.inputFiles())


def test_sessionizing_shuffles_no_column_twice(spark):
    plan = clicks.gap_session_plan(events(spark, [(1, "a", 0, 0), (2, None, 9, 0)]).repartition(2), 5)
    found = clicks.sessionized_events(plan)
    assert {(r["event_id"], r["user_id"], r["session_id"]) for r in found.collect()} == {(1, "a", 2), (2, None, 1)}
    shuffled = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "AS _cp_uk#" in line]
    assert shuffled and not any("AS _cp_t#" in line or re.search(r"[\[ ]user_id#\d+[,\]]", line) for line in shuffled)


def test_reports_on_lengths_shuffle_no_bounds(spark):
    sessions = spark.createDataFrame([], "session_id long, user_id string, category string, session_start timestamp_ntz, session_end timestamp_ntz")
    plan = jobs.session_facts(sessions.repartition(2)).select("category", "duration")._jdf.queryExecution().optimizedPlan().toString()
    assert "AS duration" in plan and "AS session_start" not in plan
