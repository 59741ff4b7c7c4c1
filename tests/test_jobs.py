"""Jobs that write: what their outputs look like, and how they go on after a stop."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickpath.plans import clicks, incremental, jobs, lifts, pipeline
from clickpath.sources.tables import done_steps

T0 = datetime(2026, 3, 1, 10)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def half_written(folder):
    (folder / "_temporary" / "0").mkdir(parents=True)
    (folder / "_temporary" / "0" / "part-00000").write_text("cut sh")


def test_jobs_read_csv_files_by_header(spark, tmp_path):
    # Made-up files: other column order, carriage returns, one impossible time.
    times = [(T0 + timedelta(seconds=s)).isoformat(" ") for s in (0, 299, 599)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(f"eventTime,eventType,category,userId,product\r\n{times[1]},view,toys,u,b\r\n{times[0]},view,toys,u,a\r\n".encode())
    (tmp_path / "in/b.csv").write_text(f'category,product,userId,eventTime,eventType\n,"b, c",u,{times[2]},view\ntoys,x,u,2026-02-30 00:00:00,view\n')
    source = str(tmp_path / "in")
    with pytest.raises(ValueError, match="bad eventTime"):
        jobs.run_duration_sessions(spark, source, str(tmp_path / "none"), file_format="csv")
    assert not (tmp_path / "none").exists()
    out = jobs.run_duration_sessions(spark, source, str(tmp_path / "gap"), file_format="csv", on_bad_time="drop")
    got = jobs.read_sessions(spark, out).orderBy("event_time").collect()
    assert [(r["product"], r["category"], r["session_id"]) for r in got] == [("a", "toys", 1), ("b", "toys", 1), ("b, c", None, 2)]
    out = jobs.run_product_sessions(spark, source, str(tmp_path / "product"), file_format="csv", on_bad_time="drop")
    assert [r["session_id"] for r in jobs.read_sessions(spark, out).orderBy("event_time").collect()] == [1, 2, 3]


def test_a_date_gets_few_files(spark, small_dir, tmp_path):
    jobs.write_sessions_by_date(clicks.duration_sessions(spark, small_dir).repartition(8), str(tmp_path / "dated"))
    assert max(len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "dated").glob("session_date=*")) <= 2


def test_car_states_take_reports_that_come_later(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/car_updates.parquet")
    middle = log.approxQuantile("update_id", [0.5], 0)[0]
    store, source = str(tmp_path / "store"), str(tmp_path / "car_updates.parquet")
    log.where(F.col("update_id") <= middle).write.parquet(source)
    incremental.run_car_state_upsert(spark, source, store, rows_per_batch=20)
    half_written(tmp_path / "store" / "_progress" / "999999-cut")
    log.where(F.col("update_id") > middle).write.mode("append").parquet(source)
    current = incremental.run_car_state_upsert(spark, source, store, rows_per_batch=20)
    assert rows_of(current.select("car_id", "update_id")) == rows_of(lifts.car_state_latest(spark, small_dir).select("car_id", "update_id"))
    assert incremental.run_car_state_upsert(spark, source, store).inputFiles() == current.inputFiles()


def test_reports_run_goes_on_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    events, out = f"{small_dir}/page_events.parquet", str(tmp_path / "run")
    parsed = []
    read = jobs.read_sessions
    monkeypatch.setattr(jobs, "read_sessions", lambda spark, path: parsed.append(path) or read(spark, path))
    with monkeypatch.context() as patch:

        def stopped(spark, sessions, path, *rest):
            half_written(tmp_path / "run" / path.rsplit("/", 1)[1])
            raise KeyboardInterrupt

        patch.setattr(jobs, "run_unique_users", stopped)
        with pytest.raises(KeyboardInterrupt):
            pipeline.run_session_reports(spark, events, out)
    half_written(tmp_path / "run" / "_progress" / "bands-cut")
    before = {r["step"]: r["output"] for r in done_steps(spark, out).collect()}
    after = {r["step"]: r["output"] for r in pipeline.run_session_reports(spark, events, out).collect()}
    assert set(before) == {"sessions", "median"} and set(after) == {"sessions", "median", "bands", "top_products"}
    assert before.items() <= after.items()
    assert parsed == [after["sessions"]] * 2  # once before the stop and once after it, however many reports
