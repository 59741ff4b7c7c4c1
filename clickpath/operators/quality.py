"""Data-quality operators for click events: repeats, missing times, spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import fold_text


def tag_problems(events: DataFrame) -> DataFrame:
    """Every event with ``problem``: ``no_event_time``, ``repeat`` or null (clean).

    Of the k identical copies of an event id, k - 1 are tagged ``repeat``; rows
    without an event time are tagged ``no_event_time`` instead.  Copies of one id
    are few, so the window per event id stays small.
    """
    copy_no = F.row_number().over(Window.partitionBy("event_id").orderBy("received_at"))
    return events.withColumn(
        "problem",
        F.when(F.col("event_time").isNull(), F.lit("no_event_time")).when(copy_no > 1, F.lit("repeat")),
    )


def dedup_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``; copies are identical, so any copy is kept.

    Rows are dealt by key first: copies are few, so looking for them within each input
    split would only sort whole splits in memory.
    """
    return events.repartition(key).dropDuplicates([key])


def category_variants(events: DataFrame) -> DataFrame:
    """Raw category spellings whose folded form (trimmed, lower case) is shared by
    another spelling: ``category, folded, rows``."""
    per_raw = (
        events.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded", fold_text(F.col("category")))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return per_raw.withColumn("_n", spellings).where(F.col("_n") >= 2).select("category", "folded", "rows")


def product_category_conflicts(events: DataFrame) -> DataFrame:
    """(product, category) pairs of products seen under two or more categories."""
    pairs = (
        events.where(F.col("product").isNotNull() & F.col("category").isNotNull())
        .groupBy("product", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("product"))
    return pairs.withColumn("categories", n).where(F.col("categories") >= 2).select(
        "product", "category", "rows", F.col("categories").cast("long").alias("categories")
    )


def late_events(events: DataFrame, lag_minutes: int = 10, carry: DataFrame | None = None) -> DataFrame:
    """Events that arrived more than ``lag_minutes`` behind the stream's progress.

    For each row with an event time, ``mark`` is the greatest event time among rows
    received strictly earlier, minus ``lag_minutes``; a row is late when its event
    time is before its mark.  ``carry`` (one row, column ``max_event_time``) is the
    greatest event time of rows received before ``events``.

    The running maximum is computed over distinct arrival times, split by arrival
    hour: a window per hour plus a running maximum over the hours, so no step
    orders all rows in one task.
    Returns ``event_id, user_id, event_time, received_at, mark, behind_seconds``.
    """
    from clickpath.functions.columns import unix_seconds_ntz

    timed = events.where(F.col("event_time").isNotNull())
    per_arrival = (
        timed.groupBy("received_at")
        .agg(F.max("event_time").alias("_m"))
        .withColumn("_h", F.floor(unix_seconds_ntz("received_at") / 3600).cast("long"))
    )
    in_hour = per_arrival.withColumn(
        "_prev",
        F.max("_m").over(Window.partitionBy("_h").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)),
    )
    hours = per_arrival.groupBy("_h").agg(F.max("_m").alias("_hm"))
    if carry is not None:
        hours = hours.unionByName(
            carry.select(F.lit(-(2**62)).cast("long").alias("_h"), F.col("max_event_time").alias("_hm"))
        )
    earlier_hours = hours.select(
        "_h", F.max("_hm").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    marks = in_hour.join(earlier_hours, on="_h", how="inner").select(
        "received_at",
        (F.greatest("_prev", "_before") - F.expr(f"INTERVAL {int(lag_minutes)} MINUTES")).alias("mark"),
    )
    from clickpath.functions.columns import seconds_between

    late = timed.join(marks, on="received_at", how="inner").where(F.col("event_time") < F.col("mark"))
    return late.select(
        "event_id",
        "user_id",
        "event_time",
        "received_at",
        "mark",
        seconds_between("event_time", "mark").alias("behind_seconds"),
    )
