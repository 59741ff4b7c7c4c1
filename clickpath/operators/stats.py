"""Session statistics per category, product and user.

Inputs are session *facts*: one row per session and value of some columns, with a
``duration`` in whole seconds, as produced by
:meth:`clickpath.operators.sessions.SessionPlan.facts`.  A session's whole
duration is credited to every category and product it touched.

Every report groups with Spark aggregates, so the shuffles carry partial
aggregates; the per-category rankings run over one row per (category, product)
or per distinct duration, never over all events of a category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS = ("lessMin", "minMax", "grtrMax")


def _check_bands(min_minutes: float, max_minutes: float) -> tuple[int, int]:
    if min_minutes > max_minutes:
        raise ValueError("the band minimum must not exceed the maximum")
    return int(min_minutes * 60), int(max_minutes * 60)


def band_of(duration: Column, min_seconds: int, max_seconds: int) -> Column:
    """'lessMin' below the minimum, 'minMax' up to the maximum, else 'grtrMax'."""
    return (
        F.when(duration < min_seconds, F.lit("lessMin"))
        .when(duration < max_seconds, F.lit("minMax"))
        .when(duration.isNotNull(), F.lit("grtrMax"))
    )


def median_duration(facts: DataFrame, by: str = "category") -> DataFrame:
    """Exact median of positive durations per ``by``: ``by, median`` (double).

    Spark's exact ``median`` keeps one counter per distinct value, and durations
    are whole seconds, so the state per group stays small.
    """
    return (
        facts.where(F.col("duration") > 0)
        .groupBy(by)
        .agg(F.median("duration").cast("double").alias("median"))
    )


def users_by_band(facts: DataFrame, min_minutes: float = 1, max_minutes: float = 5) -> DataFrame:
    """Distinct ``band, category, user_id`` for every session of a user."""
    lo, hi = _check_bands(min_minutes, max_minutes)
    return facts.select(band_of(F.col("duration"), lo, hi).alias("band"), "category", "user_id").distinct()


def user_counts_by_band(facts: DataFrame, min_minutes: float = 1, max_minutes: float = 5) -> DataFrame:
    """Per category, distinct users in each band (null user counts as one)."""
    bands = users_by_band(facts, min_minutes, max_minutes)
    return bands.groupBy("category").agg(
        F.count_if(F.col("band") == "lessMin").alias("less_min"),
        F.count_if(F.col("band") == "minMax").alias("min_max"),
        F.count_if(F.col("band") == "grtrMax").alias("grtr_max"),
    )


def top_longest(facts: DataFrame, n: int = 10, group: str = "category", item: str = "product") -> DataFrame:
    """Items ranked per group by their longest session, ties kept.

    For each (group, item) every session reaching the item's longest duration is
    kept, so an item appears once per such session.  Kept rows are ranked per group
    by duration with competition ranking; rows with rank <= n are returned:
    ``group, item, duration``.
    """
    per_value = facts.groupBy(group, item, "duration").agg(F.count(F.lit(1)).alias("_k"))
    longest = per_value.withColumn("_m", F.max("duration").over(Window.partitionBy(group, item))).where(
        F.col("duration") == F.col("_m")
    )
    # Competition rank counting every kept copy: 1 + copies with a longer duration.  The
    # rank over single rows is never greater, so cutting by it first loses nothing.
    by_len = Window.partitionBy(group).orderBy(F.col("duration").desc())
    longest = longest.withColumn("_r", F.rank().over(by_len)).where(F.col("_r") <= n)
    ranked = longest.withColumn(
        "_incl", F.sum("_k").over(by_len.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_peers", F.sum("_k").over(Window.partitionBy(group, "duration")))
    kept = ranked.where(F.col("_incl") - F.col("_peers") + 1 <= n)
    return kept.select(
        group, item, "duration", F.explode(F.array_repeat(F.lit(1), F.col("_k").cast("int"))).alias("_copy")
    ).drop("_copy")


def top_by_total(
    facts: DataFrame,
    n: int = 10,
    group: str = "category",
    item: str = "product",
    total_col: str = "total_seconds",
    count_col: str | None = None,
) -> DataFrame:
    """Items ranked per group by their total duration, one row per item.

    Competition ranking; rows with rank <= n, ties at the edge included.  The rank
    filter lets Spark cut each group to its top rows before the ranking shuffle.
    """
    aggs = [F.sum("duration").alias(total_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    totals = facts.groupBy(group, item).agg(*aggs)
    rk = F.rank().over(Window.partitionBy(group).orderBy(F.col(total_col).desc()))
    cols = [group, item, total_col] + ([count_col] if count_col else [])
    return totals.withColumn("_rk", rk).where(F.col("_rk") <= n).select(*cols)


def category_session_summary(facts: DataFrame) -> DataFrame:
    """Per category: sessions, distinct users, total, mean and zero-length sessions."""
    return facts.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(F.struct("user_id")).alias("users"),
        F.sum("duration").alias("total_seconds"),
        (F.sum("duration") / F.count(F.lit(1))).cast("double").alias("mean_seconds"),
        F.count_if(F.col("duration") == 0).alias("zero_sessions"),
    )


def session_length_histogram(facts: DataFrame) -> DataFrame:
    """Per category and whole minutes of length, the number of sessions."""
    return (
        facts.withColumn("minutes", F.floor(F.col("duration") / 60).cast("long"))
        .groupBy("category", "minutes")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def daily_category_sessions(facts: DataFrame) -> DataFrame:
    """Per calendar day of session start and category: sessions, users, total length."""
    return (
        facts.withColumn("day", F.to_date("session_start"))
        .groupBy("day", "category")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct(F.struct("user_id")).alias("users"),
            F.sum("duration").alias("total_seconds"),
        )
    )


def session_conversion(facts: DataFrame, converted: str = "converted") -> DataFrame:
    """Per category: sessions touching it, those converting, and the rate."""
    return facts.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col(converted)).alias("purchases"),
        (F.count_if(F.col(converted)) / F.count(F.lit(1))).cast("double").alias("rate"),
    )


def category_pairs(facts: DataFrame, session_keys: list[str]) -> DataFrame:
    """For each unordered pair of categories, the sessions touching both.

    Pairs are formed per session from its distinct categories, so the work per
    session is bounded by the square of the number of distinct categories.
    """
    cats = facts.where(F.col("category").isNotNull()).groupBy(*session_keys).agg(
        F.array_sort(F.collect_set("category")).alias("_cats")
    )
    multi = cats.where(F.size("_cats") >= 2)
    pairs = multi.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("_cats"),
                    lambda a, i: F.transform(
                        F.slice(F.col("_cats"), i + 2, F.size("_cats")),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("_p")
    )
    return pairs.groupBy(F.col("_p.category_a").alias("category_a"), F.col("_p.category_b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def user_session_summary(sessions: DataFrame) -> DataFrame:
    """Per user: sessions, total and longest length, events, first and last seen."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration").alias("total_seconds"),
        F.max("duration").alias("longest_seconds"),
        F.sum("event_count").alias("events"),
        F.min("session_start").alias("first_seen"),
        F.max("session_end").alias("last_seen"),
    )


def active_sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """For each clock hour, the sessions active in it and their distinct users.

    A session is active in every hour its closed interval touches; the hours are
    generated per session from its own bounds.
    """
    from clickpath.functions.columns import ntz_from_seconds, unix_seconds_ntz

    h0 = F.floor(unix_seconds_ntz("session_start") / 3600)
    h1 = F.floor(unix_seconds_ntz("session_end") / 3600)
    hours = sessions.select("user_id", F.explode(F.sequence(h0, h1)).alias("_h"))
    return hours.groupBy("_h").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(F.struct("user_id")).alias("users"),
    ).select(ntz_from_seconds(F.col("_h") * 3600).alias("hour"), "sessions", "users")


def product_revisits(sessions: DataFrame) -> DataFrame:
    """Per user and product: product sessions spent on it and their total length."""
    return sessions.groupBy("user_id", "product").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("duration").alias("seconds")
    )


def gap_histogram(gaps: DataFrame) -> DataFrame:
    """Per whole minute of inactivity gap: gaps and distinct users with such a gap."""
    return (
        gaps.withColumn("gap_minutes", F.floor(F.col("gap_seconds") / 60).cast("long"))
        .groupBy("gap_minutes")
        .agg(F.count(F.lit(1)).alias("gaps"), F.count_distinct(F.struct("user_id")).alias("users"))
    )
