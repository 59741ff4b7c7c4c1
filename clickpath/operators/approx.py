"""Approximate statistics for tables too large for exact answers.

* quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna style summary) with
  accuracy 10,000, i.e. rank error at most 0.01% of the group size;
* distinct counts: ``approx_count_distinct`` (HyperLogLog++) with 1% relative
  standard deviation; a null key, counted as one value, is added exactly;
* heavy hitters: exact sums, which every task adds up before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.stats import _check_bands, band_of

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_median(facts: DataFrame, by: str = "category") -> DataFrame:
    """Approximate median of positive durations per ``by``: ``by, median`` (double)."""
    med = F.percentile_approx(F.col("duration"), 0.5, QUANTILE_ACCURACY)
    return facts.where(F.col("duration") > 0).groupBy(by).agg(med.cast("double").alias("median"))


def approx_quantiles(facts: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), by: str = "category") -> DataFrame:
    """Approximate quantiles of positive durations per ``by``, one column per
    quantile named ``p50``, ``p90``, ``p99`` ..."""
    arr = F.percentile_approx(F.col("duration"), F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY)
    out = facts.where(F.col("duration") > 0).groupBy(by).agg(arr.alias("_q"))
    names = [f"p{round(q * 100):d}" for q in qs]
    return out.select(by, *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def approx_distinct(col: str, where=None):
    """HyperLogLog++ estimate of distinct non-null values of ``col`` (where true)."""
    value = F.col(col) if where is None else F.when(where, F.col(col))
    return F.approx_count_distinct(value, DISTINCT_RSD).cast("double")


def approx_distinct_with_null(col: str, where=None):
    """Estimated distinct values of ``col`` with null counted as one value."""
    cond = F.lit(True) if where is None else where
    null_seen = F.max(F.when(cond & F.col(col).isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    return approx_distinct(col, where) + null_seen


def approx_distinct_users(events: DataFrame) -> DataFrame:
    """Estimated distinct non-null users per non-null category."""
    return (
        events.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(approx_distinct("user_id").alias("users"))
    )


def approx_user_counts_by_band(facts: DataFrame, min_minutes: float = 1, max_minutes: float = 5) -> DataFrame:
    """Estimated distinct users per category and band (null user counted as one)."""
    lo, hi = _check_bands(min_minutes, max_minutes)
    banded = facts.withColumn("band", band_of(F.col("duration"), lo, hi))
    return banded.groupBy("category").agg(
        *[
            approx_distinct_with_null("user_id", F.col("band") == b).alias(name)
            for b, name in (("lessMin", "less_min"), ("minMax", "min_max"), ("grtrMax", "grtr_max"))
        ]
    )


def heavy_items(facts: DataFrame, share: float = 0.01, *, group: str = "category", item: str = "product") -> DataFrame:
    """Items holding at least ``share`` of their group's total duration, with that total.

    Sums are exact: tasks add up their own rows before anything is shuffled, so a sketch would
    save nothing.  Groups without any duration have no rows.  Returns
    ``group, item, total_seconds`` (double).
    """
    totals = facts.groupBy(group, item).agg(F.sum("duration").cast("double").alias("total_seconds"))
    groups = totals.groupBy(F.col(group).alias("_g")).agg(F.sum("total_seconds").alias("_c")).where("_c > 0")
    held = totals.join(groups, F.col(group).eqNullSafe(F.col("_g")))
    return held.where(F.col("total_seconds") >= share * F.col("_c")).select(group, item, "total_seconds")
