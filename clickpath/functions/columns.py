"""Small column expressions: time arithmetic, null-safe keys, sorted sets.

All time helpers accept zone-less (``timestamp_ntz``) columns and never depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Midnight of 1970-01-01 as a zone-less timestamp literal.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def unix_seconds_ntz(col: Column | str) -> Column:
    """Whole seconds since the epoch of a zone-less timestamp (rounded down)."""
    return F.unix_timestamp(F.col(col) if isinstance(col, str) else col)


def unix_micros_ntz(col: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(col) if isinstance(col, str) else col)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down, for zone-less timestamps.

    Works on the microsecond difference, so it is exact for sub-second times too.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def ntz_from_seconds(seconds: Column) -> Column:
    """Zone-less timestamp for a count of seconds since the epoch."""
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(secs=seconds.cast("long"))


def key_parts(col: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Split a nullable key into two non-null columns ``(value, is_null)``.

    Joining and partitioning on the pair treats null as one ordinary key value
    without the extra projections Spark adds for null-safe equality.
    """
    if isinstance(dtype, T.StringType):
        zero = F.lit("")
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        zero = F.lit(0).cast(dtype)
    else:
        zero = F.lit(0).cast(dtype)
    return F.coalesce(col, zero), col.isNull()


def sorted_set(arr: Column) -> Column:
    """Distinct values in ascending order; null becomes an empty array."""
    return F.coalesce(F.array_sort(F.array_distinct(arr)), F.array().cast(T.ArrayType(T.LongType())))


def heading(floor: Column, goals: Column) -> Column:
    """Lowest goal minus the current floor, 0 when there are no goals."""
    return F.coalesce(F.array_min(goals) - floor, F.lit(0).cast("long"))


def sign(col: Column) -> Column:
    """-1, 0 or 1 as a long."""
    return F.signum(col).cast("long")


def fold_text(col: Column) -> Column:
    """Trim surrounding white space and lower-case (full Unicode lower case)."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
