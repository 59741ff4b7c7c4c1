"""Sessionization of per-user event streams.

A session starts at a user's first event and wherever a boundary rule fires between
two consecutive events of the user (ordered by time, then tie-breakers):

* an inactivity gap: the time since the previous event is at least (or, with
  ``gap_inclusive=False``, more than) ``gap_seconds``;
* a change: one of ``change_cols`` differs from the previous event's value, with
  null equal to null.

Plan
----
Most users have few events: one shuffle by user and one window over each user's events
give their sessions.  That would send a heavy user (a crawler holding a tenth of all
rows) to one task, so users with more than ``heavy_rows`` events are found first and cut
into time chunks of ``chunk_seconds``, each of them a unit of parallelism:

1. one shuffle on ``(user, chunk)``; a window ordered by time inside each chunk
   flags boundaries, numbers local segments and tracks local starts;
2. the same partitions are aggregated (no shuffle) to one summary row per chunk;
3. a per-user window over the summary rows (one row per chunk, so small even for
   the heaviest user) decides whether each chunk's first event starts a session,
   and carries session numbers, starts and ends across chunk edges;
4. the per-chunk corrections are joined back on ``(user, chunk)``; the event side
   keeps its partitioning, so the events are shuffled once in total.

Global numbering (ids ``1..N`` by user, then session) needs each user's offset: the
number of sessions of all users ordered before it.  That prefix sum runs over one
row per user, cut into even ranges of users (see :func:`ordered_offsets`).

Null user keys form one user of their own, ordered first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.functions.columns import EPOCH_NTZ, key_parts, unix_micros_ntz
from clickpath.sources.tables import new_run_dir

DEFAULT_CHUNK_SECONDS = 900
#: Events of a user that one task sorts at most; users with more are cut into chunks.
HEAVY_ROWS = 200_000

# Internal column names; all start with a prefix no input column uses.
_UK, _UN, _T, _CHUNK = "_cp_uk", "_cp_un", "_cp_t", "_cp_chunk"
_FLAG, _R, _LSTART, _SEGEND = "_cp_flag", "_cp_r", "_cp_lstart", "_cp_segend"
_KEYS = [_UK, _UN]
_CHUNK_KEYS = [_UK, _UN, _CHUNK]


@dataclass(frozen=True)
class SessionRule:
    """When a new session starts.

    ``gap_seconds``: inactivity threshold in seconds, or None for no time limit.
    ``gap_inclusive``: True splits at a gap of exactly ``gap_seconds``.
    ``change_cols``: columns whose change (null-safe) starts a session.
    """

    gap_seconds: int | None = None
    gap_inclusive: bool = True
    change_cols: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.gap_seconds is not None and self.gap_seconds <= 0:
            raise ValueError("gap_seconds must be positive")
        if self.gap_seconds is None and not self.change_cols:
            raise ValueError("a session rule needs a gap, change columns or both")

    def gap_split(self, later_t: Column, earlier_t: Column) -> Column:
        if self.gap_seconds is None:
            return F.lit(False)
        diff = later_t - earlier_t
        gap = self.gap_seconds * 1_000_000
        return diff >= gap if self.gap_inclusive else diff > gap


def gap_rule(minutes: int = 5) -> SessionRule:
    """Inactivity sessions: a gap of at least ``minutes`` splits."""
    return SessionRule(gap_seconds=int(minutes * 60), gap_inclusive=True)


def change_rule(*cols: str) -> SessionRule:
    """Change sessions: any change of ``cols`` splits, with no time limit."""
    return SessionRule(change_cols=tuple(cols))


def gap_and_change_rule(minutes: int, *cols: str) -> SessionRule:
    """A change of ``cols`` or a gap of more than ``minutes`` splits."""
    return SessionRule(gap_seconds=int(minutes * 60), gap_inclusive=False, change_cols=tuple(cols))


class SessionPlan:
    """Lazily sessionized events; pick the output shape with a method.

    * :meth:`events` - every event with its session number and bounds;
    * :meth:`facts` - one row per session and value of some columns;
    * :meth:`sessions` - one row per session.
    """

    def __init__(
        self,
        events: DataFrame,
        rule: SessionRule,
        *,
        user: str,
        time: str,
        tie_breakers: Sequence[str],
        chunk_seconds: int,
        heavy_rows: int,
        end: str | None = None,
        weight: str | None = None,
    ) -> None:
        if chunk_seconds <= 0:
            raise ValueError("chunk_seconds must be positive")
        if end is not None and rule.change_cols:
            raise ValueError("intervals can only be merged by an inactivity gap")
        self.rule = rule
        self.user = user
        self.time = time
        self.end = end
        self.weight = weight
        self.chunk_seconds = chunk_seconds
        self.heavy_rows = heavy_rows
        self.user_type = events.schema[user].dataType
        self.event_columns = events.columns
        self.order = [F.col(time)] + [F.col(c).asc_nulls_first() for c in tie_breakers]
        self.order_struct = F.struct(F.col(time), *[F.col(c) for c in tie_breakers])
        uk, un = key_parts(F.col(user), self.user_type)
        self.base = events.where(F.col(time).isNotNull()).withColumns({_UK: uk, _UN: un, _T: unix_micros_ntz(time)})

    @cached_property
    def parts(self) -> list[_WholeUsers | _ChunkedUsers]:
        """Ordinary and heavy users, each with the plan that suits them."""
        if not self.heavy_rows:
            return [_ChunkedUsers(self.base, self)]
        counts = self.base.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_cp_n"))
        heavy = written(counts.where(F.col("_cp_n") > self.heavy_rows).select(*_KEYS), "heavy-users")
        if heavy.isEmpty():
            return [_WholeUsers(self.base, self)]
        return [
            _WholeUsers(self.base.join(heavy, on=_KEYS, how="left_anti"), self),
            _ChunkedUsers(self.base.join(heavy, on=_KEYS, how="left_semi"), self),
        ]

    def count_rows(self) -> Column:
        return F.count(F.lit(1)) if self.weight is None else F.sum(self.weight)

    def _offsets(self, numbering: str) -> DataFrame | None:
        """Sessions of all users before each one, or None where every user starts at 1."""
        if numbering == "per_user":
            return None
        if numbering != "global":
            raise ValueError("numbering must be 'global' or 'per_user'")
        return ordered_offsets(reduce(DataFrame.unionByName, (part.user_counts() for part in self.parts)), "sessions")

    def events(self, *, numbering: str = "global", id_col: str = "session_id") -> DataFrame:
        """Every event with ``id_col``, ``session_start`` and ``session_end`` added.

        ``numbering='global'`` numbers all sessions 1..N by user (null first, then
        the key's order) and session order; ``'per_user'`` restarts at 1 per user.
        """
        offsets = self._offsets(numbering)
        return reduce(DataFrame.unionByName, (part.events(offsets, id_col) for part in self.parts))

    def facts(
        self,
        by: Sequence[str] = (),
        *,
        numbering: str = "per_user",
        id_col: str = "session_no",
        aggs: Mapping[str, tuple[str, Column]] | None = None,
    ) -> DataFrame:
        """One row per session and distinct value of ``by``.

        Columns: the user column, ``id_col``, ``session_start``, ``session_end``,
        ``duration`` (whole seconds), ``rows`` (events of the session with that
        value, repeats included), the ``by`` columns and one column per entry of
        ``aggs``: ``{name: (kind, expression)}`` with kind ``"max"``, ``"min"`` or
        ``"sum"``.
        """
        extra = dict(aggs or {})
        for kind, _ in extra.values():
            if kind not in ("max", "min", "sum"):
                raise ValueError(f"aggregate kind must be max, min or sum, not {kind!r}")
        offsets = self._offsets(numbering)
        out = reduce(DataFrame.unionByName, (part.facts(list(by), offsets, id_col, extra) for part in self.parts))
        return out.select(
            F.when(F.col(_UN), F.lit(None).cast(self.user_type)).otherwise(F.col(_UK)).alias(self.user),
            id_col,
            "session_start",
            "session_end",
            F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")).alias("duration"),
            "rows",
            *by,
            *extra,
        )

    def sessions(self, *, numbering: str = "per_user", id_col: str = "session_no") -> DataFrame:
        """One row per session: user, id, ``session_start``, ``session_end``,
        ``duration`` and ``event_count`` (rows, repeats included)."""
        return self.facts((), numbering=numbering, id_col=id_col).withColumnRenamed("rows", "event_count")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, computed once and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _WholeUsers:
    """Sessions of users whose events fit in one task: a window per user, nothing to correct."""

    def __init__(self, base: DataFrame, plan: SessionPlan) -> None:
        self.plan = plan
        w = Window.partitionBy(*_KEYS).orderBy(*plan.order)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # Taken from the events' own columns, as every further one would be shuffled along.
        before = F.lag(plan.time).over(w) if plan.end is None else F.max(plan.end).over(w.rowsBetween(Window.unboundedPreceding, -1))
        split = before.isNull() | plan.rule.gap_split(unix_micros_ntz(plan.time), unix_micros_ntz(before))
        for c in plan.rule.change_cols:
            split = split | ~F.col(c).eqNullSafe(F.lag(c).over(w))
        self.rows = base.withColumn(_FLAG, split).withColumn(_R, F.sum(F.col(_FLAG).cast("long")).over(running))

    def user_counts(self) -> DataFrame:
        return self.rows.groupBy(*_KEYS).agg(F.max(_R).alias("sessions"))

    @staticmethod
    def _numbered(rows: DataFrame, offsets: DataFrame | None, id_col: str) -> DataFrame:
        if offsets is None:
            return rows.withColumn(id_col, F.col(_R))
        return rows.join(offsets, on=_KEYS, how="inner").withColumn(id_col, F.col("_cp_offset") + F.col(_R))

    def events(self, offsets: DataFrame | None, id_col: str) -> DataFrame:
        plan, session = self.plan, Window.partitionBy(*_KEYS, _R)
        bounded = self.rows.withColumn("session_start", F.min(plan.time).over(session)).withColumn(
            "session_end", F.max(plan.end or plan.time).over(session)
        )
        user = F.when(~F.col(_UN), F.col(_UK)).alias(plan.user)  # as the key holds it, it isn't shuffled twice
        columns = [user if c == plan.user else c for c in plan.event_columns]
        return self._numbered(bounded, offsets, id_col).select(*columns, id_col, "session_start", "session_end")

    def facts(self, by: list[str], offsets: DataFrame | None, id_col: str, extra: dict) -> DataFrame:
        plan = self.plan
        rows = self.rows.groupBy(*_KEYS, _R, *by).agg(
            F.min(plan.time).alias("session_start"),
            F.max(plan.end or plan.time).alias("session_end"),
            plan.count_rows().alias("rows"),
            *[getattr(F, kind)(expr).alias(name) for name, (kind, expr) in extra.items()],
        )
        if by:
            session = Window.partitionBy(*_KEYS, _R)
            rows = rows.withColumn("session_start", F.min("session_start").over(session)).withColumn(
                "session_end", F.max("session_end").over(session)
            )
        return self._numbered(rows, offsets, id_col).select(*_KEYS, id_col, "session_start", "session_end", "rows", *by, *extra)


class _ChunkedUsers:
    """Sessions of users of any size, cut into chunks whose edges are corrected afterwards."""

    def __init__(self, base: DataFrame, plan: SessionPlan) -> None:
        self.plan = plan
        self.end = plan.end or plan.time
        rule, time, end = plan.rule, plan.time, plan.end
        base = base.withColumn(_CHUNK, F.floor(F.col(_T) / F.lit(plan.chunk_seconds * 1_000_000)).cast("long"))
        w = Window.partitionBy(*_CHUNK_KEYS).orderBy(*plan.order)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        first_row = F.lag(_T).over(w).isNull()
        if end is None:
            prev_end = F.lag(_T).over(w)
            run_end = F.col(time)
        else:
            # An interval from an earlier chunk can reach past later starts, so the
            # latest end of all earlier chunks is carried into each chunk.
            ends = base.groupBy(*_CHUNK_KEYS).agg(F.max(unix_micros_ntz(end)).alias("_cp_m"))
            before = Window.partitionBy(*_KEYS).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
            carry = ends.select(*_CHUNK_KEYS, F.max("_cp_m").over(before).alias("_cp_carry"))
            base = base.join(carry, on=_CHUNK_KEYS, how="inner")
            local = F.max(unix_micros_ntz(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
            prev_end = F.greatest(local, F.col("_cp_carry"))
            run_end = F.max(F.col(end)).over(running)
        split = rule.gap_split(F.col(_T), prev_end)
        for c in rule.change_cols:
            split = split | ~F.col(c).eqNullSafe(F.lag(c).over(w))
        flagged = base.withColumn(_FLAG, ~first_row & split)
        self.rows = (
            flagged.withColumn(_R, F.sum(F.col(_FLAG).cast("long")).over(running))
            .withColumn(_LSTART, F.max(F.when(F.col(_FLAG), F.col(time))).over(running))
            .withColumn("_cp_rend", run_end)
        )

    @cached_property
    def fix(self) -> DataFrame:
        """Per-chunk corrections, one row per user and chunk.

        With global numbering they feed the final join and the offsets, and Spark would
        recompute their windows for each use, so they are written once.
        """
        return written(self._chunk_corrections(), "session-chunks")

    def _chunk_corrections(self) -> DataFrame:
        rule, time = self.plan.rule, self.plan.time
        aggs = [
            F.min(time).alias("first_time"),
            F.max("_cp_rend").alias("last_time"),
            F.min(_T).alias("first_t"),
            F.max(unix_micros_ntz(self.end)).alias("last_t"),
            F.max(_R).alias("n_int"),
            F.max(F.when(F.col(_FLAG), F.col(time))).alias("last_int_start"),
            F.max(F.when(F.col(_R) == 0, F.col("_cp_rend"))).alias("head_end"),
        ]
        if rule.change_cols:
            vals = F.struct(*[F.col(c) for c in rule.change_cols])
            aggs.append(F.min_by(vals, self.plan.order_struct).alias("first_vals"))
            aggs.append(F.max_by(vals, self.plan.order_struct).alias("last_vals"))
        summary = self.rows.groupBy(*_CHUNK_KEYS).agg(*aggs)

        w = Window.partitionBy(*_KEYS).orderBy(_CHUNK)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        prev_end = F.max("last_t").over(before)
        split = prev_end.isNull() | rule.gap_split(F.col("first_t"), prev_end)
        if rule.change_cols:
            prev_vals = F.lag("last_vals").over(w)
            for c in rule.change_cols:
                split = split | ~F.col(f"first_vals.{c}").eqNullSafe(prev_vals[c])
        s1 = summary.withColumn("f1", split).withColumn("starts", F.col("f1").cast("long") + F.col("n_int"))
        s2 = (
            s1.withColumn("offset", F.coalesce(F.sum("starts").over(before), F.lit(0).cast("long")))
            .withColumn(
                "carried_start",
                F.last(F.coalesce("last_int_start", F.when(F.col("f1"), F.col("first_time"))), ignorenulls=True).over(
                    before
                ),
            )
            .withColumn("carried_end", F.max("last_time").over(before))
            .withColumn("cum_end", F.max("last_time").over(upto))
            .withColumn("next_f1", F.lead("f1").over(w))
            .withColumn("next_n_int", F.lead("n_int").over(w))
            .withColumn("next_head_end", F.lead("head_end").over(w))
        )
        ends_here = (
            F.when(F.col("next_f1").isNull() | F.col("next_f1"), F.col("cum_end"))
            .when(F.col("next_n_int") > 0, F.greatest("cum_end", "next_head_end"))
        )
        wdesc = Window.partitionBy(*_KEYS).orderBy(F.col(_CHUNK).desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return s2.withColumn("_x", ends_here).select(
            *_CHUNK_KEYS,
            "f1",
            "n_int",
            "offset",
            "starts",
            "carried_end",
            F.when(F.col("f1"), F.col("first_time")).otherwise(F.col("carried_start")).alias("head_start"),
            F.last("_x", ignorenulls=True).over(wdesc).alias("tail_end"),
        )

    def user_counts(self) -> DataFrame:
        return self.fix.groupBy(*_KEYS).agg(F.sum("starts").alias("sessions"))

    def _fix_with_base(self, offsets: DataFrame | None) -> DataFrame:
        if offsets is None:
            return self._chunk_corrections().withColumn("_cp_base", F.lit(0).cast("long"))
        return self.fix.join(offsets, on=_KEYS, how="inner").withColumn("_cp_base", F.col("_cp_offset"))

    def events(self, offsets: DataFrame | None, id_col: str) -> DataFrame:
        seg = Window.partitionBy(*_CHUNK_KEYS, _R)
        rows = self.rows.withColumn(_SEGEND, F.max("_cp_rend").over(seg))
        joined = rows.join(self._fix_with_base(offsets), on=_CHUNK_KEYS, how="inner")
        return joined.select(
            *self.plan.event_columns,
            (F.col("_cp_base") + F.col("offset") + F.col("f1").cast("long") + F.col(_R)).alias(id_col),
            F.coalesce(F.col(_LSTART), F.col("head_start")).alias("session_start"),
            F.when(F.col(_R) == F.col("n_int"), F.col("tail_end"))
            .otherwise(F.greatest(F.col(_SEGEND), F.col("carried_end")))
            .alias("session_end"),
        )

    def facts(self, by: list[str], offsets: DataFrame | None, id_col: str, extra: dict) -> DataFrame:
        """Events are grouped per chunk segment first, on the partitions of the
        sessionizing shuffle, so only segment rows cross the network afterwards."""
        seg_rows = self.rows.groupBy(*_CHUNK_KEYS, _R, *by).agg(
            F.min(self.plan.time).alias("_cp_smin"),
            F.max("_cp_rend").alias("_cp_smax"),
            self.plan.count_rows().alias("_cp_n"),
            *[getattr(F, kind)(expr).alias(f"_cp_x_{name}") for name, (kind, expr) in extra.items()],
        )
        seg_w = Window.partitionBy(*_CHUNK_KEYS, _R)
        seg_rows = seg_rows.withColumn("_cp_segmin", F.min("_cp_smin").over(seg_w)).withColumn(
            "_cp_segmax", F.max("_cp_smax").over(seg_w)
        )
        fix = self._fix_with_base(offsets)
        j = seg_rows.join(fix, on=_CHUNK_KEYS, how="inner").select(
            *_KEYS,
            *by,
            (F.col("_cp_base") + F.col("offset") + F.col("f1").cast("long") + F.col(_R)).alias(id_col),
            F.when(F.col(_R) > 0, F.col("_cp_segmin")).otherwise(F.col("head_start")).alias("_cp_start"),
            F.when(F.col(_R) == F.col("n_int"), F.col("tail_end"))
            .otherwise(F.greatest(F.col("_cp_segmax"), F.col("carried_end")))
            .alias("_cp_end"),
            "_cp_n",
            *[f"_cp_x_{name}" for name in extra],
        )
        return j.groupBy(*_KEYS, id_col, *by).agg(
            F.min("_cp_start").alias("session_start"),
            F.max("_cp_end").alias("session_end"),
            F.sum("_cp_n").alias("rows"),
            *[getattr(F, kind)(f"_cp_x_{name}").alias(name) for name, (kind, _) in extra.items()],
        )


def sessionize(
    events: DataFrame,
    rule: SessionRule,
    *,
    user: str = "user_id",
    time: str = "event_time",
    tie_breakers: Sequence[str] | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    heavy_rows: int = HEAVY_ROWS,
    end: str | None = None,
    weight: str | None = None,
) -> SessionPlan:
    """Sessionize ``events`` per ``user`` by ``rule``; rows with a null time are left out.

    Events are ordered by ``time``, then ``tie_breakers`` (default: the rule's
    change columns, then ``event_id`` when present), nulls first.

    Users with more than ``heavy_rows`` events (0: all users) are worked on in time chunks.

    With ``end`` each row is an interval ``[time, end]`` (for instance a stored
    session) and a gap is measured from the latest end seen so far; ``weight``
    names a column counted instead of 1 per row in the ``rows`` of :meth:`SessionPlan.facts`.
    """
    if tie_breakers is None:
        tie_breakers = list(rule.change_cols) + (["event_id"] if "event_id" in events.columns else [])
    return SessionPlan(
        events,
        rule,
        user=user,
        time=time,
        tie_breakers=tie_breakers,
        chunk_seconds=chunk_seconds,
        heavy_rows=heavy_rows,
        end=end,
        weight=weight,
    )


# -- global numbering ------------------------------------------------------------
def ordered_offsets(counts: DataFrame, count_col: str) -> DataFrame:
    """Exclusive prefix sums of ``count_col`` in key order (null key first).

    ``counts`` has the internal key columns ``_cp_uk, _cp_un`` and one row per key.
    Spark samples the keys and cuts them into ranges of about equal size, whatever they
    look like; the ranges are written once, so that every later step sees the same ones.
    Only their totals, one row per range, are summed in a single partition.
    Returns ``_cp_uk, _cp_un, _cp_offset``.
    """
    order = [F.col(_UN).desc(), F.col(_UK)]
    counted = written(counts.select(*_KEYS, F.col(count_col).alias("_cp_n")), "user-counts")
    ranges = written(counted.repartitionByRange(*order).withColumn("_cp_range", F.spark_partition_id()), "user-ranges")
    before = (Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    totals = ranges.groupBy("_cp_range").agg(F.sum("_cp_n").alias("_cp_total"))
    starts = totals.select("_cp_range", F.coalesce(F.sum("_cp_total").over(Window.orderBy("_cp_range").rowsBetween(*before)), zero).alias("_cp_start"))
    within = Window.partitionBy("_cp_range").orderBy(*order).rowsBetween(*before)
    placed = ranges.withColumn("_cp_before", F.coalesce(F.sum("_cp_n").over(within), zero))
    return placed.join(starts, on="_cp_range", how="inner").select(*_KEYS, (F.col("_cp_start") + F.col("_cp_before")).alias("_cp_offset"))


def consecutive_gaps(
    events: DataFrame,
    *,
    user: str = "user_id",
    time: str = "event_time",
    tie_breakers: Sequence[str] = ("event_id",),
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per event after a user's first: ``user, gap_seconds``.

    The gap is the event's time minus the previous event's time in the user's order,
    in whole seconds rounded down (exact for sub-second times).  Like the
    sessionizer, events are split into per-user time chunks; a chunk's first gap is
    taken from the previous chunk's last time.
    """
    user_type = events.schema[user].dataType
    uk, un = key_parts(F.col(user), user_type)
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(time))
    base = (
        events.where(F.col(time).isNotNull())
        .select(uk.alias(_UK), un.alias(_UN), micros.alias(_T), *[F.col(c) for c in tie_breakers])
        .withColumn(_CHUNK, F.floor(F.col(_T) / F.lit(chunk_seconds * 1_000_000)).cast("long"))
    )
    w = Window.partitionBy(*_CHUNK_KEYS).orderBy(F.col(_T), *[F.col(c).asc_nulls_first() for c in tie_breakers])
    local = base.withColumn("_cp_prev", F.lag(_T).over(w))
    ends = local.groupBy(*_CHUNK_KEYS).agg(F.max(_T).alias("_cp_last"))
    carried = ends.select(
        *_CHUNK_KEYS, F.lag("_cp_last").over(Window.partitionBy(*_KEYS).orderBy(_CHUNK)).alias("_cp_carry")
    )
    joined = local.join(carried, on=_CHUNK_KEYS, how="inner")
    prev = F.coalesce(F.col("_cp_prev"), F.col("_cp_carry"))
    return joined.where(prev.isNotNull()).select(
        F.when(F.col(_UN), F.lit(None).cast(user_type)).otherwise(F.col(_UK)).alias(user),
        F.floor((F.col(_T) - prev) / F.lit(1_000_000)).cast("long").alias("gap_seconds"),
    )
