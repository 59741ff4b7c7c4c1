"""What shoppers do over time: purchase funnel, open carts, retention, heavy users.

Inputs are click events with ``event_id``, ``user_id``, ``category``, ``product``,
``event_time`` and ``event_type``.  Repeated rows change nothing unless said otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FUNNEL = {"seen": "impression", "opened": "page open", "added": "add to cart", "bought": "purchase"}
CART_EVENTS = ("add to cart", "remove from cart", "purchase")


def _known(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("product").isNotNull() & F.col("event_time").isNotNull())


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per category, how many interests were seen, opened, added and bought.

    An interest is one user's interest in one product of one category.  It reaches a
    stage when the stage's event is no earlier than the first event that reached the
    stage before.  Repeated events go before the shuffle, so a window holds at most
    one user's distinct event times on one product.
    """
    interest = ["user_id", "category", "product"]
    steps = _known(events).where(F.col("event_type").isin(*FUNNEL.values()))
    steps = steps.select(*interest, "event_time", "event_type").distinct()
    so_far = Window.partitionBy(*interest).orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = None
    for stage, event_type in FUNNEL.items():
        reached = F.col("event_type") == event_type
        steps = steps.withColumn(stage, reached if before is None else reached & F.max(before).over(so_far))
        before = stage
    reached = steps.groupBy(*interest).agg(*[F.max(stage).alias(stage) for stage in FUNNEL])
    return reached.where("seen").groupBy("category").agg(*[F.count_if(stage).alias(stage) for stage in FUNNEL])


def open_carts(events: DataFrame) -> DataFrame:
    """Products whose last cart event by a user, by time then event id, put them in the cart.

    Returns ``user_id, product, category, added_at``.  One removal or purchase
    empties the cart of that product, whatever the quantity.
    """
    last = (
        _known(events)
        .where(F.col("event_type").isin(*CART_EVENTS))
        .groupBy("user_id", "product")
        .agg(F.max_by(F.struct("event_type", "category", "event_time"), F.struct("event_time", "event_id")).alias("last"))
    )
    return last.where(F.col("last.event_type") == "add to cart").select(
        "user_id", "product", "last.category", F.col("last.event_time").alias("added_at")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in each week, how many are active in each later one.

    Weeks start on Monday.  Returns ``cohort_week, weeks_later, users, share``, with
    the share of the cohort's users; weeks without any active user have no row.
    """
    day = F.to_date("event_time")
    active = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    # A user has one entry per calendar week, however many events.
    weeks = active.groupBy("user_id").agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_later")
    users = visits.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max("users").over(Window.partitionBy("cohort_week"))  # all of them are active in their first week
    return users.withColumn("share", F.col("users") / cohort)


def heavy_users(events: DataFrame, sessions: DataFrame, min_clicks_per_day: float = 1000, min_sessions: int = 500) -> DataFrame:
    """Users whose clicks per active day or number of sessions reach a crawler's.

    ``sessions`` has a row per session with its ``user_id``.  Returns ``user_id,
    clicks, clicks_per_day, sessions, row_count, share``: clicks are distinct events
    with a time; ``row_count`` and its ``share`` of the table count every row.
    Counts shrink by event, then by day, so no task meets all rows of one user.
    """
    by_event = events.groupBy("user_id", "event_id").agg(F.count(F.lit(1)).alias("rows"), F.max(F.to_date("event_time")).alias("day"))
    by_day = by_event.groupBy("user_id", "day").agg(F.count("day").alias("clicks"), F.sum("rows").alias("rows"))
    by_user = by_day.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("clicks").alias("clicks"),
        F.try_divide(F.sum("clicks"), F.count("day")).alias("clicks_per_day"),
        F.sum("rows").alias("row_count"),
    )
    counts = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    rows = events.agg(F.count(F.lit(1))).scalar()
    found = by_user.join(counts, "user_id", "left").withColumn("sessions", F.coalesce("sessions", F.lit(0).cast("long")))
    return found.where((F.col("clicks_per_day") >= min_clicks_per_day) | (F.col("sessions") >= min_sessions)).select(
        "user_id", "clicks", "clicks_per_day", "sessions", "row_count", (F.col("row_count") / rows).alias("share")
    )
