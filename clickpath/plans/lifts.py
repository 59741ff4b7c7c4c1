"""Lift-car reports over the ``car_updates`` and ``pickup_requests`` tables.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
The current snapshot is every car's last report by ``(reported_at, update_id)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import sorted_set
from clickpath.operators import lifts
from clickpath.sources.tables import car_updates, pickup_requests, read_table

DEFAULT_AS_OF = datetime(2026, 3, 15, 12, 0, 0)


def normalize_car_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car log without repeated reports, goal floors as sorted sets."""
    return lifts.normalize_car_updates(car_updates(spark, data_dir)).select(
        "update_id", "bank_id", "car_id", "floor", "goal_floors", "reported_at"
    )


def car_state_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every car's current state: its last report, with heading."""
    return lifts.car_states(car_updates(spark, data_dir))


def car_state_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every car's state from the reports made up to and including ``as_of``."""
    return lifts.car_states(car_updates(spark, data_dir), as_of=as_of)


def _snapshot_matches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cars = lifts.car_states(car_updates(spark, data_dir))
    return cars, lifts.match_requests(pickup_requests(spark, data_dir), cars)


def nearest_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's nearest eligible car in the current snapshot."""
    _, m = _snapshot_matches(spark, data_dir)
    return m.where(F.col("car_id").isNotNull()).select("request_id", "bank_id", "car_id", "distance")


def unmatched_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests no car of their bank is eligible for, banks without cars included."""
    _, m = _snapshot_matches(spark, data_dir)
    return m.where(F.col("car_id").isNull()).select("request_id", "bank_id", "floor", "direction", "requested_at")


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request with its chosen car and distance, null when none."""
    _, m = _snapshot_matches(spark, data_dir)
    return m.select("request_id", "bank_id", "car_id", "distance")


def merged_goal_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's goals after adding the pickups assigned to it."""
    cars, m = _snapshot_matches(spark, data_dir)
    return lifts.merge_stops(cars, m)


def bank_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank: idle, rising and falling cars; distinct and unserved requests."""
    cars, m = _snapshot_matches(spark, data_dir)
    return lifts.bank_status(cars, m)


def queued_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank's queue served in order, assignments changing car goals."""
    cars = lifts.car_states(car_updates(spark, data_dir))
    return lifts.queued_dispatch(pickup_requests(spark, data_dir), cars)


def asof_nearest_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request matched against car states as reported at its own time."""
    return lifts.asof_nearest_car(pickup_requests(spark, data_dir), car_updates(spark, data_dir))


def car_report_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car: reports, first and last report, longest silence in seconds."""
    return lifts.report_cadence(car_updates(spark, data_dir))


def bank_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank and day, how long its cars stood idle, headed up or headed down."""
    return lifts.bank_utilization(car_updates(spark, data_dir))


def pickup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank, floor and way: distinct requests, mean trip, first and last time."""
    return lifts.pickup_demand(pickup_requests(spark, data_dir))


def supplier_cars(supplier: DataFrame) -> DataFrame:
    """Suppliers as stand-in cars: bank = nation, floor = balance / 100, and a
    heading of ``suppkey mod 3 - 1`` with one goal one floor that way."""
    h = F.pmod(F.col("s_suppkey"), F.lit(3)) - 1
    floor = F.floor(F.col("s_acctbal") / 100).cast("long")
    return supplier.where(F.col("s_nationkey").isNotNull() & F.col("s_acctbal").isNotNull()).select(
        F.col("s_nationkey").cast("long").alias("bank_id"),
        F.col("s_suppkey").alias("car_id"),
        floor.alias("floor"),
        h.cast("long").alias("heading"),
        sorted_set(F.when(h == 0, F.array().cast("array<bigint>")).otherwise(F.array(floor + h))).alias(
            "goal_floors"
        ),
    )


def customer_requests(customer: DataFrame) -> DataFrame:
    """Customers as stand-in pickup calls: bank = nation, floor = balance / 100,
    direction = ``custkey mod 7 - 3``."""
    return customer.where(F.col("c_nationkey").isNotNull() & F.col("c_acctbal").isNotNull()).select(
        F.col("c_custkey").alias("request_id"),
        F.col("c_nationkey").cast("long").alias("bank_id"),
        F.floor(F.col("c_acctbal") / 100).cast("long").alias("floor"),
        (F.pmod(F.col("c_custkey"), F.lit(7)) - 3).cast("long").alias("direction"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
    )


def adapted_nearest_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest eligible stand-in car per stand-in request on supplier and customer."""
    cars = supplier_cars(read_table(spark, data_dir, "supplier"))
    reqs = customer_requests(read_table(spark, data_dir, "customer"))
    return lifts.nearest_car(reqs, cars).select("request_id", "car_id", "distance")
