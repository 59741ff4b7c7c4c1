"""Shopper reports over ``page_events``; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import companions, shoppers
from clickpath.plans.clicks import aggregated_sessions, gap_session_plan
from clickpath.sources.tables import page_events


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, product interests that got from impression to page, cart and purchase."""
    return shoppers.purchase_funnel(page_events(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products put in a cart and neither removed nor bought since."""
    return shoppers.open_carts(page_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first week come back in each later one."""
    return shoppers.weekly_retention(page_events(spark, data_dir))


def heavy_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who click or return as often as crawlers, with their share of all rows."""
    return shoppers.heavy_users(page_events(spark, data_dir), aggregated_sessions(spark, data_dir))


def companion_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each product, the ``n`` products most often looked at in the same 5-minute session."""
    return companions.companions(gap_session_plan(page_events(spark, data_dir)).facts(("product",)), n)
