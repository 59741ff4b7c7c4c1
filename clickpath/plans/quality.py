"""Data-quality reports over ``page_events``; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import quality
from clickpath.sources.tables import PAGE_EVENT_COLUMNS, page_events


def dedup_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id; repeated deliveries removed."""
    return quality.dedup_events(page_events(spark, data_dir)).select(*PAGE_EVENT_COLUMNS)


def tagged_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its first problem (``no_event_time``, ``repeat``) or null."""
    return quality.tag_problems(page_events(spark, data_dir)).select(*PAGE_EVENT_COLUMNS, "problem")


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings differing only in case or surrounding spaces."""
    return quality.category_variants(page_events(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products seen under two or more category values."""
    return quality.product_category_conflicts(page_events(spark, data_dir))


def late_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived more than ten minutes behind the stream's event-time progress."""
    return quality.late_events(page_events(spark, data_dir))
