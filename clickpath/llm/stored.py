"""Intermediate tables in the folder that all executors share, and columns that steps don't touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpath.sources.tables import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back, so that later steps survive lost executors.

    Compressed with zstd, as these tables hold whole texts and token ids and several of them lie on disk at a time.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def widened(schema: StructType, added: str) -> StructType:
    """``schema`` with the fields that the DDL text ``added`` names behind it."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])


def beside_other_columns(documents: DataFrame, needed: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to the ``needed`` columns; the others ride along in one struct, so no name of theirs can clash."""
    others = [c for c in documents.columns if c not in needed]
    own = [c for c in documents.columns if c in needed]
    done = step(documents.select(*own, F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")) if others else documents)
    return done.select(*(F.col(c) if c in needed else F.col("other_columns").getField(c).alias(c) for c in documents.columns))
