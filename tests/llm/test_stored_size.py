"""Intermediate tables take little room on disk."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from clickpath.llm.stored import stored


def test_stored_token_ids_are_compressed(spark, tmp_path):
    # Made-up token ids, small ones far more frequent than large ones.
    rows = spark.range(2000, numPartitions=1).select(F.transform(F.sequence(F.lit(1), F.lit(200)), lambda i: (50_000 * F.pow(F.abs(F.sin(i * (F.col("id") + 1))), 6)).cast("int")).alias("ids"))
    size = lambda files: sum(Path(urlparse(file).path).stat().st_size for file in files)
    rows.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    kept = stored(rows, "token-ids")
    assert size(kept.inputFiles()) < 0.95 * size(spark.read.parquet(str(tmp_path / "plain")).inputFiles())
    assert kept.exceptAll(rows).isEmpty() and kept.count() == 2000
