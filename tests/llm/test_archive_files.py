"""Where archive files end."""

from pyspark.sql import functions as F

from clickpath.llm import warc


def test_files_end_by_compressed_size(spark, tmp_path):
    noise = F.expr("array_join(transform(sequence(1, 8000), i -> sha2(concat(id, ' ', i), 512)), '')")
    pages = spark.range(0, 90, 1, 8).select(F.col("id").alias("page_id"), F.lit("http://h/").alias("url"), noise.alias("html"))
    files = warc.write_warc(pages, str(tmp_path / "pages")).collect()
    assert len(files) == 2 and len({f["shard"] for f in files}) == 1 and sum(f["records"] for f in files) == 90
