"""Products that are looked at together, counted over sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.sources.tables import new_run_dir

#: Products of a session that are paired with all its others by one task.
BLOCK_PRODUCTS = 512


def companions(visits: DataFrame, n: int = 10, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product the ``n`` others that most sessions hold too.

    ``visits`` has one row per session and product: ``user_id, session_no, product``; null
    products count as none.  Returns ``product, companion, sessions, position``, ties in
    code point order.

    A session's products are dealt to blocks, and every block meets all products of the
    session, so a crawler's session over the whole catalogue is spread over many tasks.
    Pairs are counted once for both directions, by numbers instead of names.
    """
    spark = visits.sparkSession
    path = new_run_dir(spark, "product-visits")
    seen = visits.where(F.col("product").isNotNull())
    names = seen.select("product").distinct().withColumn("number", F.monotonically_increasing_id())
    names.write.parquet(f"{path}/names")
    names = spark.read.parquet(f"{path}/names")
    session = F.struct(F.col("user_id").isNull().alias("unnamed"), F.coalesce("user_id", F.lit("")).alias("user"), "session_no")
    seen.join(names, on="product").select(session.alias("session"), "number").distinct().write.parquet(f"{path}/visits")
    seen = spark.read.parquet(f"{path}/visits")

    blocks = seen.groupBy("session").agg(F.ceil(F.count(F.lit(1)) / block_products).alias("blocks"), F.count(F.lit(1)).alias("size"))
    sized = seen.join(blocks.where(F.col("size") > 1), on="session")
    dealt = sized.select("session", F.col("number").alias("a"), F.pmod(F.xxhash64("number"), "blocks").alias("block"))
    everywhere = sized.select("session", F.col("number").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = dealt.join(everywhere, on=["session", "block"]).where(F.col("a") < F.col("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))

    both = counted.withColumn("pair", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    named = both.select(F.col("pair.a").alias("number"), F.col("pair.b").alias("other"), "sessions").join(
        names.select(F.col("number").alias("other"), F.col("product").alias("companion")), on="other"
    )
    best = Window.partitionBy("number").orderBy(F.col("sessions").desc(), "companion")
    ranked = named.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
    return ranked.join(names, on="number").select("product", "companion", "sessions", F.col("position").cast("long").alias("position"))
