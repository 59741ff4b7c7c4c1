"""Mix document sources to target weights along a training schedule.

Each source gets a share of all words by weight, at most ``MAX_REPEATS`` times
what it has.  A source's documents are laid end to end in hash order, as often as
its target needs.  Its weight may rise or fall during training: the integral of
that schedule is the source's cumulative demand, and its inverse turns a place in
the source's word stream into a position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import beside_other_columns, stored
from clickpath.sources.tables import read_table

#: Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source's weight at the start and at the end of training, times its weight;
#: each pair averages 1, so the schedule moves words but doesn't change totals.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
MAX_REPEATS = 3
#: Each source's documents are summed in so many hash ranges, so that no task gets a whole source.
RANGES = 1024

WORD = r"[^\x20\x09-\x0D]+"
_KEY = ["source_missing", "source_text"]


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _keyed(documents: DataFrame) -> DataFrame:
    place = F.xxhash64("doc_id", F.lit("mixture"))
    return (
        documents.withColumn("source_missing", F.col("source").isNull())
        .withColumn("source_text", F.coalesce(F.col("source"), F.lit("")))
        .withColumn("size", word_count(F.col("text")))
        .withColumn("place", place)
        .withColumn("hash_range", F.pmod("place", F.lit(RANGES)))
    )


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from one row per source with its ``source_size``.

    With sources ordered by the level at which they are used up, the common level
    is the largest share that what is left gives per unit of weight.
    """
    every = Window.orderBy(*_KEY)
    by_limit = Window.orderBy("limit", *_KEY)
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    number = F.row_number().over(every) - 1
    cycle = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("number") % len(weights)).cast("int") + 1)
    most = F.col("source_size") * float(max_repeats)
    return (
        totals.withColumn("number", number)
        .withColumn("weight", cycle(weights))
        .withColumn("ramp_from", cycle([a for a, _ in RAMPS]))
        .withColumn("ramp_to", cycle([b for _, b in RAMPS]))
        .withColumn("limit", most / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("all_words") - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least(most, F.col("level") * F.col("weight")))
        .select(*_KEY, "source_size", "target", "ramp_from", "ramp_to")
    )


def training_position(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source whose weight goes linearly from ``start`` to ``end`` has given ``share`` of its words."""
    slope, area = end - start, (start + end) / 2
    return F.when(slope == 0, share).otherwise((F.sqrt(start * start + 2 * slope * area * share) - start) / F.when(slope == 0, 1.0).otherwise(slope))


def mix(documents: DataFrame) -> DataFrame:
    """``documents`` with size, source_size, target, copies and positions.

    ``copies`` says how often the mix takes a document, ``positions`` when (one
    value from 0 to 1 per copy).  A copy is taken if more than half of it lies
    within its source's target, so a source misses its target by at most half a
    document.  Null texts have size 0; null sources form one source; repeated rows
    count each.  Input columns of the added names are replaced.
    """
    added = ["size", "source_size", "target", "copies", "positions", "place", "hash_range", "before", *_KEY]
    keyed = _keyed(documents.drop(*added))
    sums = stored(keyed.groupBy(*_KEY, "hash_range").agg(F.sum("size").alias("range_size")), "mixture-sums")
    totals = sums.groupBy(*_KEY).agg(F.sum("range_size").alias("source_size"))
    earlier = Window.partitionBy(*_KEY).orderBy("hash_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select(*_KEY, "hash_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")).join(
        source_targets(totals), _KEY
    )
    within = Window.partitionBy(*_KEY, "hash_range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    middles = F.transform(
        F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda copy: copy * F.col("source_size") + F.col("before") + F.col("size") / 2
    )
    return (
        keyed.join(ranges, [*_KEY, "hash_range"])
        .withColumn("before", start)
        .withColumn("positions", F.filter(middles, lambda middle: middle < F.col("target")))
        .withColumn("copies", F.size("positions"))
        .withColumn(
            "positions",
            F.transform("positions", lambda middle: training_position(middle / F.col("target"), F.col("ramp_from"), F.col("ramp_to"))),
        )
        .drop("range_start", "ramp_from", "ramp_to", "place", "hash_range", "before", *_KEY)
    )


def in_training_order(documents: DataFrame) -> DataFrame:
    """The mixed documents themselves, each as often as it is taken, sorted by training position."""

    def ordered(docs: DataFrame) -> DataFrame:
        return mix(docs).withColumn("position", F.explode("positions")).repartitionByRange("position").sortWithinPartitions("position")

    return beside_other_columns(documents, ["doc_id", "text", "source"], ordered)


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document and at which positions of the training, in order of the first one."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix(documents).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "positions")
    return stored(mixed.withColumn("first", F.get("positions", F.lit(0))), "mixed-documents").repartitionByRange("first", "doc_id").sortWithinPartitions("first", "doc_id").drop("first")
