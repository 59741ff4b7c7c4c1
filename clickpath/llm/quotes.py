"""Rebuild conversations from messages that quote each other.

Quoted lines start with one ">" per level.  Passages are lines, and pairs of
neighbouring lines at one level; a hash of a passage's normalised text finds the
message that wrote it.  Messages then follow those they answer, without the lines
that were found.  Lines that only look like quotes stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import stored

MARKS = r"^(?:[ \t]*>)+"
#: Words from which a passage is long enough to be known again in another conversation.
LONG_PASSAGE = 8
LINE_END = "\r?\n"


def _normalised(line: Column) -> Column:
    """Letters and digits in lower case, anything between them as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """Every line with its ``place``, quote ``level`` (0: the message's own) and ``words``; null words where it has no letter or digit."""
    marks = F.regexp_extract("line", MARKS, 0)
    words = _normalised(F.regexp_replace("line", MARKS, ""))
    lines = messages.select("id", "conv_id", "began", "turn", F.posexplode(F.split(F.coalesce("text", F.lit("")), LINE_END)).alias("place", "line"))
    return lines.select("id", "conv_id", "began", "turn", "place", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.nullif(words, F.lit("")).alias("words"))


def passages(lines: DataFrame) -> DataFrame:
    """Hashes of every worded line, and of every two that follow each other at one level, placed at the first line.

    ``lines_used`` is 1 or 2; ``long`` marks passages of ``LONG_PASSAGE`` words or more.
    """
    following = Window.partitionBy("id", "level").orderBy("place")
    pair = F.when(F.lead("place").over(following) == F.col("place") + 1, F.concat_ws("\n", "words", F.lead("words").over(following)))
    worded = lines.filter("words is not null").withColumn("pair", pair)
    both = F.filter(F.array(F.struct(F.lit(1).alias("lines_used"), F.col("words").alias("text")), F.struct(F.lit(2).alias("lines_used"), F.col("pair").alias("text"))), lambda p: p["text"].isNotNull())
    found = worded.select("id", "conv_id", "began", "turn", "place", "level", F.explode(both).alias("p"))
    count = F.size(F.split("p.text", "[ \n]"))
    return found.select("id", "conv_id", "began", "turn", "place", "level", "p.lines_used", F.xxhash64("p.text").alias("passage"), (count >= LONG_PASSAGE).alias("long"))


def linked_quotes(lines: DataFrame) -> DataFrame:
    """id, place, lines_used, level and source of each quoted passage whose writer is known.

    That is the latest earlier message of the same conversation with this passage as
    its own, else, for long passages, the first message that has it in a conversation that
    began earlier.  So no message answers itself in a circle.
    """
    known = passages(lines).filter("conv_id is not null")
    own = F.when(F.col("level") == 0, F.struct("turn", "id"))
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quotes = known.withColumn("inside", F.max(own).over(earlier)["id"]).filter("level > 0")
    quotes = stored(quotes.select("id", "conv_id", "began", "place", "lines_used", "level", "passage", "long", "inside"), "quotes")
    missing = quotes.filter("inside is null and long")
    writers = known.filter("level = 0 and long").groupBy("passage").agg(F.min(F.struct("began", "conv_id", "turn", "id")).alias("writer"))
    outside = missing.join(stored(writers, "writers"), "passage").filter(F.struct("writer.began", "writer.conv_id") < F.struct("began", "conv_id"))
    columns = ["id", "place", "lines_used", "level"]
    return quotes.filter("inside is not null").select(*columns, F.col("inside").alias("source")).union(outside.select(*columns, F.col("writer.id").alias("source")))


def unquoted_texts(messages: DataFrame, links: DataFrame) -> DataFrame:
    """id and text, without linked lines, of the messages that have any.

    A quoted line without words goes with the worded line before it, or the one after it where none comes before.
    """
    quoting = messages.join(links.select("id").distinct(), "id", "left_semi")
    lines = quoting.select("id", F.posexplode(F.split("text", LINE_END)).alias("place", "line"))
    found = links.select("id", F.explode(F.sequence("place", F.col("place") + F.col("lines_used") - 1)).alias("place"), F.lit(True).alias("linked")).distinct()
    bare_mark = F.col("line").rlike(MARKS) & (_normalised(F.col("line")) == "")
    lines = lines.join(found, ["id", "place"], "left").withColumn("gone", F.when(~bare_mark, F.coalesce("linked", F.lit(False))))
    order = Window.partitionBy("id").orderBy("place")
    before = F.last("gone", ignorenulls=True).over(order)
    after = F.first("gone", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    kept = F.when(~F.coalesce("gone", before, after, F.lit(False)), F.struct("place", "line"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list("kept")), lambda line: line["line"]), "\n")
    return lines.withColumn("kept", kept).groupBy("id").agg(text.alias("unquoted"))


def _roots(replies: DataFrame) -> DataFrame:
    """The first message above each one, and how many steps away it is; each turn doubles the steps."""
    steps = stored(replies.select("id", F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("long").alias("depth")), "steps")
    moving = steps.agg(F.sum("depth")).first()[0]
    while moving:
        above = steps.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        steps = stored(steps.join(above, "root").select("id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth")), "steps")
        before, moving = moving, steps.agg(F.sum("depth")).first()[0]
        if moving == before:
            break
    return steps


def reply_threads(messages: DataFrame) -> DataFrame:
    """Messages without the lines they quote, each with the message that it answers and its place in the thread.

    ``messages`` has conv_id, turn, role and text.  A message answers the one that most
    of its first-level passages come from, the latest if several tie; one that
    quotes nothing known starts a thread.  ``depth`` counts the answers up to the start
    of the thread, so sorting by thread, depth and turn puts each message behind what it
    answers.  Rows that repeat a whole message count once.  Null texts are empty.

    An optional column ``time`` tells which conversation began earlier; without it, and
    between equal times, the smaller conv_id did.
    """
    plain = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    if "time" in messages.columns:
        began = stored(messages.groupBy("conv_id").agg(F.min("time").alias("began")), "conversation-starts")
        plain = plain.join(began, "conv_id", "left")
    else:
        plain = plain.withColumn("began", F.lit(None).cast("timestamp"))
    plain = stored(plain.withColumn("id", F.xxhash64("conv_id", "turn", "role", "text")), "messages")
    links = stored(linked_quotes(quoted_lines(plain)), "links")
    votes = links.filter("level = 1").groupBy("id", "source").count()
    turns = plain.select(F.col("id").alias("source"), F.col("conv_id").alias("parent_conv"), F.col("turn").alias("parent_turn"))
    chosen = votes.join(turns, "source").groupBy("id").agg(F.max(F.struct("count", "parent_turn", "parent_conv", "source")).alias("best"))
    replies = plain.select("id").join(chosen, "id", "left")
    replies = stored(replies.select("id", F.col("best.source").alias("parent"), "best.parent_conv", "best.parent_turn"), "replies")
    starts = plain.select(F.col("id").alias("root"), F.col("conv_id").alias("thread_conv"), F.col("turn").alias("thread_turn"))
    return (
        plain.join(replies, "id")
        .join(_roots(replies).join(starts, "root"), "id")
        .join(unquoted_texts(plain, links), "id", "left")
        .select("conv_id", "turn", "role", F.trim(F.coalesce("unquoted", "text", F.lit(""))).alias("text"), "parent_conv", "parent_turn", "thread_conv", "thread_turn", "depth")
    )
