"""Conversations from messages that quote each other.

A reply repeats what it answers in lines that begin with ``>``, one sign for
each level of quoting. The lines a message wrote itself are hashed; the hashes
of a reply's quoted lines find the message that wrote them: first as a whole,
then line by line from the rarest one, for greetings, signatures and disclaimers
have many writers. Messages are then
ordered by who answers whom, and their quotes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlytics.llm.tables import written

_MARKS = r"^\s*(?:>\s*)+"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def normalised(line: Column) -> Column:
    """A line without quote marks, in lower case, with single spaces."""
    return F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def own_text(text: Column) -> Column:
    """``text`` without its quoted lines."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.rlike(_MARKS))
    return F.btrim(F.array_join(lines, "\n"), F.lit(" \t\r\n"))


def latest_writers(lines: DataFrame) -> DataFrame:
    """The quoted ``lines`` that an earlier message wrote, with the latest such message as ``origin``.

    ``lines`` has message_id, level (0: the message's own), passage and size.
    They are sorted over all tasks by passage and message, so a passage that very
    many messages hold spans several tasks; each task then learns from those
    before it which message wrote its first passage last.
    """
    is_own = F.col("level") == 0
    # Within a message its quotes come first, for a message does not answer itself.
    placed = lines.repartitionByRange("passage", "message_id", is_own).withColumn("part", F.spark_partition_id())
    placed = written(placed.withColumn("writer", F.when(is_own, F.col("message_id"))))

    # One row per task. The largest passage is the last, and null is below any writer.
    ends = placed.groupBy("part").agg(F.max(F.struct("passage", "writer")).alias("end"))
    earlier = F.max("end").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select("part", earlier.alias("earlier"))

    so_far = Window.partitionBy("part", "passage").orderBy("message_id", is_own).rowsBetween(Window.unboundedPreceding, 0)
    carried = F.when(F.col("earlier.passage") == F.col("passage"), F.col("earlier.writer"))
    found = placed.withColumn("latest", F.max("writer").over(so_far)).where("level > 0").join(F.broadcast(ends), "part")
    found = found.withColumn("origin", F.coalesce("latest", carried))
    return found.where("origin is not null").select("message_id", "level", "passage", "size", "origin")


def quoted_messages(lines: DataFrame) -> DataFrame:
    """The message that each reply answers: message_id, parent_id.

    ``lines`` is as for ``latest_writers``. Only the lowest level at which any
    line is known counts.
    """
    keys = ["message_id", "level"]
    known = written(latest_writers(lines))
    lowest = known.groupBy("message_id").agg(F.min("level").alias("level"))
    whole = F.xxhash64(F.array_sort(F.collect_list("passage"))).alias("passage")
    whole = latest_writers(lines.groupBy(*keys).agg(whole, F.sum("size").alias("size")))
    known = known.join(lowest, keys).join(whole.select(*keys, F.col("origin").alias("whole")), keys, "left")

    own = lines.where("level = 0").select(F.col("message_id").alias("writer"), "passage")
    known = written(known.join(own.groupBy("passage").agg(F.count("*").alias("writers")), "passage"))
    # One message that wrote every line last needs no comparison with others.
    only = F.when(F.min("origin") == F.max("origin"), F.max("origin"))
    rarest = F.min_by("passage", F.struct("writers", -F.col("size"), "passage"))
    found = known.groupBy("message_id").agg(F.coalesce(F.max("whole"), only).alias("parent_id"), rarest.alias("passage"))
    found = written(found)

    open_replies = found.where("parent_id is null").select("message_id", "passage")
    candidates = open_replies.join(own, "passage").where("writer < message_id").select("message_id", "writer")
    shared = candidates.join(known.select("message_id", "passage", "size"), "message_id").join(own, ["writer", "passage"])
    shared = shared.groupBy("message_id", "writer").agg(F.sum("size").alias("size"))
    best = F.max_by("writer", F.struct("size", "writer"))
    return found.where("parent_id is not null").select("message_id", "parent_id").unionByName(
        shared.groupBy("message_id").agg(best.alias("parent_id"))
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link replies to what they quote: message_id, parent_id, conversation_id, depth, text.

    ``messages`` has message_id (ascending in the order of sending) and text;
    other columns are ignored. The parent is an earlier message that wrote text
    quoted at the lowest level at which any is found, so a missing message is
    bridged by its own quotes. A message whose own text is all that is quoted
    there comes first; else, of those that wrote the rarest quoted line, the one
    that wrote most of the quoted text. The latest of equals counts.
    ``conversation_id`` is the message that began the
    conversation, ``depth`` the number of answers from there, ``text`` what the
    message wrote itself. Messages that quote nothing known begin a
    conversation. Null text counts as empty; rows that repeat a message_id are
    all returned, and linked alike; an empty table gives an empty result.
    """
    lines = messages.select("message_id", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("message_id", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("line"))
    lines = lines.where("line <> ''").groupBy("message_id", "level", F.xxhash64("line").alias("passage"))
    parents = written(quoted_messages(written(lines.agg(F.max(F.length("line")).alias("size")))))

    # Every round doubles the distance from a message to the ancestor it points to.
    # Messages that point to the beginning of their conversation are settled and take part no more.
    moving = parents.select(
        "message_id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("depth"), F.lit(False).alias("settled")
    )
    jumps = moving.where("settled")
    while True:
        further = jumps.unionByName(moving).select(
            F.col("message_id").alias("ancestor"),
            F.col("ancestor").alias("next"),
            F.col("depth").alias("more"),
            F.col("settled").alias("ends"),
        )
        moved = written(
            moving.join(further, "ancestor", "left").select(
                "message_id",
                F.coalesce("next", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("ends", F.lit(True)).alias("settled"),
            )
        )
        jumps, moving = jumps.unionByName(moved.where("settled")), moved.where("not settled")
        if moving.isEmpty():
            break
    links = parents.join(jumps, "message_id").select("message_id", "parent_id", "ancestor", "depth")
    return messages.select("message_id", own_text(F.col("text")).alias("text")).join(links, "message_id", "left").select(
        "message_id",
        "parent_id",
        F.coalesce("ancestor", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "text",
    )
