"""Conversations from messages that quote each other.

Lines that start with ``>`` are quoted, once for each mark. With one mark taken away,
what a reply quotes is the message that it answers. That message's own words and what it
quotes itself tell it from others that say the same; its own words alone do where deeper
quotes were cut. Both are normalised and hashed, and the hashes are joined to those of all
messages. The links then give each message its conversation
and its place there, and the quotes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.tables import stored

#: Ranges of message ids that are searched apart.
BLOCKS = 4096


def _digest(lines: Column) -> Column:
    """Hash of the words of some lines with their quote marks; null if there are no words."""
    text = F.trim(F.regexp_replace(F.lower(F.array_join(lines, "\n")), r"\s+", " "))
    return F.when(F.regexp_replace(text, r"[> ]", "") != "", F.unhex(F.sha2(text, 256)))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """message_id, own text without quotes, and the hashes by which messages are linked."""
    lines = F.split(F.coalesce(messages["text"], F.lit("")), r"\r?\n", -1)
    parsed = messages.select(F.col("message_id").cast("long").alias("message_id"), F.transform(
        lines, lambda x: F.regexp_replace(x, r"^([ \t]*>)+[ \t]*", F.repeat(F.lit(">"), F.length(F.regexp_replace(F.regexp_extract(x, r"^([ \t]*>)*", 0), r"[^>]", "")))))
        .alias("lines"))
    own = F.filter("lines", lambda x: ~x.startswith(">"))
    shallow = lambda lines: F.filter(lines, lambda x: ~x.startswith(">>"))
    quoted = F.transform(F.filter("lines", lambda x: x.startswith(">")), lambda x: F.substr(x, F.lit(2)))
    return parsed.select("message_id", F.trim(F.array_join(own, "\n")).alias("text"),
                         _digest(shallow("lines")).alias("whole"), _digest(own).alias("written"),
                         _digest(shallow(quoted)).alias("quoted_whole"), _digest(F.filter(quoted, lambda x: ~x.startswith(">"))).alias("quoted_written"))


def _latest_before(parsed: DataFrame, digest: str) -> DataFrame:
    """For each message that quotes, the latest earlier one with the hash ``digest`` that it quotes.

    Message ids are cut into ``BLOCKS`` ranges. Within a range the messages with one hash are
    sorted; what came before it is one row per range. A common phrase thus spreads over tasks.
    """
    known = parsed.where("message_id is not null")
    ends = known.agg(F.min("message_id").alias("low"), F.max("message_id").alias("high")).first()
    width = ((ends.high or 0) - (ends.low or 0)) // BLOCKS + 1
    said = known.select(F.col(digest).alias("hash"), "message_id", F.col("message_id").alias("said"))
    asked = known.select(F.col(f"quoted_{digest}").alias("hash"), "message_id", F.lit(None).cast("long").alias("said"))
    both = said.union(asked).where("hash is not null").withColumn("block", F.expr(f"(message_id - {ends.low or 0}L) div {width}L"))
    here = F.max("said").over(Window.partitionBy("hash", "block").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1))
    before = F.max("latest").over(Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (both.where("said is not null").groupBy("hash", "block").agg(F.max("said").alias("latest"))
              .union(both.where("said is null").select("hash", "block", F.lit(None).cast("long")).distinct())
              .groupBy("hash", "block").agg(F.max("latest").alias("latest")).select("hash", "block", before.alias("before")))
    found = both.select("hash", "block", "message_id", "said", here.alias("here")).where("said is null").join(blocks, ["hash", "block"])
    return stored(found.groupBy("message_id").agg(F.max(F.coalesce("here", "before")).alias(f"by_{digest}")), f"answered_{digest}")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Each message without its quotes, placed in its conversation.

    ``messages`` has message_id (in the order of sending) and text. A message answers the
    latest one before it whose own words and quotes it quotes or, failing that, whose own
    words, so conversations that open with the same words stay apart. Returns
    conversation_id (the message_id that began it), depth (0 for that one, one more for each reply), message_id,
    parent_id and text, one row per input row. Messages without quotes, or whose quotes
    are found nowhere, begin a conversation; so do null and empty texts. Rows without
    message_id have a null conversation_id. Ids should be unique. Other columns are ignored.
    """
    parsed = stored(parse_quotes(messages), "parsed_messages")
    linked = stored(parsed.join(_latest_before(parsed, "whole"), "message_id", "left")
                    .join(_latest_before(parsed, "written"), "message_id", "left")
                    .select("message_id", "text", F.coalesce("by_whole", "by_written").alias("parent_id")), "linked_messages")

    # Each round doubles how far back a message sees, until all see the beginning. Only
    # messages that don't see it yet are looked up.
    first = linked.where("message_id is not null").groupBy("message_id").agg(F.min("parent_id").alias("parent"))
    seen = stored(first.select("message_id", F.coalesce("parent", "message_id").alias("ancestor"),
                               F.col("parent").isNotNull().cast("long").alias("depth"), F.col("parent").isNotNull().alias("open")), "ancestors")
    while not seen.where("open").isEmpty():
        above = seen.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still"))
        further = seen.where("open").join(above, "ancestor").select("message_id", F.col("next").alias("ancestor"), F.col("depth") + F.col("more"), "still")
        seen = stored(seen.where("not open").union(further), "ancestors")
    return linked.join(seen, "message_id", "left").select(
        F.col("ancestor").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
