"""Conversations rebuilt from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, and what that message had
quoted behind more of them.  Each message is read line by line; neighbouring
lines of one quote level are a passage.  The unquoted passages of all messages
and their paragraphs, normalised and hashed, say where a text was first written,
and the quoted ones are joined to them.  Where many wrote the same, what they
quoted themselves tells them apart: it stands one level deeper in the reply.  A
message answers the one whose text it quotes at the lowest level.  Messages that
answers connect form a conversation, which is put in order of sending and kept
without quotes and the lines that introduce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quibble.operators.components import component_labels
from quibble.operators.ranking import with_global_position
from quibble.operators.staging import Staging

_MARKS = r"^(?:\s{0,3}>)+"
_PARAGRAPH_END = r"\n(?:--)?(?:\n(?:--)?)+"  # empty lines, or the mark above a signature
# One or two lines above a quotation name its writer, in a few languages.
_INTRODUCES = r"^(?:On|Am|Le|El)\b"
_GOES_ON = _INTRODUCES + r".*[^.!?:\s]\s*$"
_WROTE = r"(?:\bwrote|\bschrieb\b.*|\bécrit|\bescribió)\s*:\s*$"


def link_quotes(
    messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent_at", text_col: str = "text"
) -> DataFrame:
    """One row per message: its id, ``conversation_id`` (the smallest id in the
    conversation), ``reply_to``, ``position`` in the conversation from 1 on,
    ``quote_levels`` (the deepest level that it quotes) and ``text``, its own
    text.

    ``reply_to`` is NULL for a message that quotes nothing, or nothing that an
    earlier message wrote.  A single paragraph is enough.  When several messages
    wrote the same, the earliest of those that quote the same counts, or else the
    earliest of all.  Messages sent at the same time are taken in the order of
    their ids.  A message with NULL or empty text has an empty text of its own.
    Rows without an id are left out of conversations: each is returned with
    ``conversation_id`` NULL and position 1.  Repeated ids count as one message
    with the smallest text, so the result has one row for each."""
    staging = Staging(messages.sparkSession, "quotes")
    given = messages.select(
        F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    known = given.where("id is not null").groupBy("id").agg(F.min(F.struct("sent", "text")).alias("of")).select("id", "of.*")
    passages = staging.write(_passages(known))
    reply = staging.write(_answers(passages))
    groups = component_labels(reply.select("id", "reply_to"))
    own = _own_texts(passages)
    members = (
        known.select("id", "sent")
        .join(own, "id", "left")
        .join(reply, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("conversation_id", F.coalesce("component", "id"))
    )
    ordered = with_global_position(
        members, [F.col("conversation_id"), F.col("sent"), F.col("id")], "place"
    )
    first = staging.write(ordered.groupBy("conversation_id").agg(F.min("place").alias("first")))
    nameless = _own_texts(_passages(given.where("id is null").withColumn("id", F.monotonically_increasing_id())))
    nothing = F.lit(None).cast(given.schema["id"].dataType)
    return (
        ordered.join(first, "conversation_id")
        .select(
            F.col("id").alias(id_col),
            "conversation_id",
            "reply_to",
            (F.col("place") - F.col("first") + 1).alias("position"),
            F.coalesce("quote_levels", F.lit(0)).alias("quote_levels"),
            F.coalesce("own_text", F.lit("")).alias("text"),
        )
        .union(nameless.select(nothing, nothing, nothing, F.lit(1), "quote_levels", "own_text"))
    )


def _passages(messages: DataFrame) -> DataFrame:
    """(id, sent, passage, level, text): runs of lines of one level."""
    lines = (
        messages.select("id", "sent", F.posexplode(F.split("text", r"\r?\n")).alias("line", "raw"))
        .withColumn("marks", F.regexp_extract("raw", _MARKS, 0))
        .withColumn("level", F.length(F.regexp_replace("marks", r"[^>]", "")))
        .withColumn("words", F.trim(F.substr("raw", F.length("marks") + 1)))
    )
    by_line = Window.partitionBy("id").orderBy("line")
    below = lambda column, n=1: F.lead(column, n).over(by_line)
    quotes_below = (below("level") > 0) | ((below("raw") == "") & (below("level", 2) > 0))
    unquoted, introduces = F.col("level") == 0, F.col("raw").rlike(_INTRODUCES)
    goes_on = unquoted & F.col("raw").rlike(_GOES_ON)
    lines = (
        lines.withColumn("wrote", unquoted & F.col("raw").rlike(_WROTE) & F.coalesce(quotes_below, F.lit(False)))
        .withColumn("begun_above", F.coalesce(F.lag(goes_on).over(by_line), F.lit(False)))
        .withColumn("ended_below", F.coalesce(below(F.col("wrote") & ~introduces), F.lit(False)))
        .where(~(F.col("wrote") & (introduces | F.col("begun_above")) | goes_on & F.col("ended_below")))
    )
    starts = F.coalesce(F.col("level") != F.lag("level").over(by_line), F.lit(True))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line", "words"))), lambda x: x["words"]), "\n")
    return (
        lines.withColumn("passage", F.sum(starts.cast("int")).over(by_line))
        .groupBy("id", "sent", "passage")
        .agg(F.first("level").alias("level"), text.alias("text"))
    )


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _answers(passages: DataFrame) -> DataFrame:
    """(id, reply_to) for each message that quotes an earlier one."""
    staging = Staging(passages.sparkSession, "originals")
    stamp = F.struct("sent", "id")
    whole = _normal(F.col("text"))
    # What a message quotes at each level; the next lower level answers it.
    levels = F.map_from_entries(F.sort_array(F.collect_list(F.struct("level", "digest"))))
    deeper = (
        passages.where((F.col("level") > 0) & (whole != ""))
        .groupBy("id", "level")
        .agg(F.md5(F.min_by(whole, "passage")).alias("digest"))
        .groupBy("id")
        .agg(levels.alias("quoted"))
    )
    paragraphs = F.transform(F.split("text", _PARAGRAPH_END), _normal)
    units = staging.write(
        passages.join(deeper, "id", "left")
        .select("id", "sent", "level", F.coalesce(F.try_element_at("quoted", F.col("level") + 1), F.lit("")).alias("context"),
                F.explode(F.array_distinct(F.array_append(paragraphs, whole))).alias("unit"))
        .where("unit != ''")
        .select("id", "sent", "level", "context", F.md5("unit").alias("digest"), F.length("unit").alias("size"))
    )
    written = staging.write(units.where("level = 0").groupBy("digest", "context").agg(F.min(stamp).alias("original")))
    first = staging.write(written.groupBy("digest").agg(F.min("original").alias("earliest")))
    same_context = (F.col("context") != "") & (F.col("original") < stamp)
    return (
        units.where("level > 0")
        .join(first, "digest")
        .where(F.col("earliest") < stamp)
        .join(written, ["digest", "context"], "left")
        .withColumn("original", F.when(same_context, F.col("original")).otherwise(F.col("earliest")))
        .groupBy("id", "level", "original")
        .agg(F.sum("size").alias("shared"))
        .groupBy("id")
        .agg(F.max(F.struct(-F.col("level"), "shared", "original")).alias("best"))
        .select("id", F.col("best.original.id").alias("reply_to"))
    )


def _own_texts(passages: DataFrame) -> DataFrame:
    own = F.collect_list(F.when(F.col("level") == 0, F.struct("passage", "text")))
    text = F.array_join(F.transform(F.sort_array(own), lambda x: x["text"]), "\n")
    return passages.groupBy("id").agg(F.max("level").alias("quote_levels"), F.trim(text).alias("own_text"))
