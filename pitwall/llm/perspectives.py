"""Chat examples from every speaker's point of view.

A dialogue with several speakers gives one training example per speaker: that speaker's turns are
the assistant's and carry the loss, all others are named users, and system turns stay system turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.sequences import running_count

SYSTEM = "system"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text",
                        turns_per_part: int = 64) -> DataFrame:
    """Render each dialogue once per speaker.

    Returns (conversation, perspective, part, piece, messages, text, trained_spans). A message has
    role, name (of users), content and trained. ``trained_spans`` are the [start, end) characters of
    ``text`` that bear loss: the content and end mark of the perspective's own turns. Contents are
    rendered verbatim, so a tokenizer should treat marks inside them as ordinary text.

    A long dialogue comes in parts that each cover ``turns_per_part`` turn numbers. Where numbers
    repeat, a part has several pieces, counted from 0, so no row holds more than ``turns_per_part``
    turns; the parts and their pieces in order are the whole dialogue. A turn delivered more than
    once is rendered once. Turns with the same number follow by speaker and text. Turns without a
    number come first in part -1. A null text is empty; a turn with a null speaker is an unnamed
    user's, and a dialogue without speakers other than the system gives no row. A null conversation
    is a dialogue of its own. Other input columns are ignored.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.col(speaker).alias("speaker"),
                        F.coalesce(F.col(text), F.lit("")).alias("content"))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1))).distinct()
    speakers = (rows.where(F.col("speaker") != SYSTEM)
                .select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective"))
                .distinct())
    # A struct is never null, so dialogues without an id are counted too.
    placed = running_count(rows.select(F.struct("conversation", "part").alias("of_part"), "turn", "speaker",
                                       "content"),
                           "of_part", ["turn", "speaker", "content"], F.lit(True), "place")
    parts = placed.groupBy("of_part.conversation", "of_part.part",
                           F.floor(F.col("place") / turns_per_part).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "content"))).alias("turns"))

    def message(t):
        own = t["speaker"].eqNullSafe(F.col("perspective"))
        role = (F.when(own, "assistant").when(t["speaker"] == SYSTEM, SYSTEM).otherwise("user"))
        return F.struct(role.alias("role"),
                        F.when(role == "user", t["speaker"]).alias("name"),
                        t["content"].alias("content"), own.alias("trained"))

    def head(m):
        return F.concat(F.lit("<|im_start|>"), m["role"],
                        F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    def body(m):
        return F.concat(m["content"], F.lit("<|im_end|>"))

    def add_span(so_far, m):
        start = so_far["end"] + F.length(head(m))
        end = start + F.length(body(m))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("end"),
                        F.when(m["trained"], F.concat(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("end"),
                    F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>").alias("spans"))
    return (parts.join(speakers, parts["conversation"].eqNullSafe(speakers["of"]))
            .withColumn("messages", F.transform("turns", message))
            .select(F.col("conversation").alias(conversation), "perspective", "part", "piece", "messages",
                    F.array_join(F.transform("messages", lambda m: F.concat(
                        head(m), body(m), F.lit("\n"))), "").alias("text"),
                    F.aggregate("messages", none, add_span)["spans"].alias("trained_spans")))


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation, rendered from the point of view of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{source_dir}/conversations.parquet"))
