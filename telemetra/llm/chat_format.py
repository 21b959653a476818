"""Training dialogues from the view of each participant.

For every participant of a conversation the dialogue is rendered once more: that
speaker's turns are the assistant's, all others are users with a name, and only
the assistant's words are trained on. System turns stay system turns and have no
view of their own.

A conversation is rendered whole, however long. Rows that repeat a turn exactly
count once; different texts of one turn follow each other in text order. A null
text is an empty message and a null role a speaker called ``unknown``. Turns with
a number are part 0; one without is a part of its own. Marker texts inside messages are broken up, so a
message cannot end itself. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"


def _safe(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<\\|im_"))


def rotated(turns: DataFrame) -> DataFrame:
    """(conv_id, part, speaker, text, trained) for every participant of (conv_id, turn, role, text).

    ``trained`` lists the [start, stop) code points of text that carry loss: the
    speaker's messages with their end markers.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN)).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    alone = -1 - F.pmod(F.xxhash64("role", "text"), F.lit(1 << 40))
    rows = rows.withColumn("part", F.when(F.col("turn").isNull(), alone).otherwise(0))
    parts = rows.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = rows.where(F.col("role") != SYSTEM).select(
        F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def head(turn: Column) -> Column:
        return (F.when(turn["role"] == SYSTEM, F.lit(f"{START}system\n"))
                .when(turn["role"] == F.col("speaker"), F.lit(f"{START}assistant\n"))
                .otherwise(F.concat(F.lit(f"{START}user name="), _safe(F.translate(turn["role"], "\r\n", "  ")), F.lit("\n"))))

    messages = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(_safe(t["text"]), F.lit(END)).alias("body"),
        (t["role"] == F.col("speaker")).alias("own")))
    no_spans = F.array().cast("array<struct<start:int,stop:int>>")

    def add(acc: Column, m: Column) -> Column:
        start = acc["length"] + F.length(m["head"])
        stop = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("length"),
                        F.when(m["own"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate("messages", F.struct(F.lit(0).alias("length"), no_spans.alias("spans")), add, lambda a: a["spans"])
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "")
    return views.withColumn("messages", messages).select(
        "conv_id", "part", "speaker", text.alias("text"), spans.alias("trained"))


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the view of each of their participants."""
    return rotated(read(spark, data_dir, "conversations"))
