"""Chats from every speaker's side: one speaker as the assistant, the others as named users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.sources.tables import read_table

#: Turns in one rendered part; almost every chat is one part.
PART_TURNS = 64
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def render(turns: Column, speaker: Column) -> Column:
    """(text, loss): the rendered turns, and (start, end) of the characters that the speaker learns to write."""
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add(a: Column, t: Column) -> Column:
        head = F.when(t["role"] == speaker, "assistant").when(t["role"] == "system", "system").otherwise(F.concat(F.lit("user name="), t["role"]))
        head, body = F.concat(F.lit(OPEN), head, F.lit("\n")), F.concat(t["text"], F.lit(CLOSE))
        begin = F.length(a["text"]) + F.length(head)
        span = F.array(F.struct(begin.alias("start"), (begin + F.length(body)).alias("end")))
        return F.struct(F.concat(a["text"], head, body, F.lit("\n")).alias("text"),
                        F.when(t["role"] == speaker, F.concat(a["loss"], span)).otherwise(a["loss"]).alias("loss"))

    return F.aggregate(turns, start, add)


def rotate_speakers(turns: DataFrame) -> DataFrame:
    """One row per chat, speaker and part of 64 turn numbers: conv_id, speaker, part, n_turns, text, loss.

    ``turns`` has conv_id, turn, role and text.  System turns belong to no speaker and stay as
    they are; a chat of system turns alone gives no row.  Turns without a role speak as
    "unknown", null texts are empty, turns without a number come first, turns with one number
    stand in order of role and text, and repeated rows count once.  Long chats come in several
    parts, so no chat has to fit in one row.
    """
    role = F.coalesce("role", F.lit("unknown"))
    turns = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part")
    parts = turns.groupBy("conv_id", part).agg(F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text"))).alias("turns"))
    speakers = turns.where("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    rows = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    return rows.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"), render(F.col("turns"), F.col("speaker")).alias("chat")).select(
        "conv_id", "speaker", "part", "n_turns", "chat.text", "chat.loss")


def chat_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return rotate_speakers(read_table(spark, base_dir, "conversations"))
