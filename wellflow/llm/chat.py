"""Dialogues rendered once from each participant's side.

For every participant there is a version of the dialogue in which that speaker
is the assistant and all others are users with their names. Only what the
assistant says is to be learned; its places in the rendered text are the mask.
System messages belong to every version and to no participant.

Long dialogues are rendered in parts. Every participant of the dialogue has a
version of each part, also where they are silent, and each part begins with
the system messages of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns rendered in one row; longer dialogues continue in further parts.
PART_TURNS = 256


def _header(message: Column, speaker: Column) -> Column:
    role, name = message["role"], F.regexp_replace(message["role"], r"[<>|\n]", "_")
    said_by = (F.when(role == speaker, F.lit("assistant")).when(role == "system", F.lit("system"))
               .otherwise(F.concat(F.lit("user name="), name)))
    return F.concat(F.lit("<|"), said_by, F.lit("|>\n"))


def rotate_speakers(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each part of a dialogue and each speaker of the dialogue.

    Columns: ``conv_id``, ``part``, ``speaker``, ``n_messages``, the rendered
    ``text`` and ``mask``, the spans (characters, end exclusive) that the
    speaker's own messages fill, each with its closing mark.

    Messages follow in order of turn, then role and text. A repeated message
    counts once. Null texts are empty, null roles speak as ``unknown``, and
    messages without a turn come first. A dialogue without any participant gives no row.
    """
    role = F.when(F.trim("role") == "", None).otherwise(F.col("role"))
    messages = conversations.select(
        "conv_id", F.floor(F.coalesce("turn", F.lit(0)) / part_turns).alias("part"), "turn",
        F.coalesce(role, F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Only names, part numbers and earlier system messages are joined by dialogue; texts meet by part.
    parts = messages.select(F.col("conv_id").alias("conv"), F.col("part").alias("in_part")).distinct()
    same = F.col("conv").eqNullSafe(F.col("conv_id"))
    system = F.col("role") == "system"
    message, nobody = F.struct("turn", "role", "text").alias("message"), F.lit(None).cast("string").alias("speaker")
    nothing = F.lit(None).cast("struct<turn: long, role: string, text: string>").alias("message")
    speakers = parts.join(messages.where(~system).select("conv_id", "role").distinct(), same)
    earlier = parts.join(messages.where(system).distinct(), same & (F.col("part") < F.col("in_part")))
    rows = (messages.select("conv_id", "part", message, nobody)
            .union(earlier.select("conv_id", "in_part", message, nobody))
            .union(speakers.select("conv_id", "in_part", nothing, F.col("role").alias("speaker"))))
    parts = (rows.groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_set("message")).alias("messages"), F.collect_set("speaker").alias("speakers"))
             .withColumn("speaker", F.explode("speakers")))
    speaker = F.col("speaker")
    pieces = F.transform("messages", lambda m: F.struct(
        _header(m, speaker).alias("head"), F.concat(m["text"], F.lit("<|end|>\n")).alias("body"), (m["role"] == speaker).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return parts.withColumn("pieces", pieces).select(
        "conv_id", "part", "speaker", F.size("messages").alias("n_messages"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, step)["spans"].alias("mask"))
