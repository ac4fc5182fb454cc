"""Training texts from logged conversations.

Chat logs often hold a snapshot after every turn, so one conversation appears as a series of ever
longer copies. A rolling hash of each conversation's first turns names every prefix; conversations
whose whole hash is a proper prefix of another are left out, and equal ones count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = ["turn", "role", "text"]


def _rolling(order: Window, seed: int) -> Column:
    """Running sum of turn hashes that depend on the turn's place, so order matters."""
    return F.sum(F.xxhash64(F.lit(seed), "place", *(F.struct(F.col(c).isNull(), c) for c in ("role", "text"))).cast("decimal(38,0)")).over(order)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: conv_id, n_turns, copies.

    ``conversations`` has conv_id, turn, role and text, a row per turn. Turns are ordered by turn, role
    and text, nulls first; repeated rows count once; rows without conv_id belong to no conversation. Of
    equal conversations the smallest conv_id stays, and copies says how many there were.
    """
    turns = conversations.select("conv_id", *TURN).where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy(*TURN)
    placed = turns.withColumn("place", F.row_number().over(order))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.select(
        "conv_id",
        "place",
        _rolling(running, 1).alias("hash1"),
        _rolling(running, 2).alias("hash2"),
        F.lead("place").over(order).isNull().alias("whole"),
    )
    same = ["place", "hash1", "hash2"]
    proper = prefixes.where("not whole").select(*same).distinct()
    whole = prefixes.where("whole").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return whole.join(proper, same, "left_anti").select("conv_id", F.col("place").cast("bigint").alias("n_turns"), "copies")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, copies, text.

    Each turn becomes ``<|im_start|>role``, its text and ``<|im_end|>``. A ``<|`` inside a turn is
    written ``< |`` so that a text can't end its own turn. A null role is ``user``, a null text empty.
    """
    kept = maximal_conversations(conversations)
    turns = conversations.select("conv_id", *TURN).where("conv_id is not null").distinct()
    turn = F.concat(
        F.lit("<|im_start|>"),
        F.coalesce(F.col("role"), F.lit("user")),
        F.lit("\n"),
        F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("<|"), F.lit("< |")),
        F.lit("<|im_end|>\n"),
    )
    ordered = F.array_sort(F.collect_list(F.struct(*(F.struct(F.col(c).isNotNull(), c).alias(c) for c in TURN), turn.alias("line"))))
    texts = turns.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(ordered.alias("turns"))
    return kept.join(texts, "conv_id").select(
        "conv_id", "n_turns", "copies", F.array_join(F.transform("turns", lambda t: t["line"]), "").alias("text")
    )
