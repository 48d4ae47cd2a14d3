"""Dialogues seen from each participant.

For every participant the dialogue is told anew: that speaker becomes the assistant,
the others become users who are named, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotate(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Renders ``turns(conv_id, turn, role, text)`` once for each speaker of a conversation.

    Returns one row per perspective and turn: ``conv_id``, ``perspective`` (the speaker
    told as assistant), ``turn``, ``role``, ``name`` (null for the assistant and the
    system), ``rendered``, and ``mask``: the trained characters of ``rendered`` as a
    half-open range, null where nothing is trained. A dialogue's text is its ``rendered``
    values in order of ``turn``, which a reader may take in pieces: no row grows with the
    dialogue. The role ``system`` sets the scene; it is shown to all and is no participant.

    A null text is empty. Turns without conversation or role belong to nobody and are left
    out; a null turn number is kept and sorts first. Repeated rows are told once.
    """
    spoken = (turns.where("conv_id is not null and role is not null")
              .select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct())
    speakers = spoken.where("role <> 'system'").select("conv_id", F.col("role").alias("perspective")).distinct()
    own, scene = F.col("role") == F.col("perspective"), F.col("role") == "system"
    told = F.when(own, "assistant").when(scene, "system").otherwise("user")
    name = F.when(~own & ~scene, F.col("role"))
    head = F.concat(F.lit(start), told, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    trained = F.struct(F.length(head).alias("start"), F.length(F.concat(head, "text", F.lit(end))).alias("end"))
    return spoken.join(speakers, "conv_id").select(
        "conv_id", "perspective", "turn", told.alias("role"), name.alias("name"),
        F.concat(head, "text", F.lit(end), F.lit("\n")).alias("rendered"), F.when(own, trained).alias("mask"))
