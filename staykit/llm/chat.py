"""Render dialogues for training, once from each speaker's side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate(turns: DataFrame, narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """Every dialogue of `turns` (conv_id, turn, role, text) once for each of its speakers.

    In a speaker's rendering that speaker is the assistant, whose words are trained on, and all others
    are users with their names. Roles in `narrators` speak to all: they keep their role and have no
    rendering of their own. Returns conv_id, speaker, turn, role, name, `rendered` (the turn in chat
    markup), `trained` (whether the turn is the speaker's own) and `train_from` (the characters of
    `rendered` before those to train on; null if none are). Joining `rendered` in order of turn gives
    the dialogue. A turn without a role is an unnamed user's; a null text is empty; repeated rows are
    rendered each time; rows without a conversation id form one. A dialogue in which nobody but
    narrators speaks has no rendering. Turns stay rows, so a dialogue of any length fits.
    """
    speakers = turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*narrators)).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    narrates = F.coalesce(F.col("role").isin(*narrators), F.lit(False))
    said = turns.select("conv_id", "turn", "role", "text").join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    said = said.select(
        "conv_id",
        "speaker",
        "turn",
        F.when(own, "assistant").when(narrates, F.col("role")).otherwise("user").alias("role"),
        F.when(~own & ~narrates, F.col("role")).alias("name"),
        F.coalesce("text", F.lit("")).alias("text"),
        own.alias("trained"),
    )
    head = F.concat(F.lit(OPEN), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    return said.select("conv_id", "speaker", "turn", "role", "name", F.concat(head, "text", F.lit(CLOSE)).alias("rendered"), "trained", F.when(F.col("trained"), F.length(head)).alias("train_from"))
