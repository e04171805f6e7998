"""Format conversations as single training texts, and read them back.

A formatted conversation is a row of blocks, one for each run of turns of the
same role::

    <|start|>user<|text|>first turn<|next|>second turn<|end|><|start|>assistant<|text|>answer<|end|>

Inside roles and texts a control string gets a backslash after its first
character; one that already has backslashes there gets one more.  So no text can
end its turn or open another, and every text can be restored exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: Strings that never stand in a formatted text as content: the template's own, and
#: those that tokenizers of other chat templates read as control tokens.
CONTROL = (START, TEXT, NEXT, END, "<s>", "</s>", "[INST]", "[/INST]")

_FIRST = "([" + re.escape("".join(sorted({c[0] for c in CONTROL}))) + "])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escaped(text: Column) -> Column:
    """A text without control strings."""
    return F.regexp_replace(text, rf"{_FIRST}(\\*){_REST}", r"$1$2\\$3")


def restored(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"{_FIRST}(\\*)\\{_REST}", r"$1$2$3")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One text per conversation, with a loss mask over the turns to learn from.

    Takes ``conv_id, turn, role, text``, a row for each turn; other columns are
    ignored.  Returns ``conv_id, formatted, loss_mask``.  The mask lists runs of
    characters in order: ``skip`` many without loss, then ``keep`` many with it.
    Turns are ordered by ``turn``, null first; turns with equal numbers, repeated rows included, are
    all kept, ordered by role and text.  Null roles and texts are empty, and
    rows without a ``conv_id`` form one conversation.
    """
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("t"))

    def piece(turn: Column, i: Column) -> Column:
        merged = (i > 0) & (F.get("t", i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escaped(turn["role"]), F.lit(TEXT))
        return F.struct(F.when(merged, F.lit(NEXT)).otherwise(opening).alias("head"),
                        escaped(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("learn"))

    pieces = collected.select("conv_id", F.transform("t", piece).alias("pieces"))
    runs = F.transform("pieces", lambda p: F.struct(
        (F.length(p["head"]) + F.when(p["learn"], 0).otherwise(F.length(p["text"]))).alias("skip"),
        F.when(p["learn"], F.length(p["text"])).otherwise(0).alias("keep")))
    whole = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"])), ""), F.lit(END))
    return pieces.select("conv_id", whole.alias("formatted"), runs.alias("loss_mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What a formatted text holds: ``conv_id, turns`` (role and text) and ``learned``.

    ``learned`` has the restored texts under the loss mask, in order.
    """
    def block(text: Column) -> Column:
        parts = F.split(text, re.escape(TEXT), -1)
        return F.struct(restored(F.substring(parts[0], len(START) + 1, 2**31 - 1)).alias("role"),
                        F.split(parts[1], re.escape(NEXT), -1).alias("texts"))

    def turns(block: Column) -> Column:
        return F.transform(block["texts"], lambda text: F.struct(block["role"].alias("role"), restored(text).alias("text")))

    def under_mask(turn: Column, i: Column) -> Column:
        """Each turn is a piece between separators, and so are the runs of the mask: positions count from there."""
        piece, run = turn["pieces"], turn["loss_mask"]
        separator = F.when(i == 0, 0).when(F.startswith(piece, F.lit(START)), len(END)).otherwise(len(NEXT))
        return restored(F.substring(piece, run["skip"] - separator + 1, run["keep"]))

    blocks = F.split("formatted", re.escape(END), -1)
    pieces = F.split("formatted", f"{re.escape(END)}|{re.escape(NEXT)}", -1)
    zipped = F.arrays_zip(F.slice(pieces, F.lit(1), F.size("loss_mask")).alias("pieces"), "loss_mask")
    return formatted.select(
        "conv_id", F.flatten(F.transform(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), block), turns))
        .alias("turns"), F.array_join(F.transform(zipped, under_mask), "").alias("learned"), "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what was read."""
    read = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
