"""Formats conversations for training by prefix-target expansion.

Every assistant turn is a training example of its own: all turns before it are
the context, and only its text is trainable.  A conversation's turns are
formatted once, as one transcript, from which its examples are cut one after
the other: the context ends where the reply starts.  Contexts repeat what came
before, so the examples of a conversation grow with the square of its turns.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break.  Control strings inside a text get a backslash after their first
character, or one more where there are some, so no text can end its turn or
start another, and taking one backslash away restores it.  Roles are
percent-encoded, which leaves plain names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def transcripts(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, transcript and examples: for each assistant turn, in
    order, its place, the turn, the characters of context before its text, and the
    characters of the text.  Null roles and texts are empty, a null conv_id is
    a conversation, and turns with equal numbers are ordered by role and text.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", "turn", "role", head.alias("head"), body.alias("body")).withColumn(
        "formatted", F.concat("head", "body", F.lit(END + "\n"))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "body")
    before = F.sum(F.length("formatted")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    example = F.struct(
        F.col("place"),
        F.col("turn").cast("long").alias("turn"),
        (F.coalesce("before", F.lit(0)) + F.length("head")).alias("context_chars"),
        F.length("body").alias("reply_chars"),
    )
    return (
        rows.withColumns({"place": F.row_number().over(order), "before": before})
        .groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "formatted"))).alias("parts"),
            F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", example))).alias("examples"),
        )
        .select("conv_id", F.size("parts").alias("n_turns"), F.array_join("parts.formatted", "").alias("transcript"), "examples")
    )


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn of ``formatted`` conversations: all turns before it and the reply to be learned.

    Returns conv_id, turn, place (of the turn in its conversation), context and
    reply, as formatted, and is_last.  What follows the last assistant turn
    belongs to no example; it is kept in a row of its own whose context is the
    whole conversation and whose reply is null, so nothing to train on.
    """
    rest = F.struct(
        (F.col("n_turns") + 1).alias("place"),
        F.lit(None).cast("long").alias("turn"),
        F.length("transcript").alias("context_chars"),
        F.lit(None).cast("int").alias("reply_chars"),
    )
    ends_with_reply = F.coalesce(F.try_element_at("examples.place", F.lit(-1)) == F.col("n_turns"), F.lit(False))
    examples = F.when(ends_with_reply, F.col("examples")).otherwise(F.concat("examples", F.array(rest)))
    rows = formatted.select("conv_id", "n_turns", "transcript", F.explode(examples).alias("e"))
    return rows.select(
        "conv_id",
        "e.turn",
        "e.place",
        F.substring("transcript", F.lit(1), F.col("e.context_chars").cast("int")).alias("context"),
        F.substring("transcript", (F.col("e.context_chars") + 1).cast("int"), F.col("e.reply_chars")).alias("reply"),
        (F.col("e.place") >= F.col("n_turns")).alias("is_last"),
    )


def parsed_turns(transcript: Column) -> Column:
    """The turns of a transcript as an array of role and text."""
    parts = F.split(transcript, r"<\|im_start\|>")
    turns = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))

    def parse(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, parse)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Writes the training examples of ``turns`` and describes each conversation as read back from them.

    Returns conv_id, n_turns, turns_sha256 (over role, line break, text and
    line break of each turn), loss_chars and loss_sha256 (over the trainable
    text of all its examples) and formatted_chars.
    """
    formatted = stored(transcripts(turns), "chat-transcripts")
    # Zstandard sees that each context begins like the one before.
    examples = stored(training_examples(formatted), "chat-examples", compression="zstd")
    whole = F.concat("context", F.coalesce(F.concat("reply", F.lit(END + "\n")), F.lit("")))
    reply = F.struct("place", unescaped(F.col("reply")).alias("reply"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("is_last"), whole)).alias("transcript"),
            F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), reply))).alias("replies"),
        )
        .select("conv_id", "transcript", parsed_turns(F.col("transcript")).alias("turns"), F.array_join("replies.reply", "").alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
            F.length("transcript").cast("long").alias("formatted_chars"),
        )
    )
