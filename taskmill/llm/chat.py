"""Chat formatting: one training example for every assistant reply.

A conversation's turns are written between marks, ``<|role|>ROLE<|text|>TEXT<|end|>``.
Each assistant turn becomes an example of its own: all turns before it are
context, and only its text is trainable. Turns after the last assistant reply are
kept in one more example in which nothing is trainable, so the output always
holds the whole conversation.

Control strings inside roles and texts are escaped with a backslash after their
first character, backslashes are doubled, and ``unescape`` undoes both exactly,
so a text can never open or close a turn.

Everything is built from DataFrame functions. A conversation's turns meet in one
row, as its examples contain them all; the output grows with the square of a
conversation's length, which is inherent in the format.

Defined results: a NULL role or text counts as empty; a NULL conversation id is one
conversation; turns are ordered by (turn, role, text), repeated rows stay;
an empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# What follows "<" or "[" in this template's marks and in other common chat templates.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def escape(text: Column) -> Column:
    """Make ``text`` free of control strings; ``unescape`` gives it back."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])" + CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``: only an escape leaves a single backslash before a control tail."""
    plain = F.regexp_replace(text, r"([<\[])\\" + CONTROL_TAIL, "$1")
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def reply_examples(turns: DataFrame, conv: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """One example per reply: ``conv_id, example, formatted, loss_start, loss_chars``.

    ``example`` counts from 0 within a conversation. ``formatted`` is context plus
    reply; the trainable text is the ``loss_chars`` code points from ``loss_start``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col(conv).alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text")).alias("t"),
    )
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    part = lambda t: F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    talks = talks.select(
        "conv_id",
        F.transform("ts", part).alias("parts"),
        F.transform("ts", lambda t: F.when(t["role"] == trained_role, F.length(escape(t["text"])))).alias("loss"),
    )
    places = F.sequence(F.lit(1), F.size("loss"))
    ends = F.filter(places, lambda i: F.element_at("loss", i).isNotNull() | (i == F.size("loss")))
    return talks.select("conv_id", "parts", "loss", F.posexplode(ends).alias("example", "last")).select(
        "conv_id",
        "example",
        F.array_join(F.slice("parts", F.lit(1), F.col("last")), "").alias("formatted"),
        F.coalesce(F.element_at("loss", F.col("last")), F.lit(0)).alias("loss_chars"),
    ).select(
        "conv_id", "example", "formatted",
        (F.length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text), unescaped."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(ROLE) + 1, F.length(p)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text"),
    ))


def trained_text(example: DataFrame) -> Column:
    """The text under the loss mask of ``reply_examples`` rows, unescaped."""
    return unescape(F.substring(example["formatted"], example["loss_start"] + 1, example["loss_chars"]))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the examples back: per conversation, digests of all turns and of all trainable text."""
    rows = examples.select(
        "conv_id", "example", trained_text(examples).alias("trained"), F.length("formatted").alias("n"), "formatted"
    )
    whole = rows.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.sum("n").cast("long").alias("formatted_chars"),
    ).withColumn("turns", read_turns(F.col("whole")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("trained", lambda t: t["trained"]), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
