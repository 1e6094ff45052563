"""Chat transcripts as training examples: one example per assistant reply.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Each
assistant turn becomes its own example with every earlier turn as context, and only that reply
is trainable: ``loss_start`` and ``loss_length`` mark it in code points. A transcript that ends
without a reply gets one more example with nothing trainable, so that no turn is lost.

Control strings inside texts cannot break the template: every ``<|`` (with any backslashes
between the two characters) gains one backslash, and reading back takes it away again. A line
break inside a role is written as ``<|nl|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.common import read

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, target, n_turns, formatted, loss_start, loss_length``, one row per reply.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Null texts and
    roles count as empty. Turns are ordered by ``turn``, ties by role and text, nulls first.
    Rows without a conversation id form one conversation. ``target`` is the position of the
    reply, from 1; ``loss_length`` is null where nothing is trainable.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    role = lambda t: F.replace(escaped(t["role"]), F.lit("\n"), F.lit(BREAK))
    head = lambda t: F.concat(F.lit(START), role(t), F.lit("\n"))
    whole = (turns.select("conv_id", F.struct("turn", blank("role"), blank("text")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    pieces = whole.select(
        "conv_id", F.size("turns").alias("n_turns"),
        F.transform("turns", lambda t: F.struct(
            head(t).alias("head"), escaped(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"))).alias("turns"))
    targets = F.filter(F.sequence(F.lit(1), F.col("n_turns")),
                       lambda i: F.element_at("turns", i)["reply"] | (i == F.col("n_turns")))
    exploded = pieces.select("*", F.explode(targets).alias("target"))
    last = F.element_at("turns", F.col("target"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("target") - 1),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    return (exploded.select("conv_id", "target", "n_turns", context.alias("context"), last.alias("last"))
            .select("conv_id", "target", "n_turns",
                    F.concat("context", "last.head", "last.body", F.lit(END + "\n")).alias("formatted"),
                    (F.length("context") + F.length("last.head")).alias("loss_start"),
                    F.when(F.col("last.reply"), F.length("last.body")).alias("loss_length")))


def parsed_turns(formatted: Column) -> Column:
    """The turns of an example as an array of ``role, text`` structs, unescaped."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    body = lambda t: F.substr(t, F.lit(len(START) + 1))
    return F.transform(F.transform(turns, body), lambda t: F.struct(
        unescaped(F.replace(F.substr(t, F.lit(1), F.locate("\n", t) - 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescaped(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def transcript_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text alone.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` all trainable text in order; ``formatted_chars`` the code points of all
    examples.
    """
    lines = F.transform(parsed_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    full = F.col("target") == F.col("n_turns")
    loss = unescaped(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    rows = examples.select(
        "conv_id", F.length("formatted").alias("chars"),
        F.when(full, F.struct(F.size(lines).cast("long").alias("n"), sha(F.array_join(lines, "")).alias("sha")))
        .alias("turns"),
        F.when(F.col("loss_length").isNotNull(), F.struct("target", loss.alias("text"))).alias("loss"))
    texts = F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["text"]), "")
    return (rows.groupBy("conv_id").agg(F.max("turns").alias("turns"), texts.alias("loss"),
                                        F.sum("chars").cast("long").alias("formatted_chars"))
            .select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), sha(F.col("loss")).alias("loss_sha256"),
                    "formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the examples."""
    return transcript_digests(training_examples(turns))


def formatted_conversations(spark: SparkSession, path: str) -> DataFrame:
    """Digests of the ``conversations`` table after formatting."""
    return conversation_digests(read(spark, path, "conversations"))
