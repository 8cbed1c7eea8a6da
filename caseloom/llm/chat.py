"""Conversations as training text: one string with turn marks, and the mask of what to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that a text holds no control string.

    An already escaped one gets another backslash, which makes this reversible.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with its turns in order as ``formatted`` text.

    Neighbouring turns of one role share a block: ``<|im_start|>role``, a line break, their
    texts set apart by ``<|im_next|>``, and ``<|im_end|>``.  ``mask`` lists runs of characters
    of ``formatted`` and whether they are to be learned: the texts of ``learn_role``, without
    any mark.  A null text or role is empty; turns of equal number are ordered by role and
    text, and those without number come first; a repeated row is a turn each time.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    changes = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
    )
    starts = sorted_turns.withColumn("starts", changes)

    def block(start: Column, number: Column) -> Column:
        following = F.coalesce(F.get("starts", number + 1), F.size("turns") + 1)
        role = F.get("turns", start - 1)["role"]
        return F.struct(
            F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
            (role == learn_role).alias("learn"),
            F.transform(F.slice("turns", start, following - start), lambda t: escape(t["text"])).alias("texts"),
        )

    blocks = starts.select("conv_id", F.transform("starts", block).alias("blocks"))
    body = F.transform(
        "blocks", lambda b: F.concat(b["head"], F.array_join(b["texts"], NEXT), F.lit(END + "\n"))
    )

    def run(chars: Column, learn: Column) -> Column:
        return F.struct(chars.cast("int").alias("chars"), learn.alias("learn"))

    def runs(b: Column) -> Column:
        texts = F.transform(
            b["texts"],
            lambda text, i: F.array(
                run(F.when(i == 0, F.length(b["head"])).otherwise(len(NEXT)), F.lit(False)),
                run(F.length(text), b["learn"]),
            ),
        )
        return F.concat(F.flatten(texts), F.array(run(F.lit(len(END) + 1), F.lit(False))))

    return blocks.select(
        "conv_id", F.array_join(body, "").alias("formatted"), F.flatten(F.transform("blocks", runs)).alias("mask")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) that a formatted conversation holds."""

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 2 - len(END))
        return F.transform(
            F.split(body, r"<\|im_next\|>"),
            lambda text: F.struct(
                unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def learned_texts(formatted: Column, mask: Column) -> Column:
    """The runs of a formatted conversation that the mask says to learn, unescaped."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(state: Column, run: Column) -> Column:
        text = F.array(unescape(F.substring(formatted, state["at"], run["chars"])))
        return F.struct(
            (state["at"] + run["chars"]).alias("at"),
            F.when(run["learn"], F.concat(state["texts"], text)).otherwise(state["texts"]).alias("texts"),
        )

    return F.aggregate(mask, start, step, lambda state: state["texts"])


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, as read back from them, in comparable digests."""
    turns = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_texts(F.col("formatted"), F.col("mask")), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
