"""Format conversations for training with Spark expressions, and read them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|im_line|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """No text contains a control mark afterwards: every ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with the spans that the loss covers.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored, null roles and texts count as empty, and rows with the same
    turn follow by role and text. Turns of one role in a row share a block::

        <|im_start|>role
        text<|im_next|>text<|im_end|>

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and length, in
    characters, of every assistant text. A conversation is one row of output,
    so its turns meet in one task; conversations are spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    blocks = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
        .alias("turns"))
    blocks = blocks.withColumn("firsts", F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: (k == 1) | (F.get("turns", k - 2)["role"] != F.get("turns", k - 1)["role"])))

    def block(first: Column, k: Column) -> Column:
        after = F.coalesce(F.get("firsts", k + 1), F.size("turns") + 1)
        own = F.slice("turns", first, after - first)
        head = F.replace(escaped(F.get("turns", first - 1)["role"]), F.lit("\n"), F.lit(LINE))
        return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
                        (F.get("turns", first - 1)["role"] == LEARNED_ROLE).alias("learned"),
                        F.transform(own, lambda t: escaped(t["text"])).alias("texts"))

    blocks = blocks.select("conv_id", F.transform("firsts", block).alias("blocks"))
    # Every text with what stands before it, in one flat list.
    pieces = F.flatten(F.transform("blocks", lambda b, k: F.transform(
        b["texts"], lambda t, i: F.struct(
            F.when(i > 0, F.lit(NEXT)).when(k > 0, F.concat(F.lit(END + "\n"), b["head"]))
            .otherwise(b["head"]).alias("lead"), t.alias("text"), b["learned"].alias("learned")))))
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"),
                           F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, length: INT>>)")
                           .alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["lead"]) + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(p["lead"])).alias("start"),
                F.length(p["text"]).alias("length"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return blocks.select("conv_id", pieces.alias("pieces")).select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), ""),
                 F.lit(END + "\n")).alias("formatted"),
        spans.alias("loss_spans"))


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Recover turns and learned texts from formatted conversations.

    Returns ``conv_id``, ``turns`` (role and text of every turn, in order) and
    ``learned`` (the texts under the loss spans, without escapes).
    """
    blocks = F.filter(F.split("formatted", END.replace("|", "\\|") + "\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescaped(F.replace(F.substring_index(F.replace(block, F.lit(START)), "\n", 1),
                                   F.lit(LINE), F.lit("\n")))
        body = F.substr(block, F.locate("\n", block) + 1)
        return F.transform(F.split(body, NEXT.replace("|", "\\|")),
                           lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return formatted.select(
        "conv_id", F.flatten(F.transform(blocks, turns)).alias("turns"),
        F.transform("loss_spans", lambda s: unescaped(
            F.substr("formatted", s["start"] + 1, s["length"]))).alias("learned"))
