"""Training text of whole conversations, made and read back with Spark expressions.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line
break. Adjacent turns of one role share one pair of marks, with ``<|im_sep|>`` between their texts.
A text's own ``<|`` becomes ``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, and so on), so no text can
open, close or forge a turn, and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, SEPARATOR = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments``, an array of (text, loss), in the order of ``turn``.

    The joined segment texts are the training text, and the loss is taken on those marked, which
    are the texts of ``learned_role`` and nothing else. Turns with equal numbers are ordered by
    role and text, repeated rows stay, null roles and texts count as empty, and null ids form one
    conversation. Each conversation becomes one row, so it must fit in one; its turns are gathered
    on the map side first.
    """
    turn = F.struct(F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    roles = F.col("turns.role")

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(t: Column, i: Column) -> Column:
        same_before = (i > 0) & (F.get(roles, i - 1) == t["role"])
        first = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(segment(F.when(same_before, SEPARATOR).otherwise(first), F.lit(False)),
                       segment(escape(t["text"]), t["role"] == learned_role))

    return gathered.select("conv_id", F.concat(
        F.flatten(F.transform("turns", pieces)), F.array(segment(F.lit(END), F.lit(False)))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """The text that the loss covers, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        opened = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.substr(opened, F.lit(len(START) + 1)))
        return F.transform(F.split(F.substr(block, F.length(opened) + 2), r"<\|im_sep\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what can be read back: turns, learned text and sizes."""
    made = format_conversations(turns).withColumn("formatted", formatted_text(F.col("segments")))
    read = made.withColumns({"read": read_turns(F.col("formatted")), "learned": learned_text(F.col("segments"))})
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
