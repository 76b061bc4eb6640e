"""Chat conversations as training examples, one for every assistant turn.

An example holds all turns up to an assistant's reply, and only that reply is trainable.
A turn is written as ``<s>[INST]role[/INST]text</s>``. Where a role or text has one of
these marks itself, a backslash goes after its first character, and a backslash is
doubled, so no text can pass for a mark and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.staging import stage

OPEN, ROLE, TEXT, CLOSE = "<s>", "[INST]", "[/INST]", "</s>"
REPLIES = "assistant"


def escape(text: Column) -> Column:
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, r"(<)(/?s>)|(\[)(/?INST\])", r"$1$3\\$2$4")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (the number of turns it holds),
    ``text``, and ``loss_start`` and ``loss_end``, the characters of ``text`` to train on.

    Turns that follow the last reply are kept in one more example without a trainable
    part. A null role or text is empty. Turns with the same number are ordered by role and
    text, and repeated rows are turns of their own. Nothing tells which rows without a
    conversation id belong together, so each is a conversation of its own. Other columns
    are ignored. A conversation must fit in memory, as its last example holds all of it.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("turn"))
    grouped = (rows.where("conv_id is not null").groupBy("conv_id")
               .agg(F.sort_array(F.collect_list("turn")).alias("said")))
    alone = rows.where("conv_id is null").select("conv_id", F.array("turn").alias("said"))
    whole = grouped.unionByName(alone).select(
        "conv_id", F.transform("said", lambda t: F.struct(
            (t["role"] == REPLIES).alias("reply"),
            F.concat(F.lit(OPEN + ROLE), escape(t["role"]), F.lit(TEXT)).alias("head"),
            F.concat(escape(t["text"]), F.lit(CLOSE)).alias("body"))).alias("turns"))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | F.get("turns", i - 1)["reply"])
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("example") - 1),
                                      lambda t: F.concat(t["head"], t["body"])), "")
    last = F.get("turns", F.col("example") - 1)
    start = F.char_length(F.concat("before", last["head"]))
    end = start + F.char_length(last["body"]) - len(CLOSE)
    return (whole.select("conv_id", "turns", F.explode(ends).alias("example")).withColumn("before", before)
            .select("conv_id", "example", F.concat("before", last["head"], last["body"]).alias("text"),
                    F.when(last["reply"], start).otherwise(end).alias("loss_start"), end.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of ``role`` and ``text``."""
    parts = F.split(text, CLOSE)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda turn: F.struct(
        unescape(F.substring_index(turn, TEXT, 1).substr(F.lit(len(OPEN + ROLE) + 1), F.char_length(turn)))
        .alias("role"),
        unescape(F.substring_index(turn, TEXT, -1)).alias("text")))


def written_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, write the examples, and describe what is read back.

    Per conversation: ``n_turns`` and ``turns_sha256`` of its turns, ``loss_chars`` and
    ``loss_sha256`` of all trainable text, and ``formatted_chars`` of all examples. Each
    turn without a conversation id has a row of its own.
    """
    examples = stage(format_examples(turns), "chat-examples")
    trained = F.col("text").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    loss = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["loss"]), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("example", unescape(trained).alias("loss"))
    size = F.char_length("text").cast("bigint")
    grouped = examples.where("conv_id is not null").groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.collect_list(part).alias("losses"),
        F.sum(size).alias("formatted_chars"))
    alone = examples.where("conv_id is null").select(
        "conv_id", "text", F.array(part).alias("losses"), size.alias("formatted_chars"))
    return (grouped.unionByName(alone)
            .withColumn("turns", read_turns(F.col("text"))).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("bigint").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
