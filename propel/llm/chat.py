"""Chat conversations as training text, in Spark expressions only.

A conversation's turns are collected, sorted and merged into blocks of one
role each.  Blocks are marked by control strings::

    <|start|>user<|text|>Hello<|end|><|start|>assistant<|text|>Hi.<|next|>How can I help?<|end|>

Control strings inside a text, those of other common templates included, are
escaped by a backslash after their first character, and backslashes are
doubled, so ``turns_of`` gives back every turn exactly.  ``pieces`` cuts the
formatted text where training loss starts and stops: only what assistants say
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, "$0\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block_pieces(block: Column) -> Column:
    """Marks carry no loss; each text carries it when the assistant says it."""
    silent = F.lit(False)
    learned = block["role"] == LEARNED_ROLE
    said = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
        _piece(F.when(i == 0, F.concat(F.lit(START), escape(block["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)), silent),
        _piece(escape(text), learned))))
    return F.concat(said, F.array(_piece(F.lit(END), silent)))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id, formatted, pieces`` per conversation from one row per turn.

    Turns sort by ``turn``, ties by role and text; repeated rows are repeated
    turns.  A null role or text counts as empty.  Rows without a conversation
    id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opens = turns.withColumn("opens", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: F.coalesce(
        F.when(i > 0, F.get("turns", i - 1)["role"]) != F.get("turns", i)["role"], F.lit(True))))
    blocks = opens.select("conv_id", F.transform("opens", lambda at, i: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.slice("turns", at + 1, F.coalesce(F.get("opens", i + 1), F.size("turns")) - at)["text"].alias("texts")))
        .alias("blocks"))
    pieces = blocks.select("conv_id", F.flatten(F.transform("blocks", _block_pieces)).alias("pieces"))
    return pieces.select("conv_id", F.array_join(F.col("pieces")["text"], "").alias("formatted"), "pieces")


def turns_of(formatted: Column) -> Column:
    """The turns read back from a formatted conversation, as ``array<struct<role, text>>``."""
    blocks = F.slice(F.split(formatted, r"<\|start\|>"), 2, 2_000_000_000)

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|(?:text|next|end)\|>")
        texts = F.slice(parts, F.lit(2), F.size(parts) - 2)
        return F.transform(texts, lambda text: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    read = format_conversations(rows).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("pieces")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
