"""Conversations as training text with a loss mask, in Spark expressions only.

A run of turns by one role becomes one block; the texts of its turns stay apart
by a joint::

    <|role|>user<|text|>Hello<|next|>Are you there?<|end|>
    <|role|>assistant<|text|>Yes.<|end|>

Inside roles and texts, ``\\`` is written ``\\\\`` and ``<|`` is written ``<\\|``, so
a marker in a text is never taken for one of the template, and reading the
formatted text back gives the very turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Write a text so that no template marker can occur in it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``pieces``.

    ``turns`` needs the columns conv_id, turn, role and text; others are ignored.
    ``pieces`` is the formatted text in order, cut where the loss mask changes:
    structs of ``piece`` and ``in_loss``, true exactly for the texts of
    ``loss_role``. Turns are ordered by turn number, then role, then text; a null
    turn number comes first, a null role or text counts as empty, repeated rows
    stay, and rows without a conv_id form one conversation. No rows give no rows.

    A conversation is one row by nature and is put together in one task.
    """
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    # A block starts where the role changes; merging slices each block's turns out once.
    starts = collected.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    blocks = starts.select("conv_id", F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.slice("turns", start + 1,
                F.coalesce(F.get("starts", k + 1), F.size("turns")) - start).alias("turns"),
    )).alias("blocks"))

    def block_pieces(block: Column) -> Column:
        in_loss = block["role"] == loss_role
        texts = F.flatten(F.transform(block["turns"], lambda turn, k: F.array(
            _piece(F.when(k == 0, F.lit("")).otherwise(F.lit(NEXT)), F.lit(False)),
            _piece(escape(turn["text"]), in_loss))))
        return F.concat(
            F.array(_piece(F.concat(F.lit(ROLE), escape(block["role"]), F.lit(TEXT)), F.lit(False))),
            texts, F.array(_piece(F.lit(END), F.lit(False))))

    pieces = blocks.select("conv_id", F.filter(
        F.flatten(F.transform("blocks", block_pieces)),
        lambda piece: piece["piece"] != "").alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "pieces")


def _piece(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("piece"), in_loss.alias("in_loss"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read the turns and the text under the loss mask back from ``format_chats`` output.

    Returns ``conv_id``, ``turns`` (structs of role and text in order),
    ``loss_text`` (every masked text once, unescaped, nothing between) and
    ``formatted``.
    """
    blocks = F.filter(F.split("formatted", _literal(END)), lambda block: block != "")

    def parts(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(ROLE) + 1, 2**31 - 1), TEXT, 1)
        body = F.substring(block, F.length(role) + (len(ROLE) + len(TEXT) + 1), F.lit(2**31 - 1))
        return F.struct(unescape(role).alias("role"), F.split(body, _literal(NEXT)).alias("texts"))

    def block_turns(block: Column) -> Column:
        return F.transform(block["texts"], lambda text: F.struct(
            block["role"].alias("role"), unescape(text).alias("text")))

    return chats.select(
        "conv_id",
        F.flatten(F.transform(F.transform(blocks, parts), block_turns)).alias("turns"),
        unescape(F.array_join(F.transform(
            F.filter("pieces", lambda piece: piece["in_loss"]),
            lambda piece: piece["piece"]), "")).alias("loss_text"),
        "formatted")


def _literal(marker: str) -> str:
    return "\\Q" + marker + "\\E"


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the output back and digest what it says per conversation."""
    read = read_chats(format_chats(turns))
    spoken = F.array_join(F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
