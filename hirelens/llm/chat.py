"""Chat formatting: one training string per conversation, with the parts that carry loss.

The template writes one block per run of turns of the same role::

    <|role|>\\ntext<s>text</s>\\n

``<s>`` separates merged turns and ``</s>`` ends the block. Control strings inside a text or a
role get a backslash after their first character, so the original turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let

TURN_BREAK, BLOCK_END = "<s>", "</s>\n"
HEADER = r"(?s)^<\|(.*?)\|>\n"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(\||/?s>)", r"<\\$1$2")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(\||/?s>)", r"<$1$2")


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.regexp_replace(_escape(role), r"\|(\\*)>", r"|\\$1>"), F.lit("|>\n"))


def _header_role(block: Column) -> Column:
    return _unescape(F.regexp_replace(F.regexp_extract(block, HEADER, 1), r"\|\\(\\*)>", r"|$1>"))


def _part(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _runs(turns: Column) -> Column:
    """Adjacent turns of one role, merged: an array of (role, texts) in turn order."""
    def merged(t: Column) -> Column:
        first = F.filter(F.sequence(F.lit(1), F.size(t)),
                         lambda i: (i == 1) | (F.get(t, i - 1)["role"] != F.get(t, i - 2)["role"]))
        return let(first, lambda starts: F.transform(starts, lambda start, k: let(
            F.slice(t, start, F.coalesce(F.get(starts, k + 1), F.size(t) + 1) - start),
            lambda run: F.struct(run[0]["role"].alias("role"), F.transform(run, lambda x: x["text"]).alias("texts")))))

    return let(turns, merged)


def _parts(run: Column, loss_role: str) -> Column:
    """The block of one run as parts, where only the texts of the trained role carry loss."""
    no, trained = F.lit(False), run["role"] == loss_role
    texts = F.flatten(F.transform(run["texts"], lambda text, i: F.when(
        i == 0, F.array(_part(_escape(text), trained))).otherwise(
        F.array(_part(F.lit(TURN_BREAK), no), _part(_escape(text), trained)))))
    return F.concat(F.array(_part(_header(run["role"]), no)), texts, F.array(_part(F.lit(BLOCK_END), no)))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format each conversation of (conv_id, turn, role, text) rows.

    Returns conv_id, formatted (the whole training string) and parts, an array of (text, loss)
    whose texts add up to ``formatted``; ``loss`` marks what the model is trained on.

    Turns are ordered by turn, then role, then text, so ties and repeated rows have one result;
    a null turn comes first. Null roles and texts count as empty, and rows without a conv_id
    form one conversation. Other columns are ignored, and an empty table gives an empty result.
    A conversation is one string, so it must fit into a row.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    parts = ordered.select("conv_id", F.flatten(F.transform(
        _runs(F.col("turns")), lambda run: _parts(run, loss_role))).alias("parts"))
    return parts.select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation: an array of (role, text)."""
    blocks = F.split(formatted, BLOCK_END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda block: let(
        _header_role(block), lambda role: F.transform(
            F.split(F.regexp_replace(block, HEADER, ""), TURN_BREAK),
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text"))))))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, read back from the output.

    They show that formatting lost nothing: the number of turns with a digest of roles and texts,
    and the length and digest of the text that carries loss.
    """
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: _unescape(p["text"])), "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss_text"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
