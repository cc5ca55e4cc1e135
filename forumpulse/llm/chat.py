"""Formats conversations for training, with one example for each assistant turn.

A conversation is written once, turn after turn:

    <|role|>
    text<|end|>

An example is a place in that text: everything before the reply is its context,
and only the reply is trained on. Context that examples share is thus stored
once, however long the conversation; ``examples`` spells them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.components import written

# Strings that chat templates use as marks, with any number of backslashes after the first character.
_MARK = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside each string that could be taken for a mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row for each conversation.

    Returns conv_id, formatted, and replies: (start, chars) of every assistant
    text in ``formatted``. Turns follow ``turn``, null first, then role and text;
    repeated turns all stay. Null roles and texts are empty, and rows without
    a ``conv_id`` are one conversation. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    head, text = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n")), escape(F.col("text"))
    turns = turns.select("conv_id", "turn", "role", "text", head.alias("head"), text.alias("escaped")).withColumn("piece", F.concat("head", "escaped", F.lit("<|end|>\n")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).alias("start")
    turn = F.struct("start", "piece", (F.col("role") == "assistant").alias("reply"), F.length("head").alias("head"), F.length("escaped").alias("chars"))
    turns = turns.select("conv_id", start, "piece", "role", "head", "escaped").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t.piece), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.reply), lambda t: F.struct((t.start + t.head).alias("start"), t.chars.alias("chars"))).alias("replies"),
    )


def examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, context, reply) for each assistant turn of ``format_conversations``' rows; only ``reply`` is trained on."""
    rows = conversations.select("conv_id", "formatted", F.posexplode("replies").alias("example", "at"))
    return rows.select("conv_id", "example", F.expr("substring(formatted, 1, cast(at.start as int))").alias("context"), _reply("at").alias("reply"))


def _reply(at: str) -> Column:
    return F.expr(f"substring(formatted, cast({at}.start as int) + 1, {at}.chars)")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, store them, and describe what can be read back.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of
    each turn), loss_chars and loss_sha256 (the replies of all its ``examples``),
    and formatted_chars.
    """
    stored = written(format_conversations(turns), "conversations")
    replies = examples(stored).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"))
    loss = replies.select(F.col("conv_id").alias("of"), F.array_join(F.transform("replies", lambda r: unescape(r.reply)), "").alias("loss"))
    loss = loss.select("of", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"))
    stored = stored.withColumn("pieces", F.split("formatted", r"<\|end\|>\n", -1))
    pieces = F.slice("pieces", 1, F.size("pieces") - 1)
    read = F.transform(pieces, lambda p: F.concat(F.url_decode(F.regexp_extract(p, r"^<\|([^|]*)\|>\n", 1)), F.lit("\n"), unescape(F.regexp_replace(p, r"^<\|[^|]*\|>\n", "")), F.lit("\n")))
    rows = stored.select("conv_id", (F.size("pieces") - 1).cast("long").alias("n_turns"), F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
    none = {"loss_chars": F.lit(0).cast("long"), "loss_sha256": F.sha2(F.lit(""), 256)}  # without a reply
    rows = rows.join(loss, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    return rows.select("conv_id", "n_turns", "turns_sha256", *(F.coalesce(c, v).alias(c) for c, v in none.items()), "formatted_chars")
