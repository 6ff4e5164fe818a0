"""Chat formatting: conversations with typed parts as training segments with a loss mask.

A turn's content is an ordered list of parts. A visitor writes text parts with
their control characters escaped and every image, audio or document part as a
placeholder, whose k-th occurrence stands for the k-th attachment recorded. As
no text can hold a raw ``<``, only the template marks turns and placeholders, and
the output reads back exactly, whatever the texts say.

    <turn user>Describe this: <image></turn>
    <turn assistant>A &lt;b>bold&lt;/b> claim.</turn>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = ("struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>")
SEGMENTS = "array<struct<text:string,loss:boolean>>"
_END = "</turn>\n"

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("uri"),
                            F.lit(None).alias("width"), F.lit(None).alias("height"), F.lit(None).alias("seconds"),
                            F.lit(None).alias("pages")).cast(PART))


def _visit(part: Column) -> Column:
    """What a part contributes to the turn's text."""
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).when(
        part["type"].isin("image", "audio", "document"), F.concat(F.lit("<"), part["type"], F.lit(">"))
    ).otherwise(F.lit("<unknown>"))


def _tokens(part: Column) -> Column:
    """How many model tokens an attachment's placeholder expands to; 0 where its size is not known."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    return F.coalesce(
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"] * DOCUMENT_TOKENS_PER_PAGE), F.lit(0)).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``(conv_id, turn, role, parts)`` rows.

    Returns ``conv_id``; ``segments``, whose texts joined are the formatted conversation and whose ``loss`` flag marks
    the text to learn from, the assistant's; ``attachments``, an array of (type, uri, tokens) in the order of the
    placeholders; and ``attachment_tokens``, their sum. Turns are ordered by ``turn``, null first, and rows that tie on
    it by role and content; repeated rows are turns of their own. Null roles and texts count as empty, null parts
    as none; a part of another type becomes ``<unknown>`` and an attachment of 0 tokens. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    files = F.transform(F.filter(parts, lambda p: F.coalesce(p["type"] != "text", F.lit(True))), lambda p: F.struct(
        p["type"].alias("type"), p["uri"].alias("uri"), _tokens(p).alias("tokens")))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), F.array_join(F.transform(parts, _visit), "").alias("content"),
        files.alias("files")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit("<turn "), F.replace(escape(t["role"]), F.lit(">"), F.lit("&gt;")), F.lit(">"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(head(t).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["content"].alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(_END).alias("text"), F.lit(False).alias("loss")))))
    attachments = F.flatten(F.transform("turns", lambda t: t["files"]))
    return talks.select("conv_id", segments.alias("segments"), attachments.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The texts under the loss mask, in order and unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """Turns as an array of (role, text), read back from a formatted conversation.

    Placeholders stay in a turn's text as they are written.
    """
    pieces = F.filter(F.split(formatted, _END), lambda p: p != "")
    cut = F.transform(pieces, lambda p: F.split(p, ">", 2))
    return F.transform(cut, lambda p: F.struct(
        unescape(F.replace(F.substring(p[0], 7, 2**31 - 1), F.lit("&gt;"), F.lit(">"))).alias("role"),
        unescape(p[1]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the formatted ``(conv_id, turn, role, text)`` rows, taken from the formatted output alone.

    They let two runs, or the output and its source, be compared without keeping the texts.
    """
    done = format_conversations(turns.withColumn("parts", text_parts(F.col("text")))).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    back = done.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
