"""Chat formatting: typed content parts become one training text per conversation.

A turn holds a list of parts.  A visitor turns each part into text: text parts as they
are, with control strings escaped; image, audio and document parts as a placeholder, in
order, with the attachment's reference and the tokens it expands to kept beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

#: Characters that begin control strings of common chat templates (such as <s> or [INST]), and
#: what a text holds instead.  Escaping each one keeps parts from forming such a string together.
#: The ampersand comes first, so that every escape can be told from ordinary text.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

ATTACHMENTS = ("image", "audio", "document")
PART_TYPE = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"

# Tokens that attachments expand to: one for each image patch, audio second and page share.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 750


def escape(text: Column) -> Column:
    for plain, held in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(held))
    return text


def unescape(text: Column) -> Column:
    for plain, held in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(held), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """A list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def visit_text(part: Column) -> Column:
    """The text that a part adds to its turn; attachments of other types share one placeholder."""
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).when(
        part["type"].isin(*ATTACHMENTS), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(F.lit("<|attachment|>"))


def visit_tokens(part: Column) -> Column:
    """The tokens that an attachment's placeholder expands to; 1 if its extent is unknown."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    return F.coalesce(F.when(part["type"] == "image", patches).when(
        part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND)).when(
        part["type"] == "document", part["pages"].cast("long") * TOKENS_PER_PAGE), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """Format all turns of a conversation as one text.

    ``parts`` is an array of ``PART_TYPE``.  Returns per conversation: the key,
    ``formatted``, ``loss_spans`` (start and length, in characters, of every assistant
    body), ``attachments`` (turn position, type, ref and tokens, in order) and
    ``attachment_tokens``.  Turns with equal numbers come in order of role and content;
    a null turn number comes first.  A null role or list counts as empty; repeated rows are
    turns of their own; rows with a null key form one conversation.  Other columns are not read.
    """
    content = F.coalesce(F.col(parts), F.array().cast(f"array<{PART_TYPE}>"))
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.array_join(F.transform(content, visit_text), "").alias("body"),
        F.transform(F.filter(content, lambda p: ~p["type"].eqNullSafe("text")), lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"), visit_tokens(p).alias("tokens"))).alias("files"))
    rows = rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY)))
    order = Window.partitionBy("key").orderBy("turn", "role", "body", "files")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END)
    placed = rows.withColumn("at", F.row_number().over(order)).withColumn(
        "start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    whole = placed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
        "at", "start", "role", "head", "body", "files"))).alias("turns"))
    attached = F.flatten(F.transform("turns", lambda t: F.transform(t["files"], lambda f: F.struct(
        t["at"].alias("turn"), f["type"].alias("type"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))))
    return whole.select(
        F.col("key").alias(key),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
            t["start"].alias("start"), F.length(t["body"]).cast("long").alias("length"))).alias("loss_spans"),
        attached.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, control strings restored."""
    pieces = F.slice(F.split(formatted, r"<\|end\|>"), F.lit(1), F.size(F.split(formatted, r"<\|end\|>")) - 1)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), BODY, 1)).alias("role"),
        unescape(F.substring_index(p, BODY, -1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, control strings restored."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what reads back from the output.

    Takes ``conv_id``, ``turn``, ``role``, ``text`` (null: empty).  Returns ``conv_id``,
    ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars`` and ``loss_sha256`` (of all assistant text) and ``formatted_chars``.
    """
    done = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
