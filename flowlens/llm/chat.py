"""Format conversations of typed content parts as single training texts.

A turn has a role and parts: text, image, audio or document.  A formatted turn is

    <|start|>role<|text|>body<|end|>

where the body holds the texts and, in place, one placeholder (``<|image|>`` ...)
for each attachment, ``<|other|>`` if it is no image, audio or document.  Attachments are listed in order with their reference and
with the number of tokens that their placeholder expands to.

Texts and roles may contain control strings, of this template or of other common
ones.  Each gets a backslash after its first character, which ``unescape``
removes again, so every text can be read back exactly.

All steps are column expressions.  Turns are rendered row by row before they are
gathered, so a conversation's rows meet only as the text that is its result.
Null roles, texts and parts count as empty; turns of equal number are ordered by
role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END, NEXT = "<|start|>", "<|text|>", "<|end|>", "<|next|>"
PART_TYPE = ("array<struct<type: string, text: string, ref: string, width: int, height: int, "
             "seconds: double, pages: int>>")
# A control string is one of these openers followed by one of these tails.
_OPENER = r"([<\[])(\\*)"
_TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>)"

ATTACHMENTS = ["image", "audio", "document"]
IMAGE_PATCH = 28         # pixels along each side of the square that one image token covers
AUDIO_RATE = 25          # tokens for each second of sound
DOCUMENT_PAGE = 1024     # tokens for each page


def escape(text: Column) -> Column:
    """``text`` without control strings; see ``unescape``."""
    return F.regexp_replace(text, _OPENER + _TAIL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _OPENER + r"\\" + _TAIL, "$1$2")


def text_part(text: Column) -> Column:
    """The parts of a turn that is a plain text."""
    fields = [F.lit("text").alias("type"), text.alias("text")]
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in
             (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(*fields, *empty))


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for; one where its size is unknown."""
    side = lambda name: F.ceil(part[name] / IMAGE_PATCH)
    size = (F.when(part["type"] == "image", side("width") * side("height"))
            .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_RATE))
            .when(part["type"] == "document", part["pages"] * DOCUMENT_PAGE))
    return F.greatest(F.lit(1), F.coalesce(size, F.lit(1))).cast("long")


def render(parts: Column) -> Column:
    """The body of a turn.  Adjacent texts are kept apart, as their ends could join into a control string."""
    is_text = lambda part: F.coalesce(part["type"] == "text", F.lit(True))

    def visit(part: Column, at: Column) -> Column:
        joint = F.when((at > 0) & is_text(F.get(parts, at - 1)), NEXT).otherwise("")
        return F.when(is_text(part), F.concat(joint, escape(F.coalesce(part["text"], F.lit("")))))\
            .otherwise(F.concat(F.lit("<|"), F.when(part["type"].isin(*ATTACHMENTS), part["type"]).otherwise("other"),
                                F.lit("|>")))

    return F.coalesce(F.array_join(F.transform(parts, visit), ""), F.lit(""))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conversation, turn, role, parts).

    ``formatted`` is the training text.  ``segments`` are its consecutive pieces,
    each with ``loss``: whether a model learns to write it.  ``attachments`` and
    ``attachment_tokens`` describe what the placeholders stand for."""
    role, parts = F.coalesce("role", F.lit("")), F.col("parts")
    attached = F.filter(parts, lambda part: part["type"] != "text")
    rendered = turns.select(
        F.col(conversation), F.struct(
            "turn", escape(role).alias("role"), render(parts).alias("body"), (role == learned_role).alias("loss"),
            F.coalesce(F.transform(attached, lambda part: F.struct(
                part["type"].alias("type"), part["ref"].alias("ref"), expanded_tokens(part).alias("tokens"))),
                F.array()).alias("attachments")).alias("row"))
    grouped = rendered.groupBy(conversation).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("rows", lambda row: F.array(
        segment(F.concat(F.lit(START), row["role"], F.lit(TEXT)), F.lit(False)),
        segment(row["body"], row["loss"]), segment(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("rows", lambda row: row["attachments"]))
    return (grouped.select(conversation, segments.alias("segments"), attachments.alias("attachments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
            .withColumn("attachment_tokens", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"])))


def read_text(body: Column) -> Column:
    """The original text of a formatted body (placeholders stay)."""
    # Each text between two joints was escaped by itself.
    return F.array_join(F.transform(F.split(body, r"<\|next\|>"), unescape), "")


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>> of a formatted conversation."""
    pieces = F.split(formatted, r"<\|start\|>")
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda piece: F.struct(
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        read_text(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digest of every conversation as read back from its formatted text.

    ``turns`` has conv_id, turn, role and text."""
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: read_text(s["text"])), "")
        .alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
