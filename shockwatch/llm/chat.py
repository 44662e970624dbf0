"""Conversations of typed parts, formatted for training.

Each turn is a list of parts: text, image, audio or document.  A visitor goes
over the parts in order.  Text stays text; anything else becomes a placeholder,
and its reference and the tokens it will expand to are recorded.  Control
strings begin with ``<|``; inside texts a further bar is put after that, which
is taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END, NEXT_TEXT = "<|turn|>", "<|says|>", "<|end|>", "<|text|>"
OPEN, ESCAPED = "<|", "<||"
# Tokens that one unit of a part expands to: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
LEARNED_ROLE = "assistant"
PARTS = "array<struct<type:string, text:string, ref:string, units:bigint>>"


def text_part(text: Column) -> Column:
    """A turn of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"),
                            F.lit(None).alias("units"))).cast(PARTS)


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(OPEN))


def read_parts(said: Column) -> Column:
    """The text of a formatted turn; each text part is unescaped alone, lest two of them look like an escape together."""
    return F.array_join(F.transform(F.split(said, r"<\|text\|>"), unescape), "")


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["type"].isin(*UNIT_TOKENS), F.lit(False))


def _visit(parts: Column) -> Column:
    """The turn's text with a placeholder for every other part."""
    def visit(part: Column, at: Column) -> Column:
        follows_text = (at > 0) & _is_text(F.get(parts, F.greatest(at - 1, F.lit(0))))
        return F.when(_is_text(part), F.concat(F.when(follows_text, NEXT_TEXT).otherwise(""), escape(part["text"]))) \
            .otherwise(F.concat(F.lit("<|"), part["type"], F.lit("|>")))

    return F.array_join(F.transform(parts, visit), "")


def _attachments(parts: Column) -> Column:
    unit = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    return F.transform(F.filter(parts, lambda p: ~_is_text(p)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"),
        (F.try_element_at(unit, p["type"]) * F.coalesce(p["units"], F.lit(1))).alias("tokens")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments, attachments, attached_tokens``.

    ``turns`` has conv_id, turn, role and parts.  ``segments`` is the formatted
    text in pieces, each with ``loss``: whether the model learns from it, as it
    does from what the assistant says.  ``attachments`` lists type, reference
    and tokens of the placeholders in their order.  Turns are ordered by
    number; repeated numbers follow each other by role and text, each as a turn
    of its own.  A null role, text or list of parts counts as empty, an unknown
    part type as text, and missing units as one.  A conversation is one
    training example and so one row.  Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    spoken = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")) \
        .select("conv_id", F.struct("turn", "role", _visit(F.col("parts")).alias("said"),
                                    _attachments(F.col("parts")).alias("attachments")).alias("t"))
    whole = spoken.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("t", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)), no),
        segment(t["said"], t["role"] == LEARNED_ROLE), segment(F.lit(END), no))))
    attachments = F.flatten(F.transform("t", lambda t: t["attachments"]))
    return whole.select("conv_id", segments.alias("segments"), attachments.alias("attachments")).withColumn(
        "attached_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text the model learns from, as it was said and without placeholders."""
    placeholder = F.lit(rf"<\|({'|'.join(UNIT_TOKENS)})\|>")
    learned = F.transform(F.filter(segments, lambda s: s["loss"]),
                          lambda s: read_parts(F.regexp_replace(s["text"], placeholder, F.lit(NEXT_TEXT))))
    return F.array_join(learned, "")


def read_turns(text: Column) -> Column:
    """Roles and texts of a formatted conversation; placeholders stay in the text."""
    turns = F.split(text, r"<\|turn\|>")
    return F.transform(F.slice(turns, 2, F.size(turns)), lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        read_parts(F.regexp_extract(t, r"(?s)<\|says\|>(.*)<\|end\|>$", 1)).alias("text")))


def summarize_chats(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from ``segments``.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: the first digest is over role, line break, text and line
    break of every turn, the second over all learned text.
    """
    read = chats.select("conv_id", formatted_text(F.col("segments")).alias("text"),
                        learned_text(F.col("segments")).alias("learned"))
    turns = read.withColumn("turns", read_turns(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
