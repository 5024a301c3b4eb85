"""Turn conversations with typed content parts into training text with a loss mask.

A message is a list of parts: text, image, audio or document. A visitor flattens
the parts in order; an attachment leaves a placeholder in the text, and its
reference and the number of tokens it will expand to are recorded beside it.
Turns are marked with control strings. Where a text holds such a string itself,
a backslash is put inside it, and ``unescape`` takes exactly that one out again.

The result keeps a conversation as ordered segments, each either under the loss
mask or not. Their texts joined are the training text, so mask and text cannot
drift apart. A conversation is one training sequence and so one row.

Defined results for odd input: null texts are empty; a null role is empty and a
role is one line; turns with equal numbers are ordered by role and parts; turns
without parts are empty messages; a null conversation id is an id of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART_TYPE = "struct<kind: string, text: string, ref: string, size: double>"

#: Tokens that an attachment expands to, by unit of its size: pixel, second, page.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 600.0}


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|`` gets a backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column | str) -> Column:
    """One text part, as an element for a message's list of parts."""
    text = F.col(text) if isinstance(text, str) else text
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("size")).cast(PART_TYPE)



def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _flatten(parts: Column) -> Column:
    """Parts in order, one a line: texts escaped, attachments as ``<|kind|>``, or ``<|attachment|>`` if the kind is unknown."""
    kind = lambda p: F.when(p["kind"].isin(*TOKENS_PER_UNIT), p["kind"]).otherwise("attachment")
    shown = lambda p: F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), kind(p), F.lit("|>")))
    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), shown), "\n")


def _attachments(parts: Column) -> Column:
    """References, kinds and expanded token counts of the attachments, in order."""
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    expanded = lambda p: F.coalesce(p["size"] * F.try_element_at(rate, p["kind"]), F.lit(0.0))
    tokens = lambda p: F.greatest(F.ceil(expanded(p)), F.lit(1)).cast("long")
    found = F.filter(parts, lambda p: ~_is_text(p))
    return F.transform(found, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), tokens(p).alias("tokens")))


def format_conversations(
    messages: DataFrame, conversation: str = "conv_id", learn: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row per conversation: ``segments`` of text and loss flag, ``attachments`` and their tokens.

    ``messages`` has the conversation id and the columns turn, role and parts.
    Only the texts of the roles in ``learn`` are under the loss mask.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"\n", " ")
    turn = F.struct(
        "turn", escape(role).alias("role"), _flatten(F.col("parts")).alias("text"),
        F.coalesce(_attachments(F.col("parts")), F.array()).alias("attachments"), role.isin(*learn).alias("loss"),
    )
    grouped = messages.groupBy(conversation).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    marked = lambda t: F.array(
        piece(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
        piece(t["text"], t["loss"]),
        piece(F.lit(END + "\n"), F.lit(False)),
    )
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return grouped.select(
        conversation,
        F.flatten(F.transform("turns", marked)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def training_text(segments: Column | str) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column | str) -> Column:
    """Role and text of every turn, parsed from the formatted conversation."""
    turns = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda t: t != "")
    role = lambda t: F.substring_index(t, "\n", 1)
    body = lambda t: F.substr(t, F.length(role(t)) + 2, F.length(t) - F.length(role(t)) - 2 - len(END))
    return F.transform(turns, lambda t: F.struct(unescape(role(t)).alias("role"), unescape(body(t)).alias("text")))
