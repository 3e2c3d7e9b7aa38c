r"""Chat formatting of conversations with typed content parts.

A turn's content is a list of parts. Each part is flattened by its type: text is
escaped, every other part leaves a placeholder in the text and an attachment
record with the number of tokens that it expands to. The template is

    <|turn|>ROLE<|says|>CONTENT</s>

for each turn. Texts may hold the template's own control strings, or those of
other chat formats; a backslash is put into them, and `unescape` takes it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "</s>"
TRAINED_ROLE = "assistant"

#: Where a backslash goes: before a backslash, and after the first character of
#: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(\\)|(<)(?=\||/?s>)|(\[)(?=/?INST\])"

PART_SCHEMA = ("array<struct<type: string, text: string, ref: string, width: int, height: int,"
               " seconds: double, pages: int>>")
#: Tokens that attachments expand to: by image patch, second of sound and page.
ATTACHMENTS = ("image", "audio", "document")
PATCH_PIXELS, SOUND_TOKENS, PAGE_TOKENS = 28, 25, 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2$3\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def text_part(text: Column) -> Column:
    """Plain text as the one part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast("array<struct<type: string, text: string>>")


def _expanded(part: Column) -> Column:
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    size = (F.when(part["type"] == "image", patches)
            .when(part["type"] == "audio", F.ceil(part["seconds"] * SOUND_TOKENS))
            .when(part["type"] == "document", part["pages"].cast("long") * PAGE_TOKENS))
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def _flatten(parts: Column) -> Column:
    """The content of a turn. Texts in a row are joined before they are escaped, as a marker may run across them."""
    state = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def visit(so_far: Column, part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        name = F.when(kind.isin(*ATTACHMENTS), kind).otherwise("attachment")
        return F.when(kind == "text", F.struct(
            so_far["done"].alias("done"),
            F.concat(so_far["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))).otherwise(F.struct(
                F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), name, F.lit("|>")).alias("done"),
                F.lit("").alias("text")))

    return F.aggregate(parts, state, visit, lambda end: F.concat(end["done"], escape(end["text"])))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One row per conversation: its text, what of it is trained on, its attachments.

    ``parts_col`` holds arrays as in PART_SCHEMA; text-only tables may leave the
    attachment fields out. Returns ``conv_col``, ``formatted``, ``segments`` (the
    pieces of ``formatted`` in order, each with its loss flag: the contents of
    assistant turns) and ``attachments`` (one per placeholder, in order: turn,
    type, ref, n_tokens).

    Turns follow ``turn_col``; rows that repeat a turn number are turns of their
    own, ordered by role, then content. Null roles and texts are empty, a null
    conversation id is a conversation like others, and unknown part types get a
    placeholder of one token. An empty table gives an empty result.
    """
    parts = F.coalesce(F.col(parts_col), F.expr("array()"))
    kinds = turns.schema[parts_col].dataType.elementType.fieldNames()
    attachments = F.array().cast("array<struct<turn: bigint, type: string, ref: string, n_tokens: bigint>>")
    if "ref" in kinds:
        attachments = F.transform(
            F.filter(parts, lambda p: p["type"] != "text"),
            lambda p: F.struct(F.col(turn_col).cast("long").alias("turn"), p["type"].alias("type"),
                               p["ref"].alias("ref"), _expanded(p).alias("n_tokens")))
    rendered = turns.select(
        F.col(conv_col).alias("conv"),
        F.struct(F.col(turn_col).alias("turn"),
                 F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 _flatten(parts).alias("content"),
                 attachments.alias("attachments")).alias("said"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("said", lambda s: F.array(
        segment(F.concat(F.lit(TURN), escape(s["role"]), F.lit(SAYS)), F.lit(False)),
        segment(s["content"], s["role"] == TRAINED_ROLE),
        segment(F.lit(END), F.lit(False)))))
    return (rendered.groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv", segments.alias("segments"),
                    F.flatten(F.transform("said", lambda s: s["attachments"])).alias("attachments"))
            .select(F.col("conv").alias(conv_col),
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments", "attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), unescaped."""
    bodies = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    halves = F.transform(bodies, lambda t: F.split(F.substring(t, F.lit(1), F.length(t) - len(END)), r"<\|says\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
