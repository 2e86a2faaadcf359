"""Training examples from conversations: one for each assistant turn, with all turns before it as context.

A turn is written as ``### Role`` and a line break, its text, and a line
with ``</turn>``. Where a text itself holds such a mark, one more backslash
goes before it, so marks are never ambiguous and every text can be read back
as it was. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "\n</turn>\n"
# The marks inside a text.
MARKS = "(### |</turn>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash before each mark in it."""
    return F.regexp_replace(text, MARKS, r"\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\" + MARKS, "$1")


def _role(role: Column) -> Column:
    # A role stands on one line: its backslashes and line breaks are spelled out.
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _plain_role(role: Column) -> Column:
    # A mark that no text can hold keeps the two replacements apart.
    parts = F.transform(F.split(role, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(parts, "\\"))


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained: str = "assistant") -> DataFrame:
    """One example for each turn of role ``trained``, with everything before it as context.

    Columns: ``conversation``, ``example`` (from 1 on), ``formatted``, and
    ``loss_start`` and ``loss_chars``: the stretch of ``formatted``, in
    characters from 0 on, that is trained on: only that reply's text. What
    follows the last reply, or a conversation without one, gives a last
    example with nothing to train on (``loss_chars`` null), so no turn is lost.

    Turns go by number, unnumbered ones first, equal numbers by role and text;
    repeated rows are repeated turns. Null roles and texts count as empty, and
    rows without a conversation form one together. An empty table gives no
    rows; other columns are not read. A conversation is formatted as a whole,
    so its text must fit one value (2 GB).
    """
    rows = turns.select(
        F.col(conversation).alias("conv"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"),
    )
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "conv",
        F.transform("rows", lambda r: F.struct(
            (r["role"] == trained).alias("reply"),
            F.concat(F.lit(OPEN), _role(r["role"]), F.lit("\n")).alias("head"),
            escape(r["text"]).alias("body"),
        )).alias("rows"),
    )
    # Where each turn's text starts and where the turn ends, from a running sum of lengths.
    size = lambda r: F.length(r["head"]) + F.length(r["body"]) + len(CLOSE)
    spans = F.aggregate(
        "rows",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<end:int,start:int,chars:int>>").alias("found")),
        lambda seen, r: F.struct(
            (seen["end"] + size(r)).alias("end"),
            F.when(r["reply"], F.concat(seen["found"], F.array(F.struct(
                (seen["end"] + size(r)).alias("end"), (seen["end"] + F.length(r["head"])).alias("start"), F.length(r["body"]).alias("chars")
            )))).otherwise(seen["found"]).alias("found"),
        ),
    )
    joined = F.array_join(F.transform("rows", lambda r: F.concat(r["head"], r["body"], F.lit(CLOSE))), "")
    laid = whole.select("conv", joined.alias("all"), spans.alias("spans"))
    rest = F.struct(F.col("spans.end").alias("end"), F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("chars"))
    last = F.coalesce(F.element_at(F.col("spans.found"), F.when(F.size("spans.found") > 0, -1).otherwise(F.lit(None)))["end"], F.lit(0))
    examples = F.when(last < F.col("spans.end"), F.concat("spans.found", F.array(rest))).otherwise(F.col("spans.found"))
    return laid.select("conv", "all", F.posexplode(examples).alias("at", "span")).select(
        F.col("conv").alias(conversation),
        (F.col("at") + 1).alias("example"),
        F.col("all").substr(F.lit(1), F.col("span.end")).alias("formatted"),
        F.col("span.start").alias("loss_start"),
        F.col("span.chars").alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, as they were given."""
    parts = F.filter(F.split(formatted, r"\n</turn>\n(?=### |$)"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _plain_role(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"\A[^\n]*\n", "")).alias("text"),
    ))


def trained_text(formatted: Column, start: Column, chars: Column) -> Column:
    """The text under the loss mask, as it was given; null where nothing is trained on."""
    return unescape(formatted.substr(start + 1, chars))
