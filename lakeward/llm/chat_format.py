r"""Render conversations as training text that can be read back exactly.

A turn is written as a header line, its text and a closing line::

    ### assistant:
    the text
    </turn>

The same grammar reads it back. Where a text holds control strings, reading
the plain rendering back gives something else; only such a turn is written
again with a backslash before each control string (and one more where there
are backslashes already), which the parser takes off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.tables import hex_digest

HEADER, CLOSING = "### ", "</turn>"
_CONTROL = rf"(\\*)({HEADER}|{CLOSING})"
_ESCAPED = rf"\\(\\*(?:{HEADER}|{CLOSING}))"
_BARE_CONTROL = rf"(?<!\\)({HEADER}|{CLOSING})"
_HEADER_LINE = rf"^{HEADER}([^:\n]*):\n"
_END = f"\n{CLOSING}\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _header(role: Column) -> Column:
    # Percent-encoding keeps any role on one line and free of colons.
    return F.concat(F.lit(HEADER), F.url_encode(role), F.lit(":\n"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered text: array<struct<role, text>>.

    A text with a bare control string breaks the grammar and comes out as NULL.
    """
    pieces = F.split(formatted, _END, -1)

    def turn(piece: Column) -> Column:
        role = F.regexp_extract(piece, _HEADER_LINE, 1)
        start = F.length(role) + len(HEADER) + 3  # after the colon and the line break, counted from 1
        text = F.substring(piece, start, F.length(piece))
        text = F.when(~text.rlike(_BARE_CONTROL), unescape(text))
        return F.struct(F.url_decode(role).alias("role"), text.alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, ``loss_spans`` and ``round_trip``.

    Input: conv_id, turn, role, text; other columns are ignored. Turns follow
    their number, equal numbers role and text, NULLs first. A NULL role or text
    counts as empty, and rows with a NULL conv_id form one conversation.
    ``loss_spans`` (array<struct<start, size>>, code points from 0) are the
    assistant's texts, the part to train on. ``round_trip`` says that parsing
    ``formatted`` gives back the source turns.
    """
    source = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    header = _header(F.col("role"))
    plain = F.concat(header, "text", F.lit(_END))
    reads_back = parse(plain) == F.array(F.struct("role", "text"))
    body = F.when(F.coalesce(reads_back, F.lit(False)), F.col("text")).otherwise(escape(F.col("text")))
    written = source.withColumn("body", body).withColumn("rendered", F.concat(header, "body", F.lit(_END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = F.sum(F.length("rendered").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = written.withColumn("end", so_far)
    size = F.length("body")
    joined = placed.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "end", "rendered", "role", "text",
                    (F.col("end") - len(_END) - size).alias("start"), size.alias("size"),
                )
            )
        ).alias("turns")
    )
    return joined.select(
        "conv_id",
        F.array_join(F.col("turns.rendered"), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"].alias("start"), t["size"].alias("size"))
        ).alias("loss_spans"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    ).select("conv_id", "formatted", "loss_spans", (parse(F.col("formatted")) == F.col("source")).alias("round_trip"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turn counts and digests taken from rendered conversations alone, to compare with their source."""
    turns = formatted.select("*", parse(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(
        F.transform(
            "loss_spans",
            lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["size"])),
        ),
        "",
    )
    return turns.select("conv_id", "turns", "formatted", lines.alias("lines"), learned.alias("learned"), "round_trip").select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        hex_digest(F.col("lines")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        hex_digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "round_trip",
    )
