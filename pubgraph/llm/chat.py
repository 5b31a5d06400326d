"""Chat formatting that can be read back exactly.

A conversation becomes one text: each turn stands between the opening and closing marks of
its role. The parser cuts the text after every closing mark and reads each turn's role from
its opening mark. Before a turn is written, it is parsed back by itself. Where its texts
hold something that the parser takes for a mark, the turn comes back different, and the
conflicting strings are escaped. A backslash goes behind their first character, in front of
any backslashes that stand there already, so one can always be taken away again.

Everything is an expression over columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing marks by role. Any other role is named between the marks of OTHER.
ROLES = {
    "system": ("<<SYS>> ", " <</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s> ", " </s>"),
}
OTHER = ("[ROLE] ", " [SAYS] ", " [/ROLE]")
LEARNED_ROLE = "assistant"

_MARKS = [mark.strip() for marks in (*ROLES.values(), OTHER) for mark in marks]
_FIRST = "([<\\[])"
_REST = "(" + "|".join(re.escape(mark[1:]) for mark in _MARKS) + ")"
_CLOSING = "|".join(re.escape(marks[-1]) for marks in (*ROLES.values(), OTHER))
_OPENING = "|".join([*(re.escape(opening) for opening, _ in ROLES.values()), f"{re.escape(OTHER[0])}.*?{re.escape(OTHER[1])}"])


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_FIRST}(\\*){_REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_FIRST}\\(\\*){_REST}", "$1$2$3")


def _segments(role: Column, text: Column) -> Column:
    """The opening mark, the text and the closing mark of a turn; ``loss`` marks what to learn."""
    opening, closing = F.concat(F.lit(OTHER[0]), role, F.lit(OTHER[1])), F.lit(OTHER[2])
    for name, marks in ROLES.items():
        opening = F.when(role == name, F.lit(marks[0])).otherwise(opening)
        closing = F.when(role == name, F.lit(marks[1])).otherwise(closing)
    parts = [(opening, F.lit(False)), (text, role == LEARNED_ROLE), (closing, F.lit(False))]
    return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def turn(piece: Column) -> Column:
        role = unescape(F.regexp_extract(piece, rf"(?s)^{re.escape(OTHER[0])}(.*?){re.escape(OTHER[1])}", 1))
        for name, (opening, _) in ROLES.items():
            role = F.when(piece.startswith(opening), F.lit(name)).otherwise(role)
        text = F.regexp_replace(F.regexp_replace(piece, rf"(?s)^(?:{_OPENING})", ""), rf"(?:{_CLOSING})\z", "")
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, f"(?<={_CLOSING})"), lambda piece: piece != ""), turn)


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted): one row for each conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns stand in the order of ``turn``, null
    first; turns with the same number by role and text, repeated rows as often as they
    occur. A null role or text counts as empty. ``segments`` are the pieces of ``formatted``
    in order; those with ``loss`` are the assistant's texts, which a model should learn.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", "turn", source.alias("source"))
    as_it_is, escaped = (_segments(change(F.col("source.role")), change(F.col("source.text"))) for change in (lambda text: text, escape))
    survives = [parse(joined(segments)) == F.array("source") for segments in (as_it_is, escaped)]
    lost = F.raise_error(F.concat(F.lit("can't be read back: "), F.to_json("source"))).cast("array<struct<text: string, loss: boolean>>")
    rows = rows.withColumn("segments", F.when(survives[0], as_it_is).when(survives[1], escaped).otherwise(lost))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull(), "turn", "source", "segments")))
    chats = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    return chats.select("conv_id", F.flatten("turns.segments").alias("segments")).withColumn("formatted", joined(F.col("segments")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the formatted texts."""
    chats = format_chats(turns).withColumn("turns", parse(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda segment: segment["loss"]), lambda segment: unescape(segment["text"])), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
