from pyspark.sql import functions as F

from pubgraph.llm.chat import OTHER, ROLES, format_chats, parse, unescape

# Made-up turns that try to confuse the parser with the template's own marks.
MARKS = [mark.strip() for marks in (*ROLES.values(), OTHER) for mark in marks]
HOSTILE = [*MARKS, "".join(MARKS), *(f"{mark[0]}\\{mark[1:]}" for mark in MARKS), "<\\\\/s> \\1 $1 [", " [/INST", "<", "\n", "", None]


def _read(spark, rows):
    chats = format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    return {row["conv_id"]: row for row in chats.withColumn("turns", parse(F.col("formatted"))).collect()}


def test_conversations_are_read_back_exactly(spark):
    roles = ["user", "assistant", "system", "tool", None, "<s> "]
    rows = [(i, turn, role, text) for i, text in enumerate(HOSTILE) for turn, role in enumerate(roles)]
    found = _read(spark, rows)
    for i, text in enumerate(HOSTILE):
        assert [tuple(turn) for turn in found[i]["turns"]] == [(role or "", text or "") for role in roles]


def test_ordinary_texts_are_not_touched(spark):
    row = _read(spark, [(1, 2, "assistant", "a <b> [c] \\ d"), (1, 1, "user", "hi")])[1]
    assert row["formatted"] == "[INST] hi [/INST]<s> a <b> [c] \\ d </s>"
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == ["a <b> [c] \\ d"]


def test_ties_and_repeated_rows(spark):
    row = _read(spark, [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, "user", "first")])[1]
    assert [turn["text"] for turn in row["turns"]] == ["first", "a", "a", "b"]
    assert _read(spark, [(1, 1, "user", "x" * 200_000)])[1]["turns"][0]["text"] == "x" * 200_000


def test_unescape_leaves_unmarked_backslashes(spark):
    assert spark.range(1).select(unescape(F.lit("a\\b <\\i> [\\x]"))).first()[0] == "a\\b <\\i> [\\x]"
