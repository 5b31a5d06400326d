"""Cleaning rules on hand-made values, with ANSI mode on and off."""

import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pubgraph.functions import (
    clean_report_number,
    extract_figure_count,
    extract_page_count,
    has_doi,
    normalize_title,
    parse_authors,
    parse_update_date,
    resolve_submitter,
    split_categories,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_has_doi(spark, ansi):
    assert one_column(spark, [None, "", " ", "10.1/x"], has_doi) == [False, False, True, True]


def test_titles(spark, ansi):
    values = ["  Old\n  title ", "a \\ b's", "tab\there\x0bvt", "keep nbsp", None]
    assert one_column(spark, values, normalize_title) == ["Old title", "a  bs", "tab here vt", "keep nbsp", None]


def test_report_number(spark, ansi):
    assert one_column(spark, [" R\\'1", None], clean_report_number) == [" R1", None]


def test_update_date(spark, ansi):
    values = ["2020-01-05", "2020-13-45", "2020-1-5", "2020-02-30", "01/05/2020", " 2020-01-05", "", None]
    expected = [datetime.date(2020, 1, 5), None, None, None, None, None, None, None]
    assert one_column(spark, values, parse_update_date) == expected


def test_categories(spark, ansi):
    assert one_column(spark, ["a  b", "", "x ", None], split_categories) == [["a", "", "b"], [""], ["x", ""], None]


def test_counts(spark, ansi):
    values = ["37 pages, 15 figures", "12pages", "12\n  pages", "10+5 pages", "3 pages; v2 9 pages",
              "1 page", "12 Pages", "99999999999 pages", None]
    assert one_column(spark, values, extract_page_count) == [37, 12, 12, 5, 3, None, None, None, None]
    assert one_column(spark, ["37 pages, 15 figures", "2figures", "1 figure"], extract_figure_count) == [15, 2, None]


def test_authors(spark, ansi):
    df = spark.createDataFrame(
        [([["O'Neil", "T.", "Jr"]],), (None,), ([["Solo"]],), ([["A", None], ["B", "b"], None],)],
        "x array<array<string>>",
    )
    got = [r[0] for r in df.select(parse_authors("x")).collect()]
    assert got == [[Row(name="T.", last_name="ONeil")], [], [], [Row(name="b", last_name="B")]]


def test_submitter(spark, ansi):
    wang = [{"name": "A.", "last_name": "Wang"}, {"name": "B.", "last_name": "Wang"}]
    rows = [
        ("B Wang", wang),
        ("Tom O'Neil", [{"name": "T.", "last_name": "ONeil"}]),
        ("Wim van Dam", [{"name": "W.", "last_name": "van Dam"}]),
        (" X", [{"name": "E.", "last_name": ""}]),
        (None, wang),
        ("Ann Lee", [{"name": "Ann", "last_name": "Lee"}]),
    ]
    df = spark.createDataFrame(rows, "s string, a array<struct<name:string,last_name:string>>")
    got = [tuple(r[0]) for r in df.select(resolve_submitter("s", "a")).collect()]
    assert got == [("A.", "Wang"), (None, None), (None, None), (None, None), (None, None), ("Ann", "Lee")]
