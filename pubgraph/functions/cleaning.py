"""Cleaning rules for raw paper records, as Spark column expressions.

Everything here stays inside the JVM (regular expressions, ``translate`` and higher-order
array functions), so cleaning runs in whole-stage code generation without Python workers.
The ``try_*`` forms keep a bad value from failing the job when ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubgraph.schemas import PERSON

# Java's ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Python's str.split() white space: Unicode White_Space plus the four separators 0x1C-0x1F.
UNICODE_WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# Characters deleted from titles, report numbers and names: backslash and apostrophe.
QUOTE_CHARS = "\\'"
# A date is exactly four, two and two ASCII digits joined by hyphens.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_doi(doi: Column | str = "doi") -> Column:
    """True when the DOI is present and non-empty; a blank ``" "`` still counts."""
    return F.coalesce(F.length(_col(doi)) > 0, F.lit(False))


def strip_quotes(c: Column | str) -> Column:
    """Delete every backslash and apostrophe."""
    return F.translate(_col(c), QUOTE_CHARS, "")


def normalize_title(title: Column | str = "title") -> Column:
    """Collapse ASCII white-space runs to one space, trim, then delete quotes.

    Deleting quotes last can leave double or edge spaces, and no-break spaces survive.
    """
    collapsed = F.trim(F.regexp_replace(_col(title), ASCII_WHITESPACE_RUN, " "))
    return strip_quotes(collapsed)


def clean_report_number(report_no: Column | str = "report_no") -> Column:
    """Delete quotes from the report number and change nothing else."""
    return strip_quotes(report_no)


def parse_update_date(text: Column | str = "update_date") -> Column:
    """A real calendar day written as ``yyyy-MM-dd``, else null."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def split_categories(categories: Column | str = "categories") -> Column:
    """Split at every single space, keeping order, repeats and empty tokens."""
    return F.split(_col(categories), " ", -1)


def extract_count(comments: Column | str, noun: str) -> Column:
    """The first digit run followed by optional ASCII white space and ``noun``.

    Case-sensitive; a value that overflows a 32-bit integer is null.
    """
    digits = F.regexp_extract(_col(comments), r"([0-9]+)[ \t\n\x0B\f\r]*" + noun, 1)
    return digits.try_cast("int")


def extract_page_count(comments: Column | str = "comments") -> Column:
    return extract_count(comments, "pages")


def extract_figure_count(comments: Column | str = "comments") -> Column:
    return extract_count(comments, "figures")


def parse_authors(authors_parsed: Column | str = "authors_parsed") -> Column:
    """``[last, first, ...]`` entries become ``{name, last_name}`` structs.

    Quotes are deleted from both names; further elements (suffixes) are ignored. Entries
    with fewer than two elements or a null name are skipped, and a null list is empty.
    """
    entries = F.filter(
        _col(authors_parsed),
        lambda a: a.isNotNull()
        & (F.size(a) >= 2)
        & F.get(a, 0).isNotNull()
        & F.get(a, 1).isNotNull(),
    )
    people = F.transform(
        entries,
        lambda a: F.struct(
            strip_quotes(F.get(a, 1)).alias("name"), strip_quotes(F.get(a, 0)).alias("last_name")
        ),
    )
    return F.coalesce(people, F.array().cast(T.ArrayType(PERSON)))


def submitter_tokens(submitter: Column | str = "submitter") -> Column:
    """The raw submitter split on Unicode white space, without empty tokens."""
    return F.array_remove(F.split(_col(submitter), UNICODE_WHITESPACE_RUN, -1), "")


def resolve_submitter(submitter: Column | str, authors: Column | str) -> Column:
    """The first author, in list order, whose last name equals a submitter token.

    The submitter text itself is not cleaned. Without a match both fields are null, but
    the struct itself is never null.
    """
    tokens = submitter_tokens(submitter)
    match = F.get(F.filter(_col(authors), lambda a: F.array_contains(tokens, a["last_name"])), 0)
    return F.struct(match["name"].alias("name"), match["last_name"].alias("last_name"))
