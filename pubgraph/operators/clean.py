"""Raw paper records to processed publication records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubgraph.functions import (
    clean_report_number,
    extract_figure_count,
    extract_page_count,
    normalize_title,
    parse_authors,
    parse_update_date,
    resolve_submitter,
    split_categories,
)


def filter_has_doi(raw: DataFrame) -> DataFrame:
    """Keep records whose DOI is non-null and non-empty.

    Written as a plain comparison so Catalyst derives ``IsNotNull(doi)`` and pushes it
    into the scan.
    """
    return raw.filter(F.length("doi") > 0)


def clean_columns(raw: DataFrame, *keep) -> DataFrame:
    """Apply every cleaning rule to every row, whether or not it has a DOI.

    ``seq``, ``doi`` and any ``keep`` columns pass through. This is one projection: no
    shuffle, no Python.
    """
    authors = parse_authors("authors_parsed")
    return raw.select(
        *keep,
        "seq",
        "doi",
        normalize_title("title").alias("title"),
        clean_report_number("report_no").alias("report_number"),
        parse_update_date("update_date").alias("update_date"),
        extract_page_count("comments").alias("n_pages"),
        extract_figure_count("comments").alias("n_figures"),
        split_categories("categories").alias("categories"),
        authors.alias("authors"),
        resolve_submitter("submitter", authors).alias("submitter"),
    )


def clean_publications(raw: DataFrame) -> DataFrame:
    """Processed records: one per raw record with a DOI, repeats kept, other columns dropped."""
    return clean_columns(filter_has_doi(raw))


def normalized_titles(raw: DataFrame) -> DataFrame:
    return filter_has_doi(raw).select(
        "seq",
        normalize_title("title").alias("title"),
        clean_report_number("report_no").alias("report_number"),
    )


def comment_counts(raw: DataFrame) -> DataFrame:
    return filter_has_doi(raw).select(
        "seq",
        extract_page_count("comments").alias("n_pages"),
        extract_figure_count("comments").alias("n_figures"),
    )


def authors_and_submitter(raw: DataFrame) -> DataFrame:
    authors = parse_authors("authors_parsed")
    return filter_has_doi(raw).select(
        "seq", authors.alias("authors"), resolve_submitter("submitter", authors).alias("submitter")
    )
