"""Column functions: each maps raw columns to cleaned ones with built-in Spark expressions."""

from pubgraph.functions.cleaning import (
    clean_report_number,
    extract_count,
    extract_figure_count,
    extract_page_count,
    has_doi,
    normalize_title,
    parse_authors,
    parse_update_date,
    resolve_submitter,
    split_categories,
    strip_quotes,
    submitter_tokens,
)

__all__ = [
    "clean_report_number",
    "extract_count",
    "extract_figure_count",
    "extract_page_count",
    "has_doi",
    "normalize_title",
    "parse_authors",
    "parse_update_date",
    "resolve_submitter",
    "split_categories",
    "strip_quotes",
    "submitter_tokens",
]
