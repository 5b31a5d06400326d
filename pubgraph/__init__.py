"""pubgraph: a publication-metadata graph built and queried with Spark DataFrames.

Raw paper records are cleaned, a subject taxonomy is extracted from HTML pages, and
both are merged into six tables (categories, publications, persons, is_in, is_author,
submitted) that analytical jobs then query. Batch loads, incremental merges and
Structured Streaming ingestion all produce the same graph.
"""

__all__ = ["schemas"]
