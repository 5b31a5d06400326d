"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubgraph.operators.clean import clean_publications
from pubgraph.operators.graph import Graph, load_graph
from pubgraph.sources.outputs import files_state
from pubgraph.sources.records import read_paper_records
from pubgraph.sources.taxonomy import build_categories
from pubgraph.session import write_scratch


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def paper_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_paper_records(spark, table_path(data_dir, "paper_records"))


def taxonomy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "taxonomy_pages"))


def taxonomy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "taxonomy_files"))


def author_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "author_lookups"))


# Category table of each state of the taxonomy pages, per Spark application.
_CATEGORIES: dict[tuple[str, str], str] = {}


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category table of all taxonomy snapshots, stored once until the pages change."""
    key = spark.sparkContext.applicationId, files_state(spark, table_path(data_dir, "taxonomy_pages"))
    if key not in _CATEGORIES:
        _CATEGORIES[key] = write_scratch(build_categories(taxonomy_pages(spark, data_dir)))
    return spark.read.parquet(_CATEGORIES[key])


def processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_publications(paper_records(spark, data_dir))


def graph(spark: SparkSession, data_dir: str) -> Graph:
    """The graph of all records, computed on demand (not stored)."""
    return load_graph(processed(spark, data_dir), categories(spark, data_dir))
