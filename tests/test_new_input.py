"""Answers follow the input files, also within one Spark application."""

from pyspark.sql import functions as F

from pubgraph.plans import inputs, jobs


def test_stored_graph_follows_new_records_and_pages(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    records = spark.read.parquet(f"{small_dir}/paper_records.parquet")
    pages = spark.read.parquet(f"{small_dir}/taxonomy_pages.parquet")
    half = records.agg(F.percentile_approx("seq", 0.5)).first()[0]
    records.filter(F.col("seq") <= half).write.parquet(f"{folder}/paper_records.parquet")
    first_page = F.col("page_id") == pages.agg(F.min("page_id")).first()[0]
    pages.filter(first_page).write.parquet(f"{folder}/taxonomy_pages.parquet")

    before = jobs.stored_graph(spark, folder).publications.count()
    assert len({jobs._graph_state(spark, folder) for _ in range(2)}) == 1  # unchanged files keep the graph
    codes = inputs.categories(spark, folder).count()

    records.filter(F.col("seq") > half).write.mode("append").parquet(f"{folder}/paper_records.parquet")
    pages.filter(~first_page).write.mode("append").parquet(f"{folder}/taxonomy_pages.parquet")

    assert inputs.categories(spark, folder).count() > codes
    after = jobs.stored_graph(spark, folder).publications.count()
    assert after == jobs.stored_graph(spark, small_dir).publications.count() > before
