"""Record-level reports: admission, quarantine, data quality and delivery history.

These questions are asked per record, so they cannot be answered after aggregating by
DOI. Wherever per-record rows meet a per-DOI fact such as ``first_seq``, the join goes
through ``join_unique_on_key`` so that a DOI holding a large share of the records is
broadcast to its rows instead of being shuffled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubgraph.functions import has_doi
from pubgraph.operators.clean import clean_columns, clean_publications, filter_has_doi
from pubgraph.operators.graph import (
    admitted_publication_rows,
    author_rows,
    known_category_tokens,
    record_flags,
)
from pubgraph.operators.skew import hot_keys, join_unique_on_key
from pubgraph.session import cut_lineage


def first_admitted_seq(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """(doi, first_seq) of every DOI with an admitted record."""
    return admitted_publication_rows(processed, categories).select("doi", "first_seq")


def record_admission(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """(seq, doi, admitted, attachable) for every processed record."""
    flags = record_flags(processed, categories)
    firsts = first_admitted_seq(processed, categories)
    joined = join_unique_on_key(flags, firsts, "doi", "left")
    return joined.select(
        "seq",
        "doi",
        "admitted",
        F.coalesce(F.col("seq") >= F.col("first_seq"), F.lit(False)).alias("attachable"),
    )


def attachable_authors(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """(seq, position, doi, name, last_name) for each author position of attachable records."""
    firsts = first_admitted_seq(processed, categories)
    rows = author_rows(processed)
    return (
        join_unique_on_key(rows, firsts, "doi")
        .filter(F.col("seq") >= F.col("first_seq"))
        .select("seq", "position", "doi", "name", "last_name")
    )


def quarantine(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw records that cannot create or update a publication, with reason and attachable.

    Returns every raw column plus ``reason`` and ``attachable``. Admission is decided
    per row, so only the quarantined rows meet the per-DOI ``first_seq`` join.
    """
    cleaned = clean_columns(raw, *[F.col(c).alias(f"_raw_{c}") for c in raw.columns if c not in ("seq", "doi")])
    flagged = record_flags(cleaned, categories, *[f"_raw_{c}" for c in raw.columns if c not in ("seq", "doi")])
    held = flagged.filter(~F.col("admitted") | ~has_doi("doi"))
    firsts = first_admitted_seq(clean_publications(raw), categories)
    joined = join_unique_on_key(held, firsts, "doi", "left")
    reason = (
        F.when(~has_doi("doi"), F.lit("no_doi"))
        .when(F.col("_raw_categories").isNull(), F.lit("null_categories"))
        .otherwise(F.lit("unknown_categories"))
    )
    return joined.select(
        *[F.col(c) if c in ("seq", "doi") else F.col(f"_raw_{c}").alias(c) for c in raw.columns],
        reason.alias("reason"),
        (has_doi("doi") & F.coalesce(F.col("seq") >= F.col("first_seq"), F.lit(False))).alias("attachable"),
    )


def quality_counts(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Per delivery (staged_file, staged_at): rows failing or weakening each rule.

    One projection cleans and flags every row, and one aggregation counts per delivery.
    """
    delivery = ["staged_file", "staged_at"]
    cleaned = clean_columns(raw, *delivery, F.col("update_date").alias("raw_date"))
    rows = record_flags(
        cleaned, categories, *delivery, "raw_date", "update_date", "n_pages", "authors", "submitter"
    )
    with_doi = has_doi("doi")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return rows.groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(~with_doi).alias("no_doi"),
        count_if(with_doi & F.col("update_date").isNull() & F.col("raw_date").isNotNull()).alias("bad_date"),
        count_if(with_doi & F.col("n_pages").isNull()).alias("no_pages"),
        count_if(with_doi & ~F.col("admitted")).alias("not_admitted"),
        count_if(with_doi & (F.size("authors") == 0)).alias("no_authors"),
        count_if(with_doi & F.col("submitter.name").isNull()).alias("unmatched_submitter"),
    )


def unknown_category_codes(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """Non-empty tokens naming no known code, with the number of records using each."""
    tokens = processed.filter(F.col("categories").isNotNull()).select(
        "seq", F.explode(F.array_distinct("categories")).alias("token")
    )
    codes = categories.select(F.col("code").alias("token")).distinct()
    return (
        tokens.filter(F.col("token") != "")
        .join(codes, "token", "left_anti")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def dominant_dois(processed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """DOIs carrying at least ``min_share`` of all processed records."""
    total = processed.count()
    return (
        processed.groupBy("doi")
        .agg(F.count(F.lit(1)).alias("records"))
        .filter(F.col("records") >= F.lit(min_share * total))
        .withColumn("share", F.col("records") / F.lit(float(total)))
    )


def doi_version_history(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """Per DOI: records, admissions, first and last seq, rejections around admission, titles."""
    flags = record_flags(processed, categories)
    firsts = first_admitted_seq(processed, categories)
    per_doi = processed.groupBy("doi").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("seq").alias("last_seq"),
        F.count_distinct("title").alias("titles"),
    )
    rejected = join_unique_on_key(flags.filter(~F.col("admitted")), firsts, "doi", "left")
    rejections = rejected.groupBy("doi").agg(
        F.count(F.when(F.col("seq") < F.col("first_seq"), 1)).alias("rejected_before"),
        F.count(F.when(F.col("seq") > F.col("first_seq"), 1)).alias("rejected_after"),
    )
    admitted = flags.filter("admitted").groupBy("doi").agg(F.count(F.lit(1)).alias("admitted"))
    return (
        per_doi.join(admitted, "doi", "left")
        .join(firsts, "doi", "left")
        .join(rejections, "doi", "left")
        .select(
            "doi",
            "records",
            F.coalesce("admitted", F.lit(0)).cast("long").alias("admitted"),
            "first_seq",
            "last_seq",
            F.coalesce("rejected_before", F.lit(0)).cast("long").alias("rejected_before"),
            F.coalesce("rejected_after", F.lit(0)).cast("long").alias("rejected_after"),
            F.col("titles").cast("long").alias("titles"),
        )
    )


def running_max_before(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows (by ``order``) of the same group.

    A group may hold a large share of all rows, so no group is sorted in one task. Rows
    are range-partitioned on (group, order), which splits a large group over several
    partitions; each partition computes its running maximum per group, and the maxima of
    the earlier partitions of a group (one row per partition and group) are carried in.
    """
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    parted = cut_lineage(
        df.repartitionByRange(n_parts, group, order).withColumn("_part", F.spark_partition_id())
    )
    within = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local_max", F.max(value).over(within))
    part_max = parted.groupBy(group, "_part").agg(F.max(value).alias("_part_max"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.withColumn("_carry", F.max("_part_max").over(earlier)).select(group, "_part", "_carry")
    return (
        local.join(carried, [group, "_part"], "left")
        .withColumn(out, F.greatest("_local_max", "_carry"))
        .drop("_part", "_local_max", "_carry")
    )


def running_totals(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its running total in ``order`` (unique), current row included.

    Rows are range-partitioned on ``order``; each partition sums on its own, and the
    totals of earlier partitions come from a table with one row per partition.
    """
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    parted = cut_lineage(df.repartitionByRange(n_parts, order).withColumn("_part", F.spark_partition_id()))
    totals = parted.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in columns]
    )
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = parted.join(F.broadcast(offsets), "_part")
    return summed.select(
        *[c for c in df.columns if c not in columns],
        *[(F.sum(c).over(within) + F.col(f"_o_{c}")).alias(c) for c in columns],
    )


def out_of_order_versions(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """Admitted records dated before an earlier-loaded admitted version of the same DOI."""
    admitted = known_category_tokens(
        processed.select("seq", "doi", "update_date", "categories"), categories, "update_date"
    ).select("seq", "doi", "update_date").distinct()
    with_prev = running_max_before(admitted, "doi", "seq", "update_date", "newest_earlier")
    return with_prev.filter(
        F.col("update_date").isNotNull() & (F.col("update_date") < F.col("newest_earlier"))
    ).select("seq", "doi", "update_date", "newest_earlier")


def redelivered_lines(raw: DataFrame) -> DataFrame:
    """Rows equal to an earlier row on every column but seq and staged_at.

    Rows are compared through a SHA-256 fingerprint of their JSON form, in which nulls
    equal nulls and arrays compare element by element. The earliest seq per fingerprint
    comes from a partially aggregated group-by, so a group of many copies ships one row
    per task; the join back is skew-safe.
    """
    compared = [c for c in raw.columns if c not in ("seq", "staged_at")]
    fp = F.sha2(F.to_json(F.struct(*compared)), 256)
    rows = raw.select("seq", fp.alias("_fp"))
    firsts = rows.groupBy("_fp").agg(F.min("seq").alias("first_seq"))
    return (
        join_unique_on_key(rows, firsts, "_fp")
        .filter(F.col("seq") > F.col("first_seq"))
        .select("seq", "first_seq")
    )


def graph_growth_by_delivery(raw: DataFrame, processed: DataFrame, categories: DataFrame) -> DataFrame:
    """Graph table sizes after each delivery, without rebuilding the graph per delivery.

    Each node or edge is born at one record's seq: the first record after which it exists
    when records are loaded in order. Births are counted per delivery and summed in
    delivery order, which gives the size of the graph built from every earlier row.
    """
    firsts = cut_lineage(first_admitted_seq(processed, categories))
    hot = cut_lineage(hot_keys(processed.select("doi"), "doi"))
    pub_births = firsts.select(F.col("first_seq").alias("birth"), F.lit("publications").alias("t"))
    is_in_births = (
        known_category_tokens(processed, categories)
        .groupBy("doi", "code")
        .agg(F.min("seq").alias("birth"))
        .select("birth", F.lit("is_in").alias("t"))
    )
    attached = (
        join_unique_on_key(processed.select("seq", "doi", F.inline("authors")), firsts, "doi", hot=hot)
        .filter(F.col("seq") >= F.col("first_seq"))
    )
    author_births = attached.groupBy("name", "last_name", "doi").agg(F.min("seq").alias("birth"))
    person_births = author_births.groupBy("name", "last_name").agg(F.min("birth").alias("birth"))
    submitted = join_unique_on_key(
        processed.filter(F.col("submitter.name").isNotNull()).select(
            "seq", "doi", F.col("submitter.name").alias("name"), F.col("submitter.last_name").alias("last_name")
        ),
        firsts,
        "doi",
        hot=hot,
    ).filter(F.col("seq") >= F.col("first_seq"))
    submitted_births = (
        submitted.groupBy("name", "last_name", "doi").agg(F.min("seq").alias("birth"))
        .join(person_births.select("name", "last_name"), ["name", "last_name"], "left_semi")
    )
    births = (
        pub_births.unionByName(is_in_births)
        .unionByName(author_births.select("birth", F.lit("is_author").alias("t")))
        .unionByName(person_births.select("birth", F.lit("persons").alias("t")))
        .unionByName(submitted_births.select("birth", F.lit("submitted").alias("t")))
    )
    deliveries = raw.groupBy("staged_file", "staged_at").agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    per_delivery = (
        births.join(raw.select(F.col("seq").alias("birth"), "staged_file", "staged_at"), "birth")
        .groupBy("staged_file", "staged_at")
        .pivot("t", ["publications", "persons", "is_in", "is_author", "submitted"])
        .agg(F.count(F.lit(1)))
    )
    tables = ["publications", "persons", "is_in", "is_author", "submitted"]
    out = deliveries.join(per_delivery, ["staged_file", "staged_at"], "left").select(
        "staged_file", "staged_at", "hi", *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in tables]
    )
    return running_totals(out, "hi", tables).select(
        "staged_file", "staged_at", *[F.col(t).cast("long").alias(t) for t in tables]
    )

