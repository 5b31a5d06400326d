"""Analytical questions over the graph tables.

Counts are never distinct unless the question says so, and ties are broken by the
stated sort keys so that every top-k is a total order. Questions about one person take
a table of lookups; each distinct person is computed once and fanned back out to its
lookups at the end, so a person asked about many times costs no more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubgraph.operators import crowds
from pubgraph.operators.graph import Graph
from pubgraph.operators.pairing import pairs_within

PERSON_KEY = ["name", "last_name"]


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def _ranked(df: DataFrame, partition: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per partition; Spark drops the rest before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def publication_counts(g: Graph) -> DataFrame:
    """(name, last_name, publications): is_author edges per person."""
    return g.is_author.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("publications"))


def top_authors(g: Graph, k: int = 5) -> DataFrame:
    counts = publication_counts(g)
    return _top(
        counts,
        [F.desc("publications"), F.asc("last_name"), F.asc("name")],
        k,
    ).select(
        F.col("name").alias("AuthorName"),
        F.col("last_name").alias("AuthorLastName"),
        F.col("publications").alias("NumberOfPublications"),
    )


def authors_per_publication(g: Graph) -> DataFrame:
    """(doi, n_authors) for publications with at least one author."""
    return g.is_author.groupBy("doi").agg(F.count(F.lit(1)).alias("n_authors"))


def avg_authors_in_category(g: Graph, code: str | None = None) -> DataFrame:
    """Mean author count of each category's publications that have authors."""
    is_in = g.is_in if code is None else g.is_in.filter(F.col("code") == F.lit(code))
    return (
        is_in.join(authors_per_publication(g), "doi")
        .groupBy("code")
        .agg(F.avg("n_authors").alias("avg_authors"))
    )


def matched_lookups(g: Graph, lookups: DataFrame) -> DataFrame:
    """(lookup_id, name, last_name) of lookups naming a person exactly; a null name never matches."""
    return lookups.select("lookup_id", *PERSON_KEY).join(g.persons, PERSON_KEY, "left_semi")


def _asked_persons(g: Graph, lookups: DataFrame) -> DataFrame:
    return matched_lookups(g, lookups).select(*PERSON_KEY).distinct()


def _person_publications(g: Graph, lookups: DataFrame) -> DataFrame:
    """(name, last_name, doi) of each person asked about."""
    return g.is_author.join(_asked_persons(g, lookups), PERSON_KEY, "left_semi")


def _per_lookup(g: Graph, lookups: DataFrame, per_person: DataFrame) -> DataFrame:
    return matched_lookups(g, lookups).join(per_person, PERSON_KEY).drop(*PERSON_KEY)


def author_category_counts(g: Graph) -> DataFrame:
    """(name, last_name, code, publications) for every person and category they reach."""
    return (
        g.is_author.join(g.is_in, "doi")
        .groupBy(*PERSON_KEY, "code")
        .agg(F.count(F.lit(1)).alias("publications"))
    )


def author_top_categories(g: Graph, lookups: DataFrame, k: int = 5) -> DataFrame:
    """Per lookup, the ``k`` categories holding most of the person's publications."""
    counts = (
        _person_publications(g, lookups)
        .join(g.is_in, "doi")
        .groupBy(*PERSON_KEY, "code")
        .agg(F.count(F.lit(1)).alias("publications"))
        .join(g.categories.select("code", F.col("name").alias("category_name")), "code")
    )
    top = _ranked(
        counts, PERSON_KEY, [F.desc("publications"), F.asc("category_name"), F.asc("code")], k
    )
    return _per_lookup(g, lookups, top).select(
        "lookup_id", F.col("rank").cast("int").alias("rank"), "category_name", "publications"
    )


def coauthors(g: Graph, lookups: DataFrame) -> DataFrame:
    """Per lookup, (co-author, publication) pairs counted by co-author last name."""
    mine = _person_publications(g, lookups).select(
        F.col("name").alias("p_name"), F.col("last_name").alias("p_last_name"), "doi"
    )
    pairs = mine.join(g.is_author, "doi").filter(
        ~((F.col("name") == F.col("p_name")) & (F.col("last_name") == F.col("p_last_name")))
    )
    per_person = pairs.groupBy(
        F.col("p_name").alias("name"), F.col("p_last_name").alias("last_name"), F.col("last_name").alias("CoAuthor")
    ).agg(F.count(F.lit(1)).alias("NumberOfPublications"))
    return _per_lookup(g, lookups, per_person).select("lookup_id", "CoAuthor", "NumberOfPublications")


def author_publication_category_counts(g: Graph, lookups: DataFrame) -> DataFrame:
    """Per lookup, category links of the person's publications grouped by title."""
    per_person = (
        _person_publications(g, lookups)
        .join(g.publications.select("doi", "title"), "doi")
        .join(g.is_in, "doi")
        .groupBy(*PERSON_KEY, F.col("title").alias("Publication"))
        .agg(F.count(F.lit(1)).alias("NumberOfCategories"))
    )
    return _per_lookup(g, lookups, per_person).select("lookup_id", "Publication", "NumberOfCategories")


def _code_pairs(g: Graph) -> DataFrame:
    """(code1, code2, doi) for ordered pairs of different codes on one publication."""
    a = g.is_in.select("doi", F.col("code").alias("code1"))
    b = g.is_in.select("doi", F.col("code").alias("code2"))
    return a.join(b, "doi").filter(F.col("code1") != F.col("code2"))


def top_category_pairs(g: Graph, k: int = 5) -> DataFrame:
    """The ``k`` ordered category pairs sharing most publications; same-named codes excluded."""
    counts = _code_pairs(g).groupBy("code1", "code2").agg(F.count(F.lit(1)).alias("commonPublications"))
    names = g.categories.select("code", "name")
    named = (
        counts.join(names.select(F.col("code").alias("code1"), F.col("name").alias("Category1")), "code1")
        .join(names.select(F.col("code").alias("code2"), F.col("name").alias("Category2")), "code2")
        .filter(F.col("Category1") != F.col("Category2"))
    )
    return _top(
        named,
        [F.desc("commonPublications"), "Category1", "Category2", "code1", "code2"],
        k,
    ).select("Category1", "Category2", "commonPublications")


def category_pair_counts(g: Graph) -> DataFrame:
    """Shared publications of every unordered code pair, names ignored."""
    return (
        _code_pairs(g)
        .filter(F.col("code1") < F.col("code2"))
        .groupBy("code1", "code2")
        .agg(F.count(F.lit(1)).alias("shared"))
    )


def category_pair_lift(g: Graph) -> DataFrame:
    """Observed over expected co-occurrence: shared * N / (n(code1) * n(code2))."""
    n_total = g.is_in.select("doi").distinct().count()
    per_code = g.is_in.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    return (
        category_pair_counts(g)
        .join(per_code.select(F.col("code").alias("code1"), F.col("n").alias("n1")), "code1")
        .join(per_code.select(F.col("code").alias("code2"), F.col("n").alias("n2")), "code2")
        .select(
            "code1",
            "code2",
            "shared",
            (
                F.col("shared").cast("double")
                * F.lit(float(n_total))
                / (F.col("n1").cast("double") * F.col("n2").cast("double"))
            ).alias("lift"),
        )
    )


def lookup_matches(g: Graph, lookups: DataFrame) -> DataFrame:
    """Every lookup: whether it names a known person, and that person's publications."""
    counts = publication_counts(g)
    return lookups.select("lookup_id", *PERSON_KEY).join(counts, PERSON_KEY, "left").select(
        "lookup_id",
        F.col("publications").isNotNull().alias("matched"),
        F.coalesce("publications", F.lit(0)).cast("long").alias("publications"),
    )


def top_submitters(g: Graph, k: int = 10) -> DataFrame:
    counts = g.submitted.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("submissions"))
    return _top(counts, [F.desc("submissions"), "last_name", "name"], k).select(
        "name", "last_name", "submissions"
    )


def category_author_counts(g: Graph) -> DataFrame:
    """Per linked category: its publications and its distinct authors."""
    pubs = g.is_in.groupBy("code").agg(F.count(F.lit(1)).alias("publications"))
    authors = (
        g.is_in.join(g.is_author, "doi")
        .select("code", *PERSON_KEY)
        .distinct()
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("authors"))
    )
    return (
        pubs.join(g.categories.select("code"), "code", "left_semi")
        .join(authors, "code", "left")
        .select("code", "publications", F.coalesce("authors", F.lit(0)).cast("long").alias("authors"))
    )


def approx_distinct_authors_per_category(g: Graph, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct authors per category (relative error about ``rsd``)."""
    return (
        g.is_in.join(g.is_author, "doi")
        .groupBy("code")
        .agg(F.approx_count_distinct(F.struct(*PERSON_KEY), rsd).cast("long").alias("authors_estimate"))
    )


def publication_author_counts(g: Graph) -> DataFrame:
    """(doi, n_authors) for every publication, zero included."""
    return (
        g.publications.select("doi")
        .join(authors_per_publication(g), "doi", "left")
        .select("doi", F.coalesce("n_authors", F.lit(0)).cast("int").alias("n_authors"))
    )


def authors_per_publication_histogram(g: Graph) -> DataFrame:
    return publication_author_counts(g).groupBy("n_authors").agg(F.count(F.lit(1)).alias("publications"))


def approx_author_count_quantiles(g: Graph, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of authors per publication from Spark's mergeable quantile sketch."""
    q = publication_author_counts(g).agg(
        F.percentile_approx("n_authors", list(probabilities), accuracy).alias("q")
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(F.arrays_zip(probs.alias("p"), F.col("q").alias("v")).alias("z")).select(
        F.inline("z")
    ).select(F.col("p").cast("double").alias("p"), F.col("v").cast("int").alias("n_authors"))


def frequent_last_names(g: Graph, min_share: float = 0.01) -> DataFrame:
    """Last names holding at least ``min_share`` of all authorship edges, with their edges.

    Counting by last name is partially aggregated, so each task ships one row per name it
    saw; the counts are exact, well inside the allowed error.
    """
    total = g.is_author.count()
    return (
        g.is_author.groupBy("last_name")
        .agg(F.count(F.lit(1)).alias("edges_estimate"))
        .filter(F.col("edges_estimate") >= F.lit(min_share * total))
    )


def category_year_counts(g: Graph) -> DataFrame:
    return (
        g.publications.select("doi", F.year("update_date").alias("year"))
        .join(g.is_in, "doi")
        .groupBy("code", "year")
        .agg(F.count(F.lit(1)).alias("publications"))
        .select("code", F.col("year").cast("int").alias("year"), "publications")
    )


def page_figure_stats_by_category(g: Graph) -> DataFrame:
    return (
        g.is_in.join(g.publications.select("doi", "n_pages", "n_figures"), "doi")
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("publications"),
            F.count("n_pages").alias("with_pages"),
            F.avg("n_pages").alias("avg_pages"),
            F.max("n_pages").alias("max_pages"),
            F.avg("n_figures").alias("avg_figures"),
        )
    )


def category_name_aliases(categories: DataFrame) -> DataFrame:
    """Names carried by two or more codes, with those codes in binary order."""
    return (
        categories.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_set("code")).alias("codes"))
        .withColumn("n_codes", F.size("codes").cast("int"))
        .filter(F.col("n_codes") >= 2)
    )


def graph_checks(g: Graph) -> DataFrame:
    """Violation counts of key uniqueness and edge endpoints; all zero for a sound graph."""
    def dups(df: DataFrame, key: list[str]) -> DataFrame:
        return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")
        )

    def dangling(edges: DataFrame, *ends: tuple[DataFrame, list[str]]) -> DataFrame:
        missing = None
        for node, key in ends:
            bad = edges.join(node.select(*key).distinct(), key, "left_anti")
            missing = bad if missing is None else missing.unionByName(bad)
        return missing.distinct().agg(F.count(F.lit(1)).alias("violations"))

    pubs = (g.publications, ["doi"])
    people = (g.persons, PERSON_KEY)
    cats = (g.categories, ["code"])
    checks = {
        "dup_publication": dups(g.publications, ["doi"]),
        "dup_person": dups(g.persons, PERSON_KEY),
        "dup_category": dups(g.categories, ["code"]),
        "is_in_dangling": dangling(g.is_in, pubs, cats),
        "is_author_dangling": dangling(g.is_author, pubs, people),
        "submitted_dangling": dangling(g.submitted, pubs, people),
        "submitted_not_author": g.submitted.join(g.is_author, [*PERSON_KEY, "doi"], "left_anti").agg(
            F.count(F.lit(1)).alias("violations")
        ),
        "publication_without_category": g.publications.join(g.is_in, "doi", "left_anti").agg(
            F.count(F.lit(1)).alias("violations")
        ),
    }
    out = None
    for name, df in checks.items():
        row = df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out


def coauthor_pairs(g: Graph) -> DataFrame:
    """(name1, last_name1, name2, last_name2, shared) for every unordered co-author pair.

    Person 1 sorts before person 2 by last name, then name, in binary order.
    """
    pairs = pairs_within(g.is_author.select("doi", F.struct("last_name", "name").alias("person")), "doi", "person")
    names = [F.col(f"{side}.{part}").alias(f"{part}{end}") for end, side in ((1, "u"), (2, "w")) for part in ("name", "last_name")]
    return pairs.select(*names).groupBy("name1", "last_name1", "name2", "last_name2").agg(F.count(F.lit(1)).alias("shared"))


def _all_coauthors(g: Graph, large: int) -> crowds.Coauthors:
    return crowds.coauthors(g.is_author.select("doi", F.struct("last_name", "name").alias("person")), large)


def top_coauthors_per_author(g: Graph, k: int = 3, large: int = crowds.LARGE) -> DataFrame:
    """The ``k`` co-authors with whom each person shares most publications.

    The authors of a publication with more than ``large`` of them are not paired; the result is the same.
    """
    found = _all_coauthors(g, large).most_shared(k)
    both = found.select("person.name", "person.last_name", F.col("co.name").alias("co_name"), F.col("co.last_name").alias("co_last_name"), "shared")
    top = _ranked(both, PERSON_KEY, [F.desc("shared"), "co_last_name", "co_name"], k)
    return top.select(
        "name", "last_name", F.col("rank").cast("int").alias("rank"), "co_name", "co_last_name", "shared"
    )


def author_profiles(g: Graph, large: int = crowds.LARGE) -> DataFrame:
    """Per person: publications, distinct co-authors, distinct categories, first and last year.

    The authors of a publication with more than ``large`` of them are not paired; the result is the same.
    """
    pubs = publication_counts(g)
    co = _all_coauthors(g, large).counts().select("person.name", "person.last_name", "coauthors")
    cats = (
        g.is_author.join(g.is_in, "doi")
        .select(*PERSON_KEY, "code")
        .distinct()
        .groupBy(*PERSON_KEY)
        .agg(F.count(F.lit(1)).alias("categories"))
    )
    years = (
        g.is_author.join(g.publications.select("doi", F.year("update_date").alias("year")), "doi")
        .groupBy(*PERSON_KEY)
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    return (
        g.persons.join(pubs, PERSON_KEY, "left")
        .join(co, PERSON_KEY, "left")
        .join(cats, PERSON_KEY, "left")
        .join(years, PERSON_KEY, "left")
        .select(
            *PERSON_KEY,
            F.coalesce("publications", F.lit(0)).cast("long").alias("publications"),
            F.coalesce("coauthors", F.lit(0)).cast("long").alias("coauthors"),
            F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
            F.col("first_year").cast("int").alias("first_year"),
            F.col("last_year").cast("int").alias("last_year"),
        )
    )
