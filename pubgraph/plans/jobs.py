"""Batch jobs over a data folder: cleaning, taxonomy, graph loading and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubgraph.operators import analytics, audit, disambiguation, export, learning, links, network, related, repairs, similarity, suggestions
from pubgraph.operators.changes import PublicationLog, cleaned_with_delivery
from pubgraph.operators.changes import graph_changes as changes_by_delivery
from pubgraph.operators.clean import clean_publications as cleaned
from pubgraph.operators.clean import authors_and_submitter, comment_counts, normalized_titles
from pubgraph.operators.graph import Graph
from pubgraph.operators.graph import clear_graph as empty_tables
from pubgraph.operators.loading import load_into_store, merge_batch, merge_into_store
from pubgraph.operators.store import GraphStore
from pubgraph.plans import inputs
from pubgraph.schemas import GRAPH_TABLES
from pubgraph.session import cut_lineage, work_dir
from pubgraph.sources import outputs
from pubgraph.sources import records as record_io
from pubgraph.sources import taxonomy as tax

# ---------------------------------------------------------------- cleaning


def clean_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every record with a DOI, store the result as JSON Lines and read it back.

    The result replaces the one before: ``outputs.current(spark, f"processed records of
    {data_dir}")`` tells its path to later sessions.
    """
    out = outputs.new_folder(spark, "processed")
    record_io.write_processed(inputs.processed(spark, data_dir), out)
    outputs.publish(spark, f"processed records of {data_dir}", out)
    return record_io.read_processed(spark, out)


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_titles(inputs.paper_records(spark, data_dir))


def parse_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_counts(inputs.paper_records(spark, data_dir))


def parse_authors_and_submitter(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors_and_submitter(inputs.paper_records(spark, data_dir))


def chunk_records(spark: SparkSession, data_dir: str, n_chunks: int = 3, n_records: int = 50_000) -> DataFrame:
    """Number the first ``n_chunks`` chunks of ``n_records`` records and write each chunk."""
    chunked = cut_lineage(record_io.chunk_records(inputs.paper_records(spark, data_dir), n_chunks, n_records))
    record_io.write_chunks(chunked, work_dir(spark, "chunks"))
    return chunked.select("seq", "chunk_id")


# ---------------------------------------------------------------- taxonomy


def extract_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects of every page; the newest page's list replaces the stored taxonomy file.

    ``outputs.current(spark, f"taxonomy of {data_dir}")`` tells its path to later sessions.
    """
    pages = inputs.taxonomy_pages(spark, data_dir)
    rows = cut_lineage(tax.extract_headings(pages))
    out = outputs.new_folder(spark, "taxonomy")
    tax.write_taxonomy(tax.newest_page_rows(rows, pages), out)
    outputs.publish(spark, f"taxonomy of {data_dir}", out)
    return rows.select("page_id", "position", "code", "name")


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories from all snapshots, stored as the category table of the lasting graph."""
    found = outputs.current(spark, graph_name(data_dir))
    store = GraphStore(spark, found["path"] if found else outputs.new_folder(spark, "graph"))
    version = store.next_version()
    for table in GRAPH_TABLES:
        if table == "categories":
            store.write_table(version, table, inputs.categories(spark, data_dir))
        else:
            store.keep_table(version, table)
    store.commit(version)
    if not found:
        outputs.publish(spark, graph_name(data_dir), store.root)
    return store.read_table("categories")


def read_taxonomy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.read_taxonomy_files(inputs.taxonomy_files(spark, data_dir))


def invalid_taxonomy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.invalid_taxonomy_files(inputs.taxonomy_files(spark, data_dir))


def upsert_categories_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.categories_from_files(inputs.taxonomy_files(spark, data_dir))


def taxonomy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: first and last page holding it, pages, distinct names and current name."""
    rows = cut_lineage(tax.extract_headings(inputs.taxonomy_pages(spark, data_dir)))
    page_order = F.struct("fetched_at", "page_id")
    per_code = rows.groupBy("code").agg(
        F.min_by("page_id", page_order).alias("first_page_id"),
        F.max_by("page_id", page_order).alias("last_page_id"),
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("name").alias("names"),
    )
    latest = tax.upsert_categories(rows, ["fetched_at", "page_id", "position"])
    return per_code.join(latest.withColumnRenamed("name", "latest_name"), "code").select(
        "code", "first_page_id", "last_page_id", "pages", "names", "latest_name"
    )


def category_name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_name_aliases(inputs.categories(spark, data_dir))


# ---------------------------------------------------------------- graph loading


def graph_name(data_dir: str) -> str:
    """The name under which every session finds the stored graph of a data folder."""
    return f"graph of {data_dir.rstrip('/')}"


# Where the graph of each state of the input files is stored, so that it is looked up once.
_STORED_GRAPHS: dict[str, str] = {}


def _graph_state(spark: SparkSession, data_dir: str) -> str:
    return outputs.files_state(spark, *[inputs.table_path(data_dir, name) for name in ("paper_records", "taxonomy_pages")])


def build_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load all records into a new stored graph, which replaces the one before for all sessions."""
    state = _graph_state(spark, data_dir)  # taken first: files that arrive meanwhile change it
    store = GraphStore(spark, outputs.new_folder(spark, "graph"))
    graph = load_into_store(store, inputs.processed(spark, data_dir), inputs.categories(spark, data_dir))
    outputs.publish(spark, graph_name(data_dir), store.root, state)
    _STORED_GRAPHS[state] = store.root
    return graph


def stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The lasting graph of ``data_dir``, loaded anew if its files have changed since."""
    state = _graph_state(spark, data_dir)
    if state not in _STORED_GRAPHS:
        found = outputs.current(spark, graph_name(data_dir))
        if not found or found["state"] != state:
            return build_graph(spark, data_dir)
        _STORED_GRAPHS[state] = found["path"]
    return GraphStore(spark, _STORED_GRAPHS[state]).read()


def record_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.record_admission(inputs.processed(spark, data_dir), inputs.categories(spark, data_dir))


def attachable_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.attachable_authors(inputs.processed(spark, data_dir), inputs.categories(spark, data_dir))


def load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph into a new store (replacing the one later jobs query); publications."""
    return build_graph(spark, data_dir).publications


def load_json_lines(spark: SparkSession, path: str, categories: DataFrame) -> DataFrame:
    """Load plain JSON Lines files, in file and line order, into a new stored graph; publications."""
    records = cleaned(record_io.read_publications(spark, path))
    store = GraphStore(spark, outputs.new_folder(spark, "graph"))
    return load_into_store(store, records, categories).publications.drop("first_seq", "seq")


def graph_is_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_graph(spark, data_dir).is_in


def graph_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_graph(spark, data_dir).persons


def graph_is_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_graph(spark, data_dir).is_author


def graph_submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_graph(spark, data_dir).submitted


def lower_median_seq(raw: DataFrame) -> int:
    """The lower median of ``seq``, found by a distributed rank rather than a sort in one task."""
    n = raw.count()
    target = (n + 1) // 2
    ranked = record_io.rank_by_key(raw.select("seq"), "seq")
    return ranked.filter(F.col("rank") == F.lit(target)).first()["seq"]


def merge_into_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records up to the median seq, merge the rest as one batch; publications."""
    raw = inputs.paper_records(spark, data_dir)
    m = lower_median_seq(raw)
    cats = inputs.categories(spark, data_dir)
    processed = inputs.processed(spark, data_dir)
    store = GraphStore(spark, work_dir(spark, "graph"))
    load_into_store(store, processed.filter(F.col("seq") <= F.lit(m)), cats, batch_id=0)
    return merge_into_store(store, processed.filter(F.col("seq") > F.lit(m)), batch_id=1).publications


def load_graph_by_chunks(spark: SparkSession, data_dir: str, n_records: int = 50_000) -> DataFrame:
    """Merge consecutive chunks of ``n_records`` records one after another; publications."""
    raw = inputs.paper_records(spark, data_dir)
    chunks = cut_lineage(record_io.chunk_records(raw.select("seq"), None, n_records))
    bounds = chunks.groupBy("chunk_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    cats = inputs.categories(spark, data_dir)
    # Cleaned once and stored in load order, so that a chunk opens only the files that hold it.
    processed = cut_lineage(inputs.processed(spark, data_dir).repartitionByRange("seq").sortWithinPartitions("seq"))
    store = GraphStore(spark, work_dir(spark, "graph"))
    load_into_store(store, processed.limit(0), cats)
    for row in bounds.orderBy("chunk_id").toLocalIterator():
        batch = processed.filter(F.col("seq").between(row["lo"], row["hi"]))
        merge_batch(store, batch, batch_id=int(row["chunk_id"]))
    return store.read_table("publications")


def clear_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an emptied version of all six tables of the lasting graph; row counts.

    Jobs that need the graph afterwards load it anew.
    """
    graph = stored_graph(spark, data_dir)
    store = GraphStore(spark, _STORED_GRAPHS.pop(_graph_state(spark, data_dir)))
    store.write(empty_tables(graph))
    outputs.publish(spark, graph_name(data_dir), store.root, "cleared")
    return store.row_counts()


def graph_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.graph_checks(build_graph(spark, data_dir))


def graph_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery changed in the graph, for copies that follow it."""
    return changes_by_delivery(inputs.paper_records(spark, data_dir), inputs.categories(spark, data_dir))


def publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the publications' changes, early and late records one after the other; every state with its time."""
    raw, cats = inputs.paper_records(spark, data_dir), inputs.categories(spark, data_dir)
    log = PublicationLog(spark, outputs.new_folder(spark, "publication-log"))
    processed = cut_lineage(cleaned_with_delivery(raw))
    half = F.col("delivery") <= F.lit(processed.agg(F.percentile_approx("delivery", 0.5)).first()[0])
    for batch_id, part in enumerate((half, ~half)):
        log.append(processed.filter(part), cats, batch_id)
    log.compact()
    outputs.publish(spark, f"publication log of {data_dir}", log.store.root)
    return log.history()


def recover_missing_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records after giving those without a DOI the one of the same paper; publications."""
    completed = cut_lineage(repairs.with_recovered_dois(inputs.paper_records(spark, data_dir)))
    store = GraphStore(spark, work_dir(spark, "graph"))
    publications = load_into_store(store, cleaned(completed), inputs.categories(spark, data_dir)).publications
    counts = completed.groupBy("doi").agg(F.count_if("recovered").alias("recovered"))
    return publications.join(counts, "doi")


def merge_doi_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications with all spellings of their DOI united, and how many people and categories they have."""
    graph, spellings = repairs.unite_doi_spellings(stored_graph(spark, data_dir))
    authors = graph.is_author.groupBy("doi").agg(F.count(F.lit(1)).alias("authors"))
    codes = graph.is_in.groupBy("doi").agg(F.count(F.lit(1)).alias("categories"))
    united = graph.publications.join(spellings, "doi").join(authors, "doi", "left").join(codes, "doi", "left")
    return united.select("doi", "spellings", "title", "update_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("authors", "categories")])


def retract_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph and take the largest delivery back out of it; publications."""
    raw = inputs.paper_records(spark, data_dir)
    largest = raw.groupBy("staged_file", "staged_at").count().orderBy(F.desc("count"), "staged_at", "staged_file").limit(1)
    its_rows = [F.col(name).eqNullSafe(F.lit(value)) for name, value in largest.drop("count").first().asDict().items()]
    faulty = its_rows[0] & its_rows[1]
    store = GraphStore(spark, work_dir(spark, "graph"))
    load_into_store(store, cleaned(raw), inputs.categories(spark, data_dir))
    return repairs.retract(store, cleaned(raw.filter(faulty)), cleaned(raw.filter(~faulty))).publications


def export_property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lasting graph as files for a property-graph database; what the files hold."""
    stored_graph(spark, data_dir)
    later = spark.newSession()  # knows the graph by its name alone
    folder = outputs.new_folder(spark, "export")
    export.write_property_graph(GraphStore(later, outputs.current(later, graph_name(data_dir))["path"]).read(), folder)
    outputs.publish(spark, f"export of {data_dir}", folder)
    return export.read_property_graph(spark, folder)


# ---------------------------------------------------------------- analytics


def lookup_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persons with the nearest spelling for lookups that match nobody."""
    return suggestions.lookup_suggestions(stored_graph(spark, data_dir).persons, inputs.author_lookups(spark, data_dir))


def related_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five other publications with a like title and abstract for each publication."""
    texts = stored_graph(spark, data_dir).publications.select("doi", "seq").join(inputs.paper_records(spark, data_dir).select("seq", "title", "abstract"), "seq")
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
    texts = cut_lineage(texts.select(F.col("seq").alias("id"), "doi", text.alias("text")))
    found = related.most_alike(texts)
    dois = texts.select(F.col("id").alias("other"), F.col("doi").alias("related_doi"))
    return found.join(texts.select("id", "doi"), "id").join(dois, "other").select("doi", "rank", "related_doi", "similarity")


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_authors(stored_graph(spark, data_dir))


def avg_authors_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_authors_in_category(stored_graph(spark, data_dir))


def author_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.author_top_categories(stored_graph(spark, data_dir), inputs.author_lookups(spark, data_dir))


def coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coauthors(stored_graph(spark, data_dir), inputs.author_lookups(spark, data_dir))


def author_publication_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.author_publication_category_counts(
        stored_graph(spark, data_dir), inputs.author_lookups(spark, data_dir)
    )


def top_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_category_pairs(stored_graph(spark, data_dir))


def lookup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lookup_matches(stored_graph(spark, data_dir), inputs.author_lookups(spark, data_dir))


def author_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.author_category_counts(stored_graph(spark, data_dir))


def top_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_submitters(stored_graph(spark, data_dir))


def category_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_author_counts(stored_graph(spark, data_dir))


def category_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_pair_counts(stored_graph(spark, data_dir))


def category_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_pair_lift(stored_graph(spark, data_dir))


def category_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_year_counts(stored_graph(spark, data_dir))


def page_figure_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.page_figure_stats_by_category(stored_graph(spark, data_dir))


def authors_per_publication_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.authors_per_publication_histogram(stored_graph(spark, data_dir))


def approx_author_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_author_count_quantiles(stored_graph(spark, data_dir))


def approx_distinct_authors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_authors_per_category(stored_graph(spark, data_dir))


def approx_frequent_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.frequent_last_names(stored_graph(spark, data_dir))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coauthor_pairs(stored_graph(spark, data_dir))


def top_coauthors_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_coauthors_per_author(stored_graph(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.author_profiles(stored_graph(spark, data_dir))


# ---------------------------------------------------------------- co-author network


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.components_by_person(stored_graph(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    net = network.coauthor_network(stored_graph(spark, data_dir))
    return net.nodes.join(network.pagerank(net), "id").select("name", "last_name", "score")


def coauthor_kcore(spark: SparkSession, data_dir: str) -> DataFrame:
    cores = network.coauthor_cores(stored_graph(spark, data_dir))
    return cores.select("name", "last_name", F.col("core").cast("int").alias("core"))


def coauthor_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    net = network.coauthor_network(stored_graph(spark, data_dir))
    return net.nodes.join(network.triangle_counts(net), "id").select("name", "last_name", "triangles")


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.collaboration_distance(stored_graph(spark, data_dir), inputs.author_lookups(spark, data_dir))


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each authorship edge labelled with the individual it is attributed to."""
    return disambiguation.individuals(stored_graph(spark, data_dir))


def _earlier_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The graph of the records up to the median seq."""
    m = lower_median_seq(inputs.paper_records(spark, data_dir))
    earlier = inputs.processed(spark, data_dir).filter(F.col("seq") <= F.lit(m))
    return load_into_store(GraphStore(spark, work_dir(spark, "graph")), earlier, inputs.categories(spark, data_dir))


def coauthor_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that the earlier half of the records suggests as later co-authors, with scores."""
    return links.predict_links(_earlier_graph(spark, data_dir))


def coauthor_link_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many predictions from the earlier half of the records the later half confirms."""
    earlier = _earlier_graph(spark, data_dir)
    predicted = cut_lineage(links.predict_links(earlier))
    pairs = [cut_lineage(analytics.coauthor_pairs(g)) for g in (earlier, stored_graph(spark, data_dir))]
    return links.prediction_quality(predicted, *pairs, persons=earlier.persons.count())


def category_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.category_communities(stored_graph(spark, data_dir))


# ---------------------------------------------------------------- text models


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_titles(stored_graph(spark, data_dir).publications)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = stored_graph(spark, data_dir)
    return cut_lineage(learning.publication_texts(g.publications, inputs.paper_records(spark, data_dir), g.categories))


def primary_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted primary category of each held-out publication (odd first_seq)."""
    return learning.predict_primary_category(_texts(spark, data_dir)).select("doi", "predicted_code")


def primary_category_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the classifier next to always predicting the commonest label."""
    texts = _texts(spark, data_dir)
    predicted = learning.predict_primary_category(texts)
    common = (
        texts.filter(F.col("first_seq") % 2 == 0).groupBy("label").count()
        .orderBy(F.desc("count"), "label").first()["label"]
    )
    return predicted.agg(
        F.avg((F.col("predicted_code") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.lit(common) == F.col("label")).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("test_publications"),
    )


def title_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture (LDA over title and abstract words) of every publication."""
    return learning.topic_mixtures(_texts(spark, data_dir))


# ---------------------------------------------------------------- record audits


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined raw rows with their reason; return (seq, reason, attachable)."""
    held = audit.quarantine(inputs.paper_records(spark, data_dir), inputs.categories(spark, data_dir))
    out = work_dir(spark, "quarantine")
    held.write.parquet(out)
    return spark.read.parquet(out).select("seq", "reason", "attachable")


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.quality_counts(inputs.paper_records(spark, data_dir), inputs.categories(spark, data_dir))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.redelivered_lines(inputs.paper_records(spark, data_dir))


def graph_growth_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.paper_records(spark, data_dir)
    return audit.graph_growth_by_delivery(raw, inputs.processed(spark, data_dir), inputs.categories(spark, data_dir))


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.out_of_order_versions(inputs.processed(spark, data_dir), inputs.categories(spark, data_dir))


def dominant_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.dominant_dois(inputs.processed(spark, data_dir))


def doi_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.doi_version_history(inputs.processed(spark, data_dir), inputs.categories(spark, data_dir))


def unknown_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unknown_category_codes(inputs.processed(spark, data_dir), inputs.categories(spark, data_dir))


