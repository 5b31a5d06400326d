"""Schemas of the raw, processed and graph tables."""

from pyspark.sql import types as T

PERSON = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("last_name", T.StringType())]
)

# One staged line of a paper-metadata file, as the harvester delivers it.
RAW_RECORD = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("staged_file", T.StringType()),
        T.StructField("staged_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("submitter", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("journal_ref", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("report_no", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("license", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField(
            "versions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("version", T.StringType()),
                        T.StructField("created", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("update_date", T.StringType()),
        T.StructField("authors_parsed", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# A cleaned record: what the loader merges into the graph.
PROCESSED_RECORD = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("report_number", T.StringType()),
        T.StructField("update_date", T.DateType()),
        T.StructField("n_pages", T.IntegerType()),
        T.StructField("n_figures", T.IntegerType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("authors", T.ArrayType(PERSON)),
        T.StructField("submitter", PERSON),
    ]
)

PROCESSED_COLUMNS = [f.name for f in PROCESSED_RECORD.fields]

# Publication node properties, in the order the graph stores them.
PUBLICATION_PROPERTIES = ["title", "report_number", "update_date", "n_pages", "n_figures"]

CATEGORIES = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("name", T.StringType())]
)
PUBLICATIONS = T.StructType(
    [
        T.StructField("doi", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("report_number", T.StringType()),
        T.StructField("update_date", T.DateType()),
        T.StructField("n_pages", T.IntegerType()),
        T.StructField("n_figures", T.IntegerType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)
PERSONS = PERSON
IS_IN = T.StructType([T.StructField("doi", T.StringType()), T.StructField("code", T.StringType())])
PERSON_EDGE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("doi", T.StringType()),
    ]
)
IS_AUTHOR = PERSON_EDGE
SUBMITTED = PERSON_EDGE

GRAPH_TABLES = {
    "categories": CATEGORIES,
    "publications": PUBLICATIONS,
    "persons": PERSONS,
    "is_in": IS_IN,
    "is_author": IS_AUTHOR,
    "submitted": SUBMITTED,
}
