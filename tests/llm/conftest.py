import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Build documents from rows of (doc_id, text, lang, source)."""

    def build(*rows):
        full = [(*row, "en", "a")[: len(row)] + ("en", "a")[len(row) - 2 :] for row in rows]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in full], DOCUMENTS)

    return build


def rows_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
