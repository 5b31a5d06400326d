"""Small hand-made inputs with answers derived by hand. All records are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from pubgraph.schemas import RAW_RECORD

GOLDEN_PAGE = """<h4>Category Name</h4>
<h4>cs.IT <span>(Information Theory)</span></h4>
<h4>math.IT <span>(Information Theory)</span></h4>
<h4>stat.CO <span>(Old name)</span></h4>
<h4 class="x"> cs.LG <span>(Learning (ML) &amp; AI)</span> </h4>
<h4>stat.CO <span>(Computation)</span></h4>
"""

# (seq, doi, title, categories, comments, report_no, update_date, submitter, authors_parsed)
GOLDEN_RECORDS = [
    (1, "10.1/a", "  Old\n  title ", "cs.IT math.IT", "37 pages, 15 figures", "R1", "2021-05-01", "Paul Canfield",
     [["Canfield", "P. C.", ""], ["Wang", "A.", ""]]),
    (2, "10.1/a", "Same", "stat.CO", None, None, "2020-01-01", "X Wang", [["Canfield", "P. C.", ""], ["Wang", "B.", ""]]),
    (3, "10.1/b", "Lost", "zz.XX", None, None, None, "G Ghost", [["Ghost", "G.", ""]]),
    (4, "10.1/b", "Same", "stat.CO cs.LG zz.XX", "1 page, 2figures", None, "2020-13-45", "Tom O'Neil",
     [["Canfield", "P. C.", ""], ["O'Neil", "T.", ""]]),
    (5, "10.1/b", "Ignored", "zz.XX", None, None, None, "Wim van Dam", [["van Dam", "W.", ""]]),
    (6, "10.1/c", "a \\ b's", "stat.CO", "10+5 pages", None, None, "Nobody", []),
    (7, None, "No DOI", "cs.IT", None, None, None, "G Ghost", [["Ghost", "G.", ""]]),
    (8, "", "Empty DOI", "cs.IT", None, None, None, "G Ghost", [["Ghost", "G.", ""]]),
    (9, "10.1/d", "Twice", "cs.LG cs.LG", "12 Pages", "R\\'9", None, "B Wang",
     [["Wang", "A.", "Jr"], ["Wang", "B.", ""], ["Wang", "A.", ""]]),
]

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def raw_records(spark: SparkSession, records=GOLDEN_RECORDS):
    rows = []
    for seq, doi, title, cats, comments, report_no, date, submitter, authors in records:
        rows.append(
            {
                "seq": seq, "staged_file": f"f{seq}.json", "staged_at": T0 + datetime.timedelta(hours=seq),
                "id": f"id{seq}", "submitter": submitter, "authors": None, "title": title,
                "comments": comments, "journal_ref": None, "doi": doi, "report_no": report_no,
                "categories": cats, "license": None, "abstract": None, "versions": [],
                "update_date": date, "authors_parsed": authors,
            }
        )
    return spark.createDataFrame(rows, RAW_RECORD)


def pages(spark: SparkSession, htmls=(GOLDEN_PAGE,)):
    rows = [
        (1000 + i, f"https://example.invalid/{i}", T0 + datetime.timedelta(days=i), html)
        for i, html in enumerate(htmls)
    ]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")
