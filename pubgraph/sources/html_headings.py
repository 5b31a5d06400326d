"""Find subject headings in a taxonomy HTML page with the standard library's parser.

A subject is an ``<h4>`` that holds a ``<span>`` at any depth. The first span's text,
minus its first and last character (the parentheses), is the name; the heading's other
text, stripped, is the code. Character references are decoded and inner tags dropped; a
second span stays part of the code. A page cut off mid-document ends where it stops.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# A tag that a page cut off mid-document never closes.
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")

BEFORE_SPAN, IN_SPAN, AFTER_SPAN = 0, 1, 2


class HeadingParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.headings: list[tuple[str, str]] = []
        self.in_heading = False
        self.span_state = BEFORE_SPAN
        self.span_depth = 0
        self.code_parts: list[str] = []
        self.name_parts: list[str] = []

    def _open_heading(self) -> None:
        self.in_heading = True
        self.span_state = BEFORE_SPAN
        self.span_depth = 0
        self.code_parts = []
        self.name_parts = []

    def _close_heading(self) -> None:
        if self.in_heading and self.span_state != BEFORE_SPAN:
            name = "".join(self.name_parts)[1:-1]
            code = "".join(self.code_parts).strip()
            self.headings.append((code, name))
        self.in_heading = False

    def handle_starttag(self, tag, attrs):
        if tag == "h4":
            self._close_heading()
            self._open_heading()
        elif self.in_heading and tag == "span":
            if self.span_state == BEFORE_SPAN:
                self.span_state = IN_SPAN
                self.span_depth = 1
            elif self.span_state == IN_SPAN:
                self.span_depth += 1

    def handle_endtag(self, tag):
        if tag == "h4":
            self._close_heading()
        elif self.in_heading and tag == "span" and self.span_state == IN_SPAN:
            self.span_depth -= 1
            if self.span_depth == 0:
                self.span_state = AFTER_SPAN

    def handle_data(self, data):
        if self.in_heading:
            (self.name_parts if self.span_state == IN_SPAN else self.code_parts).append(data)

    def finish(self) -> list[tuple[str, str]]:
        self.close()
        self._close_heading()
        return self.headings


def page_headings(html: str | None) -> list[tuple[str, str]]:
    """(code, name) of every subject heading of one page, in document order."""
    if html is None:
        return []
    parser = HeadingParser()
    parser.feed(UNFINISHED_TAG.sub("", html))
    return parser.finish()


def headings_of_pages(batches):
    """``mapInPandas`` body: one output row per heading of every input page."""
    import pandas as pd

    for pdf in batches:
        out = {"page_id": [], "fetched_at": [], "position": [], "code": [], "name": []}
        for page_id, fetched_at, html in zip(pdf["page_id"], pdf["fetched_at"], pdf["html"]):
            for position, (code, name) in enumerate(page_headings(html), start=1):
                out["page_id"].append(page_id)
                out["fetched_at"].append(fetched_at)
                out["position"].append(position)
                out["code"].append(code)
                out["name"].append(name)
        if out["page_id"]:  # an empty frame has no column types
            yield pd.DataFrame(out)
