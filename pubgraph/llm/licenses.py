"""Search for short licence notices, in spite of typing errors.

A phrase with at most k errors, cut into k + 1 pieces, keeps at least one piece intact. So
exact search for the pieces finds every place where the phrase may stand, and only there
does the regex library's matching with bounded errors decide.

Both searches see a text as its words: runs of ASCII letters and digits and of any other
characters beyond ASCII, with A-Z in lower case, joined by single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from pubgraph.llm.memo import small_batches

# Phrases that count only where their words stand exactly, and their labels.
EXACT_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices that may hold typing errors, and their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "general public license": "gpl",
    "licensed under cc by": "cc-by",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "public-domain",
    "released under the mit license": "mit",
}
CHARS_PER_ERROR = 10

_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
_FOUND = (
    "struct<n_words: bigint, n_exact: bigint, first_word: bigint, last_word: bigint, exact_labels: array<string>, "
    "matches: array<struct<label: string, first_word: bigint, last_word: bigint, text: string, errors: int>>>"
)


class Notice:
    def __init__(self, phrase: str, label: str, chars_per_error: int):
        self.label = label
        self.errors = len(phrase) // chars_per_error
        self.reach = len(phrase) + self.errors
        self.pattern = regex.compile(rf"(?e)\b(?:{regex.escape(phrase)}){{e<={self.errors}}}\b")
        ends = [len(phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [phrase[a:b].encode() for a, b in zip(ends, ends[1:])]

    def search(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of each match in ``words``, once each and in order."""
        near = set()
        for seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                near.add(at)
                at = words.find(seed, at + 1)
        done = 0
        for at in sorted(near):
            # Errors are counted in characters, of which each takes up to four bytes.
            start = max(done, at - 4 * self.reach)
            # A window may cut a character; its bytes are kept one by one, so that positions stay right.
            window = words[start : at + 4 * self.reach].decode("utf-8", "surrogateescape")
            while match := self.pattern.search(window):
                first = start + len(window[: match.start()].encode("utf-8", "surrogateescape"))
                done = first + len(match[0].encode("utf-8", "surrogateescape"))
                yield first, done, sum(match.fuzzy_counts)
                start, window = done, window[match.end() :]

    def matches(self, words: bytes) -> Iterator[dict]:
        """Each match with the numbers of its words; ``words`` has a space at both ends."""
        word, seen = -1, 0
        for start, end, errors in self.search(words):
            word, seen = word + words.count(b" ", seen, start), start
            last = word + words.count(b" ", start, end)
            yield {"label": self.label, "first_word": word, "last_word": last, "text": words[start:end].decode("utf-8", "replace"), "errors": errors}


def _places(words: bytes, phrase: str) -> list[int]:
    """Numbers of the words at which ``phrase`` starts; ``words`` has a space at both ends."""
    needle, places, word, seen = f" {phrase} ".encode(), [], 0, 0
    at = words.find(needle)
    while at >= 0:
        word += words.count(b" ", seen, at)
        places.append(word)
        seen, at = at, words.find(needle, at + 1)
    return places


def scan_licenses(
    text: Column,
    exact_phrases: dict[str, str] = EXACT_PHRASES,
    notices: dict[str, str] = NOTICES,
    chars_per_error: int = CHARS_PER_ERROR,
) -> Column:
    """What each whole text says about its licence; a null text has no words.

    ``n_exact`` counts the places of all exact phrases, ``first_word`` and ``last_word`` are
    the smallest and largest word number at which one starts, ``exact_labels`` their labels.
    ``matches`` lists the notices found with at most one error in ``chars_per_error``
    characters: label, first and last word, the words as they stand, and their errors.
    """

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [Notice(phrase, label, chars_per_error) for phrase, label in notices.items()]
        for texts in small_batches(batches):
            rows = []
            for text in texts.cast(pa.binary()).to_pylist():
                split = (text or b"").translate(_WORD_BYTES).split()
                words = b" %b " % b" ".join(split)
                exact = [(place, label) for phrase, label in exact_phrases.items() for place in _places(words, phrase)]
                rows.append(
                    {
                        "n_words": len(split),
                        "n_exact": len(exact),
                        "first_word": min(exact)[0] if exact else None,
                        "last_word": max(exact)[0] if exact else None,
                        "exact_labels": sorted({label for _, label in exact}),
                        "matches": [match for notice in searches for match in notice.matches(words)],
                    }
                )
            yield pa.array(rows, _FOUND_ARROW)

    found.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(found, _FOUND)(text)


_FOUND_ARROW = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_exact", "first_word", "last_word")]
    + [
        ("exact_labels", pa.list_(pa.string())),
        ("matches", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("text", pa.string()), ("errors", pa.int32())]))),
    ]
)
