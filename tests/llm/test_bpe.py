import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from pubgraph.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_ranks_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_cuts_like_the_merges(ranks, library):
    transducer, rng, tokens = bpe.Transducer(ranks), random.Random(3), list(ranks)
    for _ in range(3_000):
        piece = b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 6)))
        assert transducer.encode(piece) == library._core_bpe.encode_single_piece(piece)


def test_automaton_that_outgrows_its_bound_is_built_anew(ranks, library):
    transducer = bpe.Transducer(ranks)
    transducer.MOST_TRANSITIONS = 20
    for word in ("unbelievable", "transducers", "determinised", "unbelievable"):
        assert transducer.encode(word.encode()) == library.encode_ordinary(word)


def test_texts_are_encoded_like_the_library_and_restored(spark, ranks, library):
    texts = [
        None, "", " ", "  two  spaces \n\n\t end ", "It's <|endoftext|> 12345 naïve 東京 🙂🙂‍́", "a b\x1c\x85c",
        "word " * 30_000, "x" * 20_000, "It's", "It's",
    ]
    tokenizer = bpe.Tokenizer(spark, ranks)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("ids", tokenizer.encode(F.col("text")))
    for row in rows.withColumn("decoded", tokenizer.decode(F.col("ids"), 3)).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")
    assert rows.limit(0).collect() == []


def test_bytes_that_form_no_character_are_replaced(spark, ranks):
    half = [ranks[bytes([byte])] for byte in "é".encode()[:1]]
    rows = spark.createDataFrame([(half,), (None,)], "ids array<int>")
    assert [row[0] for row in rows.select(bpe.Tokenizer(spark, ranks).decode(F.col("ids"))).collect()] == ["�", ""]
