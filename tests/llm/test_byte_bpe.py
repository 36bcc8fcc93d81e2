import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from swaplake.llm import byte_bpe
from swaplake.llm.byte_bpe import PATTERN, BpeColumns, ByteBpe, read_ranks, token_count


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(read_ranks())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ids, special_tokens={})


def ids(packed: bytes) -> list[int]:
    return list(memoryview(packed).cast("I"))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab thing's'll\n\t \x1c\x85\xa0　.,!?é日本ß١２<|>", max_size=60))
def test_ids_equal_the_library(text):
    codec = test_ids_equal_the_library.codec
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ids, special_tokens={})
    assert ids(codec.encode(text)) == library.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


test_ids_equal_the_library.codec = ByteBpe(read_ranks())


def test_long_pieces_equal_the_library(codec, library):
    rnd = random.Random(1)
    for letters in ("ab", "etaoinshr", "éèêa"):
        text = "".join(rnd.choice(letters) for _ in range(30_000))
        assert ids(codec.encode(text)) == library.encode_ordinary(text)


def test_forgotten_pieces_are_encoded_again(library, monkeypatch):
    codec = ByteBpe(read_ranks())
    codec.packed.size = 3
    monkeypatch.setattr(byte_bpe, "_PAIRS", 3)
    text = "the hat, uneach andonated the threeran. reouener the hat hationon " * 3
    assert ids(codec.encode(text)) == library.encode_ordinary(text)
    assert len(codec.packed) <= 3 and len(codec.packed.older) <= 3


def test_table_with_odd_texts(spark, library):
    texts = [None, "", " ", "one two", "one two", "<|endoftext|>", "word " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bpe = BpeColumns(spark)
    rows = (
        docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
        .select("doc_id", "ids", token_count(F.col("ids")).alias("n"), bpe.decode(F.col("ids")).alias("back"))
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert ids(bytes(row.ids)) == library.encode_ordinary(text)
        assert row.n == len(ids(bytes(row.ids)))
        assert bytes(row.back) == text.encode()
    assert docs.where("false").select(bpe.encode(F.col("text"))).count() == 0


def test_every_row_keeps_its_ids_across_slices(spark, library):
    docs = spark.range(0, 1500, 1, 2).select("id", F.concat(F.lit("row "), F.col("id").cast("string")).alias("text"))
    bpe = BpeColumns(spark)
    rows = docs.select("id", "text", bpe.encode(F.col("text")).alias("ids")).collect()
    assert len(rows) == 1500
    assert all(ids(bytes(r.ids)) == library.encode_ordinary(r.text) for r in rows)


def test_letters_and_numbers_are_those_of_the_library(codec, library):
    everything = [chr(i) for i in [*range(0xD800), *range(0xE000, 0x110000)]]
    # After a letter, a digit or a sign, a piece goes on only with another of its kind.
    for before in "a1!":
        for start in range(0, len(everything), 4096):
            text = " ".join(before + c for c in everything[start : start + 4096])
            assert ids(codec.encode(text)) == library.encode_ordinary(text)


def test_texts_with_newer_letters_equal_the_library(codec, library):
    rnd = random.Random(7)
    for _ in range(300):
        text = "".join(rnd.choice("a1! 's\n\u088f\u0c5c\U00011de0\U0003fc3f") for _ in range(40))
        assert ids(codec.encode(text)) == library.encode_ordinary(text)
