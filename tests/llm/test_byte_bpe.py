import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from propel.llm import byte_bpe, tables, textops

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tables.rank_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.codec(ranks).ranks, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    alphabet = ["'", "s", "t", "re", "ll", "ve", "'s", " ", "  ", "\n", "\t", "a", "É", "7", "½", "!", "?", " ",
                "　", "\x1c", "日本", "😀", "é", "\x85", "\x00", "don't"]
    made = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(3000)]
    return ["", " ", "\n\n", "a" * 5000, "ab" * 3000 + "'", "<|endoftext|>", " " * 1000 + "x", *made]


def test_encode_equals_the_library_and_decodes_back(ranks, library):
    texts = odd_texts()
    encoded = byte_bpe.codec(ranks).encode(pa.array(texts))
    for text, row in zip(texts, encoded.to_pylist()):
        assert row["ids"] == library.encode_ordinary(text), repr(text)
    assert [b.decode() for b in byte_bpe.codec(ranks).decode(encoded).to_pylist()] == texts


def test_every_character_has_the_library_class(ranks, library):
    """A character alone, between letters and between digits is cut as the pattern cuts it."""
    texts = [f"a{chr(i)}b 1{chr(i)}2 {chr(i)}" for i in range(0x3100) if not 0xD800 <= i < 0xE000]
    for text, row in zip(texts, byte_bpe.codec(ranks).encode(pa.array(texts)).to_pylist()):
        assert row["ids"] == library.encode_ordinary(text), repr(text)


def test_chunks_cover_the_column_in_order():
    column = pa.array(["a" * 10, None, "b" * 300, "", "c" * 5, "d" * 99])
    assert [x for part in textops.chunks(column, 100) for x in part.to_pylist()] == column.to_pylist()


def test_documents_with_nulls_repeats_and_an_empty_table(spark, ranks, library):
    rows = [(1, "It's  fine.", 5), (1, "It's  fine.", 5), (None, "x", None), (2, None, 7), (3, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, byte_bpe.encode_documents(docs, ranks).collect()), key=str)

    def expected(doc_id, text):
        ids = library.encode_ordinary(text or "")
        digest = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        return doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()

    assert got == sorted((expected(a, b) for a, b, _ in rows), key=str)
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0
