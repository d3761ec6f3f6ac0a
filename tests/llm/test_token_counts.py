import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowsmith.llm.token_counts import PrefixCounts, chars_within, count_prefixes, tokens_before, total_tokens
from rowsmith.llm.tokens import TokenIds

PARTS = ["a", "'", "s", "re", "ve", "ll", " ", "  ", "\n", "\t", "1", "23", "!", "é", "ß", "漢", "🙂", "\x00", "՘", "the", " word", "<|endoftext|>", "<|endof", "|>", "́", "\x85", "\xa0"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    reference = Tokenizer.from_file(path)
    return lambda text: reference.encode(text, add_special_tokens=False).ids


def mixed_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("table_size", [400_000, 3])
def test_every_prefix_counts_as_encoded_by_itself(path, encode, table_size):
    """Also where the table of pieces starts anew all the time."""
    counts = PrefixCounts(path, table_size)
    for text in mixed_texts(400):
        assert counts(text).tolist() == [len(encode(text[: n + 1])) for n in range(len(text))], repr(text)


@pytest.mark.parametrize("table_size", [400_000, 3])
def test_ids_from_pieces_equal_the_tokenizers(path, encode, table_size):
    ids = TokenIds(path, table_size)
    long_runs = [" " * 100_000 + "b", "é" * 5_000, "\n" * 3_000, "1 " * 3_000]
    for text in mixed_texts(1_000) + long_runs:
        assert np.frombuffer(ids(text), dtype="<u4").tolist() == encode(text), repr(text[:50])


def test_every_character_between_letters(path, encode):
    ids = TokenIds(path)
    for start in range(0, 0x110000, 0x400):
        text = "".join(f"a{chr(c)}a {chr(c)}" for c in range(start, start + 0x400) if not 0xD800 <= c < 0xE000)
        assert np.frombuffer(ids(text), dtype="<u4").tolist() == encode(text), hex(start)


def test_questions_about_prefixes(spark, encode):
    texts = [None, "", "antidisestablishmentarianism is a word", "  two  \n blanks  ", "<|endoftext|>"]
    docs = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, counts string")
    counted = count_prefixes(docs, keep=["doc_id"])
    c = F.col("counts")
    budgets = [0, 1, 3, 50]
    rows = counted.select("doc_id", total_tokens(c), *[tokens_before(c, b) for b in budgets], *[chars_within(c, b) for b in budgets]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row[0] or 0] or ""
        assert row[1] == len(encode(text))
        assert list(row[2:6]) == [len(encode(text[:b])) for b in budgets]
        assert list(row[6:]) == [max(n for n in range(len(text) + 1) if len(encode(text[:n])) <= b) for b in budgets]


def test_empty_table(spark):
    assert count_prefixes(spark.createDataFrame([], "doc_id long, text string"), keep=["doc_id"]).count() == 0
