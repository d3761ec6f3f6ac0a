import math
import random
import re
from collections import Counter

import pytest

from rowsmith.llm.ranked_search import rank_documents


def scored(docs, queries, k):
    """The same by scoring every document for every query."""
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    counts = [(i, Counter(find(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // max(n_terms, 1)
            total = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(find(text)) if t in c)
            if total > 0:
                scores.append((-total, i is None, i))
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return found


def words(rng, n, vocabulary=300):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n))


@pytest.mark.parametrize("shard_postings, part_bytes", [(1_000_000, 1_000_000), (300, 2500)])
def test_equals_scoring_all(spark, shard_postings, part_bytes):
    """Many copies, so that scores tie, and documents from one word to thousands; in one and in many blocks and parts."""
    rng = random.Random(3)
    docs = [(i, words(rng, rng.choice([1, 5, 40, 200]))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(150)]
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (2003, words(rng, 20_000)), (None, docs[7][1]), (5, docs[5][1]), (2004, "Ärger ÄRGER w1É")]
    queries = [(i, words(rng, rng.randint(1, 30))) for i in range(40)] + [(50, None), (51, "nowhere"), (52, docs[7][1].upper() + " Ärger"), (52, "w1")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    found = rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"), shard_postings=shard_postings, part_bytes=part_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(scored(docs, queries, 10), key=str)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
