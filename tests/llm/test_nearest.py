import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<double>, id string, rank int"


def brute_force(rows, k=5):
    usable = {i: v for i, v in rows if v and None not in v and np.isfinite(v).all()}
    found = {}
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-float(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
        found |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("blocks", [(20_000, 4_000), (150, 17)])
def test_equals_all_products(spark, blocks):
    """Clusters, many equal vectors and ties, and unusable rows."""
    draw = np.random.default_rng(1)
    centers = draw.integers(-90, 90, (12, 8))
    rows = [(i, (centers[i % 12] + draw.integers(-6, 7, 8)).astype(float).tolist()) for i in range(900)]
    rows += [(i, centers[0].astype(float).tolist()) for i in range(900, 1300)] + [(i, [0.0] * 8) for i in range(1300, 1330)]
    rows += [(1330, None), (1340, []), (1350, [1.0] * 7 + [None]), (1360, [float("nan")] * 8), (1370, [float("inf")] * 8)]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(7)
    found = nearest(docs, F.col("vec_id") % 10 == 0, block_vectors=blocks[0], block_queries=blocks[1]).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == brute_force(rows)


def test_few_rows(spark):
    rows = [(0, [1.0, 2.0]), (10, [3.0, 4.0]), (11, [1.0, 1.0])]
    for n in range(4):
        docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows[:n]], SCHEMA)
        found = nearest(docs, F.col("vec_id") % 10 == 0).collect()
        assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == brute_force(rows[:n])


def test_null_ids_and_repeated_rows(spark):
    """Rows without an id take no part; rows that repeat ask once and are found once."""
    rows = [(i, [float(i % 7), 1.0]) for i in range(40)]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + rows[:25] + rows[:5] + [(None, [99.0, 99.0])]], SCHEMA).repartition(3)
    found = nearest(docs, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == 20
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == brute_force(rows)
