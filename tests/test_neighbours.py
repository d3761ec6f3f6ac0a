"""The closest rows equal those of a plain search, ties and repeated rows included."""

import random

from rowsmith.operators.neighbours import nearest_rows

SCHEMA = "row_id long, label int, features array<double>"


def test_equals_a_plain_search(spark):
    rnd = random.Random(3)
    images = [(k, k % 10, [float(rnd.randint(0, 2)) + rnd.choice([0, 0.1]) for _ in range(5)]) for k in range(1, 700)]
    rows, queries = images[60:], images[:60]
    found = nearest_rows(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA).repartition(5), block=25)
    got = {r["row_id"]: (r["nearest_row_id"], r["prediction"]) for r in found.collect()}

    def distance(a, b):
        return round(sum((x - y) ** 2 for x, y in zip(a, b)), 9)

    for row_id, _, x in queries:
        best = min(distance(x, y) for _, _, y in rows)
        nearest, prediction = got[row_id]
        assert distance(x, images[nearest - 1][2]) == best
        assert prediction == nearest % 10
        if best == 0:
            assert nearest == min(k for k, _, y in rows if y == x)
    assert len(got) == 60


def test_without_rows_or_queries(spark):
    some, none = spark.createDataFrame([(1, 2, [1.0])], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert nearest_rows(some, none).collect() == []
    assert nearest_rows(none, some).collect() == []
