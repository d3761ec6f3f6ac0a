import random

from rowsmith.llm.quality import fit_quality, quality_score


def made_up(draw, good):
    """A sentence of invented words, or junk: shouting, symbols or the same word again and again."""
    words = ["".join(draw.choice(["ta", "ri", "mo", "sel", "un"]) for _ in range(draw.randrange(1, 4))) for _ in range(60)]
    if good:
        return " ".join(words).capitalize() + "."
    kind = draw.randrange(3)
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    return " ".join(w + "$$$" for w in words) if kind == 1 else " ".join(w for w in words[:8] for _ in range(7))


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(4)
    good = [draw.random() < 0.8 for _ in range(900)]
    rows = [(i, made_up(draw, g), "x", "y") for i, g in enumerate(good)] + [(9000, None, None, None), (9001, "", None, None), (9002, "word " * 200000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 3] + [(1, None), (4, 7), (77777, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels.where("quality is not null or doc_id = 1"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_score(docs, model).alias("s")).collect()}
    held = [i for i in range(900) if i % 3 == 0]
    assert sum((scores[i] >= 0.3) == good[i] for i in held) >= 0.98 * len(held)
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for rows in (docs, docs.limit(0)):
        model = fit_quality(rows, labels)
        assert [r[0] for r in rows.select(quality_score(rows, model)).collect()] == [0.5] * rows.count()
