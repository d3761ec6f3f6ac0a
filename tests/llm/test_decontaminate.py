import random

import numpy as np
import pytest

from rowsmith.llm.decontaminate import ItemIndex, find_leaks, spaced
from rowsmith.llm.words import hash_words


def sentence(draw, n):
    return " ".join(f"w{draw.randrange(900)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def items():
    draw = random.Random(8)
    return [(i, " ".join(sentence(draw, draw.randrange(6, 20)) for _ in range(draw.randrange(1, 4)))) for i in range(150)]


@pytest.mark.parametrize("part_items", [100_000, 40])
def test_finds_planted_items_only(spark, items, part_items):
    """Copies count, longer ones also with a changed word; the question without its answer doesn't."""
    draw = random.Random(9)
    rows, expected = [], set()
    for i in range(200):
        words = sentence(draw, draw.randrange(600)).split()
        if i % 3 == 0:
            item = items[i % 150]
            copy = item[1].upper().split()
            if len(copy) > 15:
                copy[len(copy) // 3] = "changed"
            at = draw.randrange(len(words) + 1)
            words[at:at] = copy
            expected.add((i, item[0]))
        elif i % 3 == 1:
            words += items[i % 150][1].split()[:4]
        rows.append((i, "\n".join(words), "x"))
    rows += [(1000, None, None), (1001, "", None), (1002, sentence(draw, 50000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    tests = spark.createDataFrame(items + [(900, None), (901, ""), (902, "word")], "item_id long, text string")
    found = find_leaks(docs, tests, part_items=part_items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(expected)
    assert find_leaks(docs, tests.limit(0)).count() == 0 == find_leaks(docs.limit(0), tests).count()


@pytest.mark.parametrize("answer", ["Seven.", "Number seven.", "It is the number seven."])
@pytest.mark.parametrize("around", ["{}###", "{}Next text", "(**{}**)", "text:{}\u201d\u00a0more", "{}"])
def test_finds_items_that_touch_other_text(answer, around):
    """An item counts whatever stands beside its first and last word, however short the answer is."""
    item = f"How many days has a week, when no holiday falls on any of them?\n{answer}"
    index = ItemIndex([(5, item), (6, "+ - + = ?")])
    [(_, _, _, _, words)] = hash_words([spaced("Some words before. " + around.format(item))])
    assert list(index.leaks(words)) == [0]


def test_letters_match_in_either_case():
    item = "Élan à l'été, où êtes-vous né? Übergrößen, Öl, Ärger."
    [(_, _, _, _, words)] = hash_words([spaced(item.upper())])
    assert ItemIndex([(5, item)]).leaks(words)[0][:3] == pytest.approx((1, 1, 1))


def test_search_equals_scoring_every_item(items):
    index, draw = ItemIndex(items * 3), random.Random(2)
    for _ in range(60):
        terms = sorted(draw.sample(range(len(index.terms)), 40) + np.searchsorted(index.terms, index.parts[draw.randrange(150)][0]).tolist())
        terms = sorted(set(terms))
        scores = np.zeros(len(index.ids))
        for t in terms:
            scores[index.postings[t][0]] += index.postings[t][1]
        for least in (0.05, 0.31, 0.6):
            found = index.search(terms, least)
            near = set(np.flatnonzero(np.abs(scores - least) < 1e-9).tolist())
            assert set(found) - near == set(np.flatnonzero(scores >= least).tolist()) - near


def test_a_long_item_leaves_short_ones_alone(spark):
    """Short items of common words, in texts that hold these words scattered but never together."""
    draw = random.Random(4)
    common = [f"c{i}" for i in range(12)]
    items = [(i, " ".join(draw.sample(common, 8)) + ".") for i in range(4)]
    docs = spark.createDataFrame([(i, " ".join(draw.choice(common) if k % 5 < 2 else f"w{draw.randrange(900)}" for k in range(3_000))) for i in range(40)], "doc_id long, text string")
    found = []
    for more in ([], [(9, " ".join(f"x{i}" for i in range(4_000)))]):
        found.append(sorted(map(tuple, find_leaks(docs, spark.createDataFrame(items + more, "item_id long, text string")).select("doc_id", "item_id").collect())))
    assert found[0] == found[1] == []
