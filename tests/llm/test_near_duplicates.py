import re

import pytest

from rowsmith.llm.components import connected_components
from rowsmith.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Components over all pairs of full shingle sets."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def text_of(seed, n=120):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 5003}" for i in range(n))


@pytest.fixture(scope="module")
def rows():
    made = []
    for seed in range(12):
        words = text_of(seed).split()
        made.append(" ".join(words))
        for edit in range(8):  # a chain in which each text differs more from the first
            words = words[:]
            words[(edit * 14) % len(words)] = f"edit{edit}"
            made.append(" ".join(words))
    made += [text_of(3).upper(), text_of(3), "one two", "One  two", "", None, " \t ", "é è ça", text_of(99, 30000), text_of(99, 30000) + " end"]
    return [(1000 - i, t) for i, t in enumerate(made)]


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_equals_all_pairs(spark, rows, block):
    """Also where buckets are cut into many small blocks."""
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, block_shingles=block).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(5, i) for i in range(200, 260)] + [(5, 5), (5, 200), (None, 5)]
    found = dict(connected_components(spark.createDataFrame(chain + star, "x long, y long")).collect())
    assert found == {i: 100 for i in range(100, 141)} | {5: 5} | {i: 5 for i in range(200, 260)}


def test_null_and_repeated_ids(spark):
    rows = [(4, text_of(1)), (4, text_of(1)), (9, text_of(1) + " end"), (None, text_of(1)), (None, text_of(2)), (None, None)]
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    expected = [(4, 4, True), (4, 4, True), (9, 4, False), (None, 4, False), (None, None, True), (None, None, True)]
    assert sorted(str((r["doc_id"], r["component_id"], r["kept"])) for r in found) == sorted(map(str, expected))
