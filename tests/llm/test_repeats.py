import random
import re

import pytest

from rowsmith.llm.repeats import SuffixAutomaton, remove_repeats

SCHEMA = "doc_id long, text string, id string, n_words string"


def brute_force(rows):
    """Kept words by a table of the first place of every window."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first, found = {}, {}
    for i in sorted(words):
        gone = [False] * len(words[i])
        for k in range(len(words[i]) - 19):
            window = tuple(words[i][k: k + 20])
            if window in first:
                gone[k: k + 20] = [True] * 20
            first.setdefault(window, (i, k))
        found[i] = (" ".join(w for w, g in zip(words[i], gone) if not g), len(gone), sum(gone))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of all lengths with different surroundings."""
    draw = random.Random(3)
    word = lambda: draw.choice(["a", "bb", "cç", "É", "the", "of"]) + str(draw.randrange(400))
    shared = [[word() for _ in range(n)] for n in (5, 19, 20, 21, 40, 90)]
    texts = []
    for _ in range(150):
        parts = [[word() for _ in range(draw.randrange(30))] + draw.choice(shared) for _ in range(draw.randrange(5))]
        texts.append(draw.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    texts += texts[:20] + ["x " * 19, "x " * 20, "x " * 21, "x y " * 60, "x " * 3000, "", None, " \x0b\x0c ", "one word only", " ".join(shared[4][:20])]
    texts.append(" ".join(str(i % 30011) for i in range(90000)))
    draw.shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("max_variants", [2000, 3])
def test_equals_table_of_windows(spark, rows, max_variants):
    docs = spark.createDataFrame([(i, t, "extra", "clash") for i, t in rows], SCHEMA).repartition(6)
    found = remove_repeats(docs, max_variants=max_variants).collect()
    assert {r["doc_id"]: (r["kept_text"] or "", r["n_words"], r["n_removed"]) for r in found} == brute_force(rows)
    assert {r["id"] for r in found} == {"extra"}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automaton_gives_matching_statistics():
    draw = random.Random(5)
    sequences = [[draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(25))] for _ in range(40)]
    automaton, before = SuffixAutomaton(), set()
    for words in sequences:
        matched = automaton.add(words)
        for end in range(1, len(words) + 1):
            ending = [tuple(words[a:end]) for a in range(end)]
            assert matched[end - 1] == max([len(s) for s in ending if s in before], default=0)
            before.update(ending)


def test_null_and_repeated_ids(spark):
    """A null id comes last, a repeated row gets the result of the first, and texts of one id are told apart."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("a", 30), ("b", 25), ("c", 400)))
    rows = [(None, f"{a} end"), (1, a), (1, a), (2, b), (2, f"{c} more"), (None, "short"), (None, None), (3, b), (None, c)]
    found = remove_repeats(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(4)).collect()
    expected = [(None, "end"), (1, a), (1, a), (2, b), (2, f"{c} more"), (None, "short"), (None, None), (3, ""), (None, "")]
    assert sorted(map(str, ((r["doc_id"], r["kept_text"]) for r in found))) == sorted(map(str, expected))
