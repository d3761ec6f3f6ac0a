"""Benchmark items found in training texts: BM25 over an inverted index of the items, searched
with block-max WAND by every passage, and confirmed on question and answer."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.tables import prepare
from rowsmith.llm.words import hash_words, shingle_hashes

K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach, and share of the word pairs of question and answer it must hold.
LEAST_SCORE, LEAST_OVERLAP = 0.4, 0.5
# Words that the answer part of an item has at least, up to half of the item.
ANSWER_WORDS = 4
BLOCK_ITEMS = 64
# Items whose index is sent to every executor at a time; a larger benchmark is searched in parts.
PART_ITEMS = 100_000

# Punctuation and symbols beside a word; a run of them between blanks is a word of its own.
_MARKS = re.compile(r"(?<!\S)((?:[^\w\s]|_)++)(?!\S)|(?:[^\w\s]|_)++")
_SENTENCE_END = re.compile(r"[.?!:]\s+(?=\S)")


def spaced(text: str | None) -> str:
    """The text in one case, with blanks for the marks beside its words, so that what touches a word doesn't change it."""
    return _MARKS.sub(r"\1 ", " ".join((text or "").casefold().split()))


class ItemIndex:
    """Postings of word pairs, with the largest weight in each list and in each block of items.

    Weights are BM25 scores divided by the item's score for itself, so that a passage with
    all pairs of an item scores 1 whatever the item's length.
    """

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids, self.parts = [], []
        pairs, longest = [], 2
        for i, _, _, _, words in hash_words([spaced(text) for _, text in items]):
            if len(words) < 2:
                continue
            found = shingle_hashes(words, 2)
            # The answer is the last sentence, or the second half where there is one sentence only.
            # A short one takes in words before it: one or two pairs don't tell whether the answer is there.
            half = len(words) // 2
            stops = [m.end() for m in _SENTENCE_END.finditer(items[i][1])]
            answer = len(words) - len(spaced(items[i][1][stops[-1]:]).split()) if stops else half
            answer = max(1, min(answer, max(half, len(words) - ANSWER_WORDS)))
            self.ids.append(items[i][0])
            self.parts.append((np.unique(found[: answer - 1]), np.unique(found[answer - 1:])))
            pairs.append(found)
            longest = max(longest, len(words))
        self.stride = longest
        self.terms = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.uint64)
        frequency = np.zeros(len(self.terms))
        for found in pairs:
            frequency[np.searchsorted(self.terms, np.unique(found))] += 1
        rarity = np.log(1 + (len(pairs) - frequency + 0.5) / (frequency + 0.5))
        mean = np.mean([len(p) for p in pairs]) if pairs else 1.0
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.terms]
        for item, found in enumerate(pairs):
            own, counts = np.unique(found, return_counts=True)
            at = np.searchsorted(self.terms, own)
            weights = rarity[at] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(found) / mean))
            # A passage counts each pair once, so no weight may depend on how often it repeats there.
            for k, weight in zip(at.tolist(), (weights / weights.sum()).tolist()):
                self.postings[k][0].append(item)
                self.postings[k][1].append(weight)
        self.most = np.array([max(w) for _, w in self.postings] + [0.0])
        self.blocks = [
            [(its[min(a + BLOCK_ITEMS, len(its)) - 1], max(ws[a: a + BLOCK_ITEMS])) for a in range(0, len(its), BLOCK_ITEMS)] for its, ws in self.postings
        ]

    def search(self, terms: list[int], least: float) -> dict[int, float]:
        """All items that score at least `least` for these terms, by block-max WAND."""
        lists = [[0, t, *self.postings[t]] for t in terms]  # place, term, items, weights
        found = {}
        while True:
            lists = sorted((x for x in lists if x[0] < len(x[2])), key=lambda x: x[2][x[0]])
            total, pivot = 0.0, None
            for n, x in enumerate(lists):
                total += self.most[x[1]]
                if total >= least:
                    pivot = x[2][x[0]]
                    break
            if pivot is None:
                return found
            while n + 1 < len(lists) and lists[n + 1][2][lists[n + 1][0]] == pivot:
                n += 1
            bound, after = 0.0, lists[n + 1][2][lists[n + 1][0]] if n + 1 < len(lists) else len(self.ids)
            for x in lists[: n + 1]:
                for last, most in self.blocks[x[1]][x[0] // BLOCK_ITEMS:]:
                    if last >= pivot:
                        bound += most
                        after = min(after, last + 1)
                        break
            if bound >= least:
                after = pivot + 1
                score = 0.0
                for x in lists[: n + 1]:
                    while x[0] < len(x[2]) and x[2][x[0]] < pivot:
                        x[0] += 1
                    if x[0] < len(x[2]) and x[2][x[0]] == pivot:
                        score += x[3][x[0]]
                if score >= least:
                    found[pivot] = score
            for x in lists[: n + 1]:
                while x[0] < len(x[2]) and x[2][x[0]] < after:
                    x[0] += 1

    @staticmethod
    def by_length(items: list[tuple[int, str]]) -> list[ItemIndex]:
        """An index for each class of lengths, so that a long item doesn't stretch the passages that short ones are sought in."""
        classes: dict[int, list[tuple[int, str]]] = {}
        for item in items:
            classes.setdefault((len(spaced(item[1]).split()).bit_length() + 1) // 2, []).append(item)
        return [ItemIndex(of_length) for _, of_length in sorted(classes.items())]

    def leaks(self, words: np.ndarray) -> dict[int, tuple[float, float, float, int]]:
        """For each item in a text: best score, shares of question and answer, and the passage's first word.

        Passages are twice as long as the index's longest item and overlap by half, so each
        occurrence lies whole in one of them.
        """
        found: dict[int, tuple[float, float, float, int]] = {}
        if len(words) < 2 or not len(self.terms):
            return found
        pairs = shingle_hashes(words, 2)
        at = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        at = np.where(self.terms[at] == pairs, at, len(self.terms))
        sums = np.concatenate([[0.0], np.cumsum(self.most[at])])
        starts = np.arange(0, max(1, len(pairs) - self.stride), self.stride)
        bounds = sums[np.minimum(starts + 2 * self.stride, len(pairs))] - sums[starts]
        for start in starts[bounds >= LEAST_SCORE - 1e-9].tolist():
            end = start + 2 * self.stride
            terms = np.unique(at[start:end])
            for item, score in self.search(terms[terms < len(self.terms)].tolist(), LEAST_SCORE).items():
                question, answer = (np.isin(p, pairs[start:end]).mean() if len(p) else 1.0 for p in self.parts[item])
                if min(question, answer) >= LEAST_OVERLAP and score > found.get(item, (0.0,))[0]:
                    found[item] = (score, float(question), float(answer), start)
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", part_items: int = PART_ITEMS) -> DataFrame:
    """The benchmark items that each document holds.

    Returns a row for each document and item: the id column, the item column, score (1 for
    all of the item), question_overlap and answer_overlap (shares of their word pairs) and
    first_word (where the passage starts). Letters match in either case, and punctuation beside
    a word counts as a blank. Null texts, and items of fewer than two words, match nothing. Repeated items are
    each reported.
    """
    spark = docs.sparkSession
    prepare(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    parts = max(1, -(-items.count() // part_items))
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()  # about part_items rows
        index = spark.sparkContext.broadcast(ItemIndex.by_length([tuple(r) for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, leaks = batch.column(0).to_pylist(), []
                for i, _, _, _, words in hash_words(map(spaced, batch.column(1).to_pylist())):
                    leaks += [(ids[i], part.ids[item], *leak) for part in index.value for item, leak in part.leaks(words).items()]
                if leaks:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*leaks)], names=["id", "item", "score", "question_overlap", "answer_overlap", "first_word"])

        rows = texts.mapInArrow(search, "id long, item long, score double, question_overlap double, answer_overlap double, first_word long")
        found = rows if found is None else found.union(rows)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
