"""Removal of word passages that already occur earlier in the corpus.

Every window of 20 words has an anchor: the smallest hash among its runs of five words.
Equal windows have equal anchors, so consecutive windows with one anchor form a passage
that only needs comparing with passages of the same anchor. Anchors deal the passages out
to shards; where an anchor has different passages, a suffix automaton of them gives the
matching statistics, from which the windows that occur earlier follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.tables import prepare, written
from rowsmith.llm.words import hash_words, mix, shingle_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
# Different passages of one anchor that share an automaton; beyond, each window goes its own way.
MAX_VARIANTS = 2000

# A null id comes after all others.
LAST_ID = (1 << 63) - 1

# How the windows of a passage are judged: known to be new, by the automaton of their anchor, or one by one.
NEW, BY_ANCHOR, BY_WINDOW = 0, 1, 2


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of `state`'s longest string followed by `word`, which has a step already."""
        steps, links, lengths = self.steps, self.links, self.lengths
        target = steps[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        copy = self._state(steps[target].copy(), links[target], lengths[state] + 1)
        links[target] = copy
        while state >= 0 and steps[state].get(word) == target:
            steps[state][word] = copy
            state = links[state]
        return copy

    def add(self, words: list[bytes]) -> list[int]:
        """Add a sequence; for each of its words, the length of the longest string ending there that occurred before."""
        steps, links, lengths = self.steps, self.links, self.lengths
        last, matched = 0, []
        for word in words:
            if word in steps[last]:
                last = self._split(last, word)
                matched.append(lengths[last])
                continue
            state, at = self._state({}, 0, lengths[last] + 1), last
            while at >= 0 and word not in steps[at]:
                steps[at][word] = state
                at = links[at]
            if at >= 0:
                links[state] = self._split(at, word)
            last = state
            matched.append(lengths[links[last]])
        return matched


def passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchors, first windows, window counts, hashes of the whole
    passages, and whether a window occurs twice within its passage."""
    windows, least = shingle_hashes(words, WINDOW_WORDS), shingle_hashes(words, ANCHOR_WORDS)
    reach, span = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(windows)], least[reach - span: reach - span + len(windows)])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(windows)))
    places = np.arange(len(windows)) - np.repeat(starts, counts)
    content = np.add.reduceat(mix(windows + places.astype(np.uint64)), starts)
    twice = np.zeros(len(starts), dtype=bool)
    if len(np.unique(windows)) < len(windows):
        twice[:] = [len(np.unique(windows[a: a + n])) < n for a, n in zip(starts, counts)]
    return least[starts], starts, counts, content, twice


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(np.lexsort((batch.column("version").to_numpy(), batch.column("id").to_numpy())))


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = _in_order(batch)
        ids, versions, parts = batch.column("id").to_numpy(), batch.column("version").to_numpy(), []
        for i, _, _, _, words in hash_words(batch.column("text").to_pylist()):
            if len(words) >= WINDOW_WORDS:
                anchors, starts, counts, content, twice = passages(words)
                document = np.full(len(starts), ids[i]), np.full(len(starts), versions[i])
                parts.append((anchors.view(np.int64), content.view(np.int64), *document, starts.astype(np.int32), counts.astype(np.int32), twice))
        if parts:
            columns = [np.concatenate(c) for c in zip(*parts)]
            # Of equal passages in a batch only the first can be the first of all.
            _, first = np.unique(columns[1], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(c[first]) for c in columns], names=["anchor", "content", "id", "version", "start", "n", "twice"])


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each passage that has to be compared, under the key of its shard."""
    for batch in batches:
        batch = _in_order(batch)
        ids, versions, marks = (batch.column(c).to_pylist() for c in ("id", "version", "marks"))
        rows, seen = [], set()
        for i, data, starts, ends, words in hash_words(batch.column("text").to_pylist()):
            for mark in sorted(marks[i], key=lambda m: m["start"]):
                at, n = mark["start"], mark["n"]
                if mark["how"] == NEW:
                    continue
                if mark["how"] == BY_ANCHOR:
                    key = shingle_hashes(words[at: at + WINDOW_WORDS], ANCHOR_WORDS).min().astype(np.int64)
                    rows.append((key, ids[i], versions[i], at, data[starts[at]: ends[at + n + WINDOW_WORDS - 2]]))
                    continue
                keys = shingle_hashes(words[at: at + n + WINDOW_WORDS - 1], WINDOW_WORDS).view(np.int64)
                for k, key in enumerate(keys.tolist(), at):
                    if key not in seen:
                        seen.add(key)
                        rows.append((key, ids[i], versions[i], k, data[starts[k]: ends[k + WINDOW_WORDS - 1]]))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["shard", "id", "version", "start", "words"])


def _judge_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that occur nowhere earlier, from passages sorted by shard and place."""
    shard, automaton = None, None
    for batch in batches:
        new = []
        for key, doc, version, start, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != shard:
                shard, automaton = key, SuffixAutomaton()
            matched = automaton.add(text.split())
            since = None
            for k, length in enumerate([*matched[WINDOW_WORDS - 1:], WINDOW_WORDS]):
                if length < WINDOW_WORDS:
                    since = k if since is None else since
                elif since is not None:
                    new.append((doc, version, start + since, k - since))
                    since = None
        if new:
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*new), kinds)], names=["id", "version", "start", "n"])


def _keep_words(text: str | None, new: list[tuple[int, int]]) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    count = len(words) - WINDOW_WORDS + 1
    if count > 0:
        # Sums of steps up and down: windows covered by no new range are repeats, then words covered by no repeat stay.
        steps = np.zeros(count + 1, dtype=np.int64)
        if new:
            starts, sizes = np.array(new, dtype=np.int64).T
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + sizes, -1)
        repeats = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
        if len(repeats):
            steps = np.zeros(len(words) + 1, dtype=np.int64)
            steps[repeats] += 1
            steps[repeats + WINDOW_WORDS] -= 1
            kept = list(compress(words, (np.cumsum(steps[:-1]) == 0).tolist()))
            return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)
    return b" ".join(words).decode("utf-8", "surrogatepass"), len(words), 0


def _keep(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    rows = [_keep_words(t, [] if a is None else list(zip(a, n))) for t, a, n in zip(texts, starts, sizes)]
    return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_variants: int = MAX_VARIANTS) -> DataFrame:
    """Remove each word that lies in a window of 20 words occurring earlier in the corpus.

    Earlier means in a document of a smaller id, or further ahead in the same document.
    Windows are judged on the texts as given, not on what is left of them. Returns the
    columns of `docs` with kept_text (the words that stay, joined by single blanks; null
    for a null text), n_words and n_removed; columns of these names are replaced. Texts of
    fewer than 20 words stay whole. Ids are integers; a null id comes after all others. Rows
    that repeat an id and its text are one document and get one result; different texts of
    one id are documents of their own, in the order of a hash.
    """
    prepare(docs.sparkSession)
    document = ["id", "version"]
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.hash(text_col).alias("version")
    texts = docs.select(*key, F.col(text_col).alias("text"))
    found = texts.mapInArrow(_find_passages, "anchor long, content long, id long, version int, start int, n int, twice boolean")
    same_anchor = Window.partitionBy("anchor")
    first = (
        found.repartition("anchor")
        .withColumn("place", F.row_number().over(Window.partitionBy("anchor", "content").orderBy(*document, "start")))
        .where("place = 1")
        .withColumn("variants", F.count("*").over(same_anchor))
    )
    how = F.when(F.col("variants") > max_variants, BY_WINDOW).when(F.expr("variants > 1 or twice"), BY_ANCHOR).otherwise(NEW)
    marks = written(
        first.select(*document, F.struct("start", "n", how.alias("how")).alias("mark")).groupBy(document).agg(F.collect_list("mark").alias("marks")),
        "passages",
    )
    asked = marks.where(F.exists("marks", lambda m: m["how"] != NEW))
    cut = texts.join(asked, document).mapInArrow(_cut_passages, "shard long, id long, version int, start int, words binary")
    judged = cut.repartition("shard").sortWithinPartitions("shard", *document, "start").mapInArrow(_judge_passages, "id long, version int, start int, n int")
    known = marks.select(*document, F.explode(F.filter("marks", lambda m: m["how"] == NEW)).alias("m")).select(*document, "m.start", "m.n")
    new = known.union(judged).groupBy(document).agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))
    rows = docs.select(*key, F.struct("*").alias("row"))
    # Not deterministic, so that a filter on the result doesn't make Spark compute it twice.
    keep = F.pandas_udf(_keep, "kept_text string, n_words long, n_removed long").asNondeterministic()
    kept = rows.join(new, document, "left").withColumn("kept", keep(F.col("row")[text_col], "starts", "sizes"))
    names = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    return kept.select(*(F.col("row")[c].alias(c) for c in names), "kept.*")
