"""Ranked lexical search with geometric blocks: the best documents of each query by exact scores.

Each term's posting list is split into blocks of similar documents, and each block stores the
largest impact that any of its documents has in each coordinate. The sum over a query's terms
bounds the score of every document in the block, so a block is skipped only where no document
of it can enter the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.tables import prepare, written

# Letters, digits and everything beyond ASCII; only A-Z is lower-cased.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Scores are BM25 in whole numbers: weights and impacts in thousandths, document lengths in hundredths of the mean.
LENGTH_SHARE, SATURATION = 90, 8
# Bytes of query texts searched in one pass; their terms go to every task.
PART_BYTES = 32_000_000
# Postings that a task indexes at a time, documents in an average block, and the length of the vectors that compare documents.
SHARD_POSTINGS, BLOCK_DOCS, SKETCH = 1_000_000, 32, 8
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _count_terms(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                found = terms_of(text)
                sizes.append(len(found))
                for term, n in Counter(found).items():
                    if term in known:
                        terms.append(known[term])
                        counts.append(n)
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, kind)) for values, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "size", "terms", "counts"])

    return count


class Shard:
    """Geometric blocks over the posting lists of some documents, each list split when it is first asked for."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, companions: list[np.ndarray]):
        """`sizes` tells how many of the entries (term, impact) belong to each document, at least one."""
        self.ids, self.sizes, self.terms, self.impacts, self.companions = ids, sizes, terms, impacts, companions
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.postings = np.repeat(np.arange(len(ids)), sizes)[order]
        self.cuts = np.searchsorted(terms[order], np.arange(len(companions) + 1))
        self.most = np.zeros(len(companions), dtype=np.int64)
        np.maximum.at(self.most, terms, impacts)
        directions = np.random.default_rng(7).standard_normal((len(companions), SKETCH)).astype(np.float32)
        sketch = np.add.reduceat(directions[terms] * np.sqrt(impacts.astype(np.float32))[:, None], self.starts, axis=0)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple] = {}

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of some documents are, and where each document's start among them."""
        sizes = self.sizes[docs]
        starts = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - starts, sizes) + np.arange(sizes.sum()), starts

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a list by block, where blocks start and end, and their summaries.

        A summary has a column for each term that some query asks for together with this one.
        """
        if term not in self.lists:
            docs = self.postings[self.cuts[term]: self.cuts[term + 1]]
            nearest = np.argmax(self.sketch[docs] @ self.sketch[docs[::BLOCK_DOCS]].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            first = np.append(True, nearest[1:] != nearest[:-1])
            block, columns = np.cumsum(first) - 1, self.companions[term]
            at, _ = self.entries(docs)
            column = np.minimum(np.searchsorted(columns, self.terms[at]), len(columns) - 1)
            asked = columns[column] == self.terms[at]
            summaries = np.zeros((block[-1] + 1) * len(columns), dtype=np.int64)
            np.maximum.at(summaries, (np.repeat(block, self.sizes[docs]) * len(columns) + column)[asked], self.impacts[at][asked])
            self.lists[term] = docs, np.append(np.flatnonzero(first), len(docs)), summaries.reshape(-1, len(columns))
        return self.lists[term]

    def search(self, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores above 0 and their ids, of these documents and those found before."""
        terms = query[self.most[query] > 0]
        terms = terms[np.argsort(-self.most[terms], kind="stable")]
        left = np.cumsum(self.most[terms][::-1])[::-1]
        asked, seen = np.zeros(len(self.most), dtype=bool), np.zeros(len(self.ids), dtype=bool)
        asked[query] = True
        least = best[0][-1] if len(best[0]) == k else 1
        for n, term in enumerate(terms.tolist()):
            if left[n] < least:  # documents without any earlier term can't score enough
                break
            docs, cuts, summaries = self.blocks(term)
            bounds = summaries[:, np.searchsorted(self.companions[term], terms)].sum(axis=1)
            order, at, step = np.argsort(-bounds, kind="stable"), 0, 2
            while at < len(order) and bounds[order[at]] >= least:
                taken = order[at: at + step]
                at, step = at + step, step * 4
                inside = np.concatenate([docs[cuts[b]: cuts[b + 1]] for b in taken[bounds[taken] >= least].tolist()])
                inside = inside[~seen[inside]]
                if not len(inside):
                    continue
                seen[inside] = True
                entries, starts = self.entries(inside)
                scores = np.add.reduceat(np.where(asked[self.terms[entries]], self.impacts[entries], 0), starts)
                good = scores >= least
                scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.ids[inside[good]]])
                top = np.lexsort((ids, -scores))[:k]
                best = scores[top], ids[top]
                least = best[0][-1] if len(top) == k else 1
        return best


def _search(shared, k: int, shard_postings: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, companions, weights, n_docs, n_terms = shared.value
        best = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in queries]
        held, postings = [], 0

        def search_held() -> None:
            ids, sizes, lengths, terms, counts = (np.concatenate(column) for column in zip(*held))
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * np.repeat(norm, sizes)))
            shard = Shard(ids, sizes, terms, impacts, companions)
            for q, terms in enumerate(queries):
                best[q] = shard.search(terms, best[q], k)

        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            some = sizes > 0
            if some.any():
                ids, lengths = batch.column("id").fill_null(NO_ID).to_numpy(), batch.column("size").to_numpy()
                held.append((ids[some], sizes[some], lengths[some], batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()))
                postings += int(sizes.sum())
            if postings >= shard_postings:
                search_held()
                held, postings = [], 0
        if held:
            search_held()
        found = [(q, int(i), int(s)) for q, (scores, ids) in enumerate(best) for s, i in zip(scores, ids)]
        if found:
            numbers, ids, scores = zip(*found)
            ids = pa.array([None if i == NO_ID else i for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), ids, pa.array(scores, pa.int64())], names=["query", "id", "score"])

    return search


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text",
    part_bytes: int = PART_BYTES, shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """The k documents with the highest scores above 0 for each query, or all if there are fewer.

    Returns the query column, rank (from 1), the id column and score; equal scores go by
    ascending id, missing ids last. The score sums BM25 in whole numbers over the query's
    terms, each once, with statistics of all documents. Null texts have no terms and match
    nothing. Each row is a query or a document of its own, also where ids repeat.
    """
    spark = docs.sparkSession
    prepare(spark)
    asked = queries.select(F.col(query_col).alias("query_id"), F.coalesce(query_text_col, F.lit("")).alias("text"))
    parts = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // part_bytes)
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    ranked = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(parts)) == part).collect()  # about part_bytes
        vocabulary: dict[str, int] = {}
        terms = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(r["text"])}), dtype=np.int32) for r in rows]
        together: list[set[int]] = [set() for _ in vocabulary]
        for query in terms:
            for term in query.tolist():
                together[term].update(query.tolist())
        counted = texts.mapInArrow(_count_terms(spark.sparkContext.broadcast(vocabulary)), "id long, size long, terms array<int>, counts array<long>")
        counted = written(counted, "terms")
        n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each known term at most
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        companions = [np.array(sorted(t), dtype=np.int32) for t in together]
        shared = spark.sparkContext.broadcast((terms, companions, weights, n_docs, n_terms))
        found = counted.mapInArrow(_search(shared, k, shard_postings), "query int, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, r["query_id"]) for n, r in enumerate(rows)], f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}")
        found = found.join(names, "query").select(F.col("query_id").alias(query_col), "rank", F.col("id").alias(id_col), "score")
        ranked = found if ranked is None else ranked.union(found)
    return ranked
