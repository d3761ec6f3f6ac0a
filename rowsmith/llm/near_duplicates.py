"""Near-duplicate documents by MinHash signatures, banding and confirmed links.

Two documents are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold. Many universal hash minima form a document's signature; documents
that agree on all minima of a band share a bucket; within buckets, links are confirmed
on the full sets; linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.components import connected_components
from rowsmith.llm.tables import key_runs, prepare, written
from rowsmith.llm.words import hash_words, mix, shingle_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# With 32 bands of 4 minima, a pair at the threshold shares no bucket in 1 of 200,000 cases.
BANDS, BAND_MINIMA = 32, 4
# Shingles of the documents compared in one task at a time; larger buckets are compared in blocks.
BLOCK_SHINGLES = 2_000_000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * BAND_MINIMA, dtype=np.uint32)[:, None] | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * BAND_MINIMA, dtype=np.uint32)[:, None]


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text, as sorted hashes."""
    return np.unique(shingle_hashes(words, SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(x), 256):
        np.minimum(minima, (_FACTORS * x[at: at + 256] + _SHIFTS).min(axis=1), out=minima)
    return minima


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for part in minima.reshape(BANDS, BAND_MINIMA).T.astype(np.uint64):
        keys = mix(keys ^ part) + part
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        size = np.zeros(len(texts), dtype=np.int64)
        sums = np.zeros((2, len(texts)), dtype=np.uint64)
        keys: list[np.ndarray | None] = [None] * len(texts)
        seen: dict[tuple[int, int], np.ndarray] = {}
        for i, _, _, _, words in hash_words(texts, lower=True):
            if not len(words):
                continue
            shingles = shingle_set(words)
            size[i] = len(shingles)
            sums[:, i] = shingles.sum(), mix(shingles ^ np.uint64(0x5DEECE66D)).sum()
            same = (int(sums[0, i]), int(sums[1, i]))
            if same not in seen:
                seen[same] = band_keys(signature(shingles)).view(np.int64)
            keys[i] = seen[same]
        high, low = (pa.array(s.view(np.int64), mask=size == 0) for s in sums)
        yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(size), high, low, pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "high", "low", "keys"])


def spanning_links(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all documents connected by similar sets, at most one for each document.

    Starts from one document, compares it with those not reached yet, and goes on from
    those that it reaches; documents already joined are never compared again.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = [codes[e - n: e] for e, n in zip(ends, sizes)]
    links, rest = [], np.arange(len(ids))
    marked = np.zeros(int(codes.max()) + 1, dtype=bool)
    flat, starts, ahead = codes, ends - sizes, []
    while len(rest):
        if ahead:
            x = ahead.pop()
            reached = np.zeros(len(rest), dtype=bool)
        else:
            x = rest[0]
            reached = rest == x
        marked[own[x]] = True
        common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own[x]] = False
        near = (100 * common >= SIMILAR_PERCENT * (sizes[x] + sizes[rest] - common)) & ~reached
        links += [(ids[x], ids[y]) for y in rest[near]]
        ahead += rest[near].tolist()
        gone = near | reached
        if gone.any():
            rest = rest[~gone]
            if len(rest):
                flat = np.concatenate([own[y] for y in rest])
                starts = np.cumsum(sizes[rest]) - sizes[rest]
    return links


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, (ids, texts) in key_runs(batches, "cell", ["id", "text"]):
        sets: list[np.ndarray] = [np.empty(0, np.uint64)] * len(ids)
        for i, _, _, _, words in hash_words(texts, lower=True):
            sets[i] = shingle_set(words)
        if links := spanning_links(ids, sets):
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _confirmed(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among the documents of each cell, on their full sets; cells: an array of ids each.

    Buckets of near copies often hold the same documents; each such list is compared once.
    """
    members = (
        cells.select(F.xxhash64("ids").alias("cell"), "ids")
        .groupBy("cell").agg(F.first("ids").alias("ids"))
        .select("cell", F.explode("ids").alias("id"))
    )
    rows = members.join(texts, "id").select("cell", "id", "text")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells, "a long, b long")


def _in_blocks(described: DataFrame, texts: DataFrame, block_shingles: int) -> DataFrame:
    """Confirmed links of all documents that share a bucket."""
    rows = described.select("id", "n_shingles", F.explode("keys").alias("bucket"))
    shared = (
        rows.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("id").alias("least"), F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
        .where("n > 1").drop("n")
    )
    members = written(
        rows.join(shared, "bucket").select("bucket", "id", "least", "blocks", F.expr("cast(pmod(xxhash64(id, 1), blocks) as int)").alias("block")),
        "buckets",
    )
    cells = members.groupBy("bucket", "block").agg(F.collect_set("id").alias("ids"), F.first("least").alias("least"))
    cells = cells.select(F.array_sort(F.array_union("ids", F.array("least"))).alias("ids")).where("size(ids) > 1")
    links = written(_confirmed(cells, texts), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    # The blocks of a large bucket have met through its smallest document only. Where that
    # has not joined them all, every two of its blocks are compared as well.
    joined = large.join(connected_components(links), F.col("id") == F.col("node"), "left")
    joined = joined.withColumn("component", F.coalesce("component", "id"))
    apart = joined.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    pairs = (
        large.join(apart, "bucket", "left_semi")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("other <> block")
        .groupBy("bucket", F.least("block", "other"), F.greatest("block", "other"))
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    return links.union(_confirmed(pairs.select("ids"), texts))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose word shingles are at least 75 percent the same.

    Returns one row for each row of `docs`: the id column, n_shingles (size of the set of
    distinct five-word shingles, A-Z lower-cased), component_id (smallest id reachable over
    links, its own included) and kept (whether it is that smallest one). A text of fewer
    than five words has one shingle, the whole; a null or blank text has none and is linked
    with nothing. Ids are integers; rows that repeat an id are one document and share a
    component. A row without an id joins the component of an equal set, is linked with nothing
    else, and is kept if it has no component. Other columns are not read.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = written(texts.mapInArrow(_describe, "id long, n_shingles long, high long, low long, keys array<long>"), "signatures")
    # Texts with equal sets are one class, so a text copied any number of times is compared once.
    classes = described.where("high is not null").groupBy("high", "low").agg(F.min("id").alias("first_id"))
    members = written(
        described.join(classes, ["high", "low"], "left").select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id")), "classes",
    )
    firsts = members.where("id = first_id and n_shingles > 0").select("id")
    links = _in_blocks(described.join(firsts, "id", "left_semi"), texts, block_shingles)
    found = connected_components(links).withColumnRenamed("node", "first_id")
    component = F.coalesce("component", "first_id")
    return members.join(found, "first_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )
