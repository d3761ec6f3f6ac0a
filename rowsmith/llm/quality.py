"""A text quality classifier: n-gram indicators scaled by class log-count ratios, and a linear
hinge-loss model on them fitted by dual coordinate descent."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.tables import prepare
from rowsmith.llm.words import hash_words, mix, shingle_hashes

# N-grams are hashed into this many features.
FEATURES = 1 << 18
# The ratios are counted over all labelled rows; the weights are fitted on so many of them.
SAMPLE_ROWS = 6000
PASSES = 12
# Texts that score less are taken for junk.
QUALITY_THRESHOLD = 0.3

# Characters for n-grams of how a text is written: letters by case, digits as one, the rest as they are.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[128:] = _SHAPES[ord("a"): ord("z") + 1] = ord("a")
_SHAPES[ord("A"): ord("Z") + 1] = ord("A")
_SHAPES[ord("0"): ord("9") + 1] = ord("0")


class QualityModel(NamedTuple):
    """For each feature its log-count ratio and its fitted weight; the last weight stands alone."""

    ratios: np.ndarray
    weights: np.ndarray


def features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The distinct n-grams of each text: one and two words, whether a word follows itself, four character shapes."""
    for i, data, _, _, words in hash_words(texts, lower=True):
        again = words[1:] == words[:-1]
        parts = [words, shingle_hashes(words, 2) if len(words) > 1 else words[:0]]
        parts.append(np.array([1, 2], dtype=np.uint64)[[again.any(), (again[1:] & again[:-1]).any()]])
        grams = []
        for at in range(0, max(len(data) - 3, 0), 1 << 20):
            shape = _SHAPES[np.frombuffer(data[at: at + (1 << 20) + 3], dtype=np.uint8)]
            grams.append(np.unique(shape[:-3] << np.uint64(24) | shape[1:-2] << np.uint64(16) | shape[2:-1] << np.uint64(8) | shape[3:]))
        parts += [mix(g) for g in grams]
        yield i, np.unique((np.concatenate(parts) % np.uint64(FEATURES)).astype(np.int32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of either class have each feature, over a whole partition."""
    counts = np.zeros((2, FEATURES), dtype=np.int64)
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for i, found in features(batch.column("text").to_pylist()):
            counts[labels[i], found] += 1
    there = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[0, there]), pa.array(counts[1, there])], names=["feature", "bad", "good"])


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights with the least hinge loss, one row's dual variable after another.

    Each row is scaled to length one. Rows of the rarer class cost more, so that both
    classes weigh the same in total.
    """
    weights = np.zeros(len(ratios) + 1)
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-12) for r in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.array([np.mean(labels == 0), np.mean(labels == 1)])
    most = cost * 0.5 / share[labels]
    dual = np.zeros(len(rows))
    order = np.random.default_rng(11)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            margin = signs[i] * (weights[rows[i]] @ values[i] + weights[-1])
            step = min(max(dual[i] + (1 - margin) / 2, 0.0), most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                weights[-1] += step * signs[i]
    return weights


def _fit(ratios: np.ndarray):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            marks = batch.column("label").to_pylist()
            for i, found in features(batch.column("text").to_pylist()):
                rows.append(found)
                labels.append(marks[i])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([fit_weights(rows, np.array(labels), ratios)])], names=["weights"])

    return fit


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn what tells texts labelled 1 from texts labelled 0.

    The log-count ratios cover every labelled row. The weights are fitted on at most
    `sample_rows` of them, taken by a hash of the id. Rows with another label or none, and
    labels without a document, take no part. With rows of one class only, or none, every
    text scores the same.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    counts = (
        texts.join(marks.hint("merge"), "id").select("text", "label")  # labels grow with the texts, so neither side is sent whole
        .mapInArrow(_count, "feature long, bad long, good long")
        .groupBy("feature").agg(F.sum("bad"), F.sum("good"))
        .toPandas().to_numpy(dtype=np.float64)  # a row for each feature at most
    )
    good_bad = np.ones((2, FEATURES))
    good_bad[:, counts[:, 0].astype(np.int64)] += counts[:, :0:-1].T
    ratios = np.log(good_bad[0] / good_bad[0].sum()) - np.log(good_bad[1] / good_bad[1].sum())
    sample = F.broadcast(marks.orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    fitted = texts.join(sample, "id").select("id", "text", "label").repartition(1).sortWithinPartitions("id").mapInArrow(_fit(ratios), "weights array<double>").first()
    return QualityModel(ratios.astype(np.float32), np.array(fitted[0] if fitted else np.zeros(FEATURES + 1), dtype=np.float32))


def score_texts(texts: list[str | None], model: QualityModel) -> np.ndarray:
    scores = np.zeros(len(texts))
    for i, found in features(texts):
        ratios = model.ratios[found]
        margin = model.weights[found] @ ratios / max(np.linalg.norm(ratios), 1e-12) + model.weights[-1]
        scores[i] = 1 / (1 + np.exp(-2.0 * margin))
    return scores


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text"):
    """A column with each text's score from 0 to 1; higher means that label 1 is likelier.

    Null, empty and very long texts are scored as any other, by the n-grams they have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts.tolist(), shared.value))

    return F.pandas_udf(score, "double")(F.col(text_col))
