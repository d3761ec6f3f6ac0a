"""One pass of gradient descent over one shard of the training rows, inside a Spark task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rowsmith.functions import network as nn


def learning_rate(base: float, decay: str, epoch: int) -> float:
    """Rate used in pass `epoch` under a decay rule (none, compound or step)."""
    if decay == "compound":
        lr = base
        for k in range(epoch):
            lr = lr / (1.0 + 0.001 * k)
        return lr
    if decay == "step":
        return base * 0.85 ** max(0, (epoch - 1) // 150)
    return base


def features_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(arr) == 0:
        return np.zeros((0, width))
    return arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(arr), width)


def packed(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows consist of whole 255ths from 0 to 1, as scaled pixels do, and all rows in 255ths as bytes.

    Those rows take an eighth of the memory as bytes, and dividing them gives the same numbers again.
    """
    steps = np.rint(np.clip(np.nan_to_num(x), 0.0, 1.0) * 255.0)
    return (steps / 255.0 == x).all(axis=1), steps.astype(np.uint8)


# Rows that are scored or turned from bytes into numbers at a time.
BLOCK_ROWS = 2048


class Shard:
    """The rows of one shard; `bytes_` holds the features of the first ones, `numbers` those of the others."""

    def __init__(self, bytes_: np.ndarray, numbers: np.ndarray, labels: np.ndarray, row_ids: np.ndarray):
        self.bytes, self.numbers, self.labels, self.row_ids = bytes_, numbers, labels, row_ids

    def features(self, at: np.ndarray) -> np.ndarray:
        as_bytes = at < len(self.bytes)
        if as_bytes.all():
            return self.bytes[at] / 255.0
        x = np.empty((len(at), self.numbers.shape[1]))
        x[as_bytes] = self.bytes[at[as_bytes]] / 255.0
        x[~as_bytes] = self.numbers[at[~as_bytes] - len(self.bytes)]
        return x

    def blocks(self, at: np.ndarray, rows: int = BLOCK_ROWS):
        for start in range(0, len(at), rows):
            part = at[start: start + rows]
            yield self.features(part), self.labels[part]


def evaluate(params, activations, shard: Shard, at: np.ndarray) -> np.ndarray:
    """Rows, right predictions and summed loss of the shard's rows `at`."""
    totals = np.zeros(3)
    for x, labels in shard.blocks(at):
        probs = nn.forward(params, activations, x)[-1][1]
        totals += len(labels), (nn.predict(probs) == labels).sum(), nn.data_loss_sum(probs, labels)
    return totals


def shard_pass(step: dict, shard: Shard, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """What one shard adds to a pass over its rows `at`, to be summed over the shards and divided by all rows.

    By batches, it is the model after the shard's own updates, times its rows. Without a batch
    size, it is the sum of the rows' gradients.
    """
    params, activations, size = step["params"], step["activations"], step["batch_size"]
    if size is None:
        sums = [(np.zeros_like(w), np.zeros_like(b)) for w, b in params]
        for x, labels in shard.blocks(at):
            for (w, b), (gw, gb) in zip(sums, nn.gradient_sums(params, activations, x, labels, len(params[-1][1]))):
                w += gw
                b += gb
        return sums
    order = at[nn.epoch_order(shard.row_ids[at], step["seed"], step["epoch"])]
    descent = nn.Descent(params, activations)
    for x, labels in shard.blocks(order, max(size, 64 // size * size)):
        descent.update(x, labels, size, step["rate"], step["l2"])
    return [(w * len(at), b * len(at)) for w, b in descent.params()]
