"""Dense softmax-classifier maths on one batch of rows, for use inside Spark tasks.

Rows are samples: X has shape (m, n_in). Layer l has W_l of shape (out, in) and
b_l of shape (out,), so z_l = a_(l-1) W_l^T + b_l. These helpers never see more
than one Arrow batch or one training shard; Spark partitions and combines the work.
"""

from __future__ import annotations

import numpy as np

ACTIVATIONS = ("relu", "tanh", "sigmoid", "linear", "softmax")
LOG_EPS = 1e-8
SIGMOID_CLIP = 250.0


def activate(z: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return np.maximum(z, 0.0)
    if kind == "tanh":
        return np.tanh(z)
    if kind == "sigmoid":
        return 1.0 / (1.0 + np.exp(-np.clip(z, -SIGMOID_CLIP, SIGMOID_CLIP)))
    if kind == "linear":
        return z
    if kind == "softmax":
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)
    raise ValueError(f"unknown activation {kind!r}")


def derivative(z: np.ndarray, a: np.ndarray, kind: str) -> np.ndarray:
    """g'(z) for a hidden layer, given z and a = g(z)."""
    if kind == "relu":
        return (z > 0).astype(z.dtype)
    if kind == "tanh":
        return 1.0 - a * a
    if kind == "sigmoid":
        return a * (1.0 - a)
    if kind == "linear":
        return np.ones_like(z)
    raise ValueError(f"no derivative for activation {kind!r} on a hidden layer")


def forward(params: list[tuple[np.ndarray, np.ndarray]], activations: list[str], x: np.ndarray):
    """Every layer's (z, a), input excluded."""
    out = []
    a = x
    for (w, b), kind in zip(params, activations):
        z = a @ w.T + b
        a = activate(z, kind)
        out.append((z, a))
    return out


def predict(probs: np.ndarray) -> np.ndarray:
    """Index of the largest output, lowest index on ties."""
    return np.argmax(probs, axis=1)


def data_loss_sum(probs: np.ndarray, labels: np.ndarray) -> float:
    """Sum over rows of -ln(p[label] + eps)."""
    if len(labels) == 0:
        return 0.0
    p = probs[np.arange(len(labels)), labels]
    return float(-np.log(p + LOG_EPS).sum())


def squared_weights(params) -> float:
    return float(sum(np.sum(w * w) for w, _ in params))


def gradient_sums(params, activations, x, labels, num_classes):
    """Un-normalised gradient sums over the rows: (sum dZ a^T, sum dZ) per layer.

    Dividing by m and adding (l2/m) W gives the table gradient; keeping sums lets
    partial results from many tasks be added exactly.
    """
    layers = forward(params, activations, x)
    y = np.zeros((len(labels), num_classes))
    y[np.arange(len(labels)), labels] = 1.0
    dz = layers[-1][1] - y
    grads = [None] * len(params)
    for l in range(len(params) - 1, -1, -1):
        a_prev = x if l == 0 else layers[l - 1][1]
        grads[l] = (dz.T @ a_prev, dz.sum(axis=0))
        if l > 0:
            z_prev, a_prev_act = layers[l - 1]
            dz = (dz @ params[l][0]) * derivative(z_prev, a_prev_act, activations[l - 1])
    return grads


class Descent:
    """The weights of a network on their way through many updates.

    They are held as `scale * weights`, since the L2 term shrinks all of them by one factor. The
    first layer, by far the widest, changes once for a block of rows: until then its outputs are
    corrected by the changes that the block's earlier updates hold back. Both give the numbers of
    plain updates, but small batches don't read and write the whole matrix each time.
    """

    def __init__(self, params, activations):
        self.activations = activations
        self.weights = [np.array(w, dtype=float) for w, _ in params]
        self.biases = [np.array(b, dtype=float) for _, b in params]
        self.scale = 1.0

    def params(self):
        return [(w * self.scale, b) for w, b in zip(self.weights, self.biases)]

    def update(self, x, labels, size: int, lr: float, l2: float) -> None:
        """One update for each `size` rows, in order; the L2 term divides by the update's row count."""
        single = size == 1  # rows as plain vectors, which costs half the time
        outputs = x @ self.weights[0].T
        alike = x @ x.T if len(x) > size else None
        held = np.zeros_like(outputs)  # the first layer is scale * (weights[0] - held.T @ x)
        for start in range(0, len(x), size):
            part = start if single else slice(start, start + size)
            z = outputs[part] - alike[part, :start] @ held[:start] if start else outputs[part]
            layers, a = [], None
            for w, b, kind in zip(self.weights, self.biases, self.activations):
                z = (z if a is None else a @ w.T) * self.scale
                z += b
                a = activate(z, kind)
                layers.append((z, a))
            dz = a.copy()
            dz[labels[part] if single else (np.arange(len(dz)), labels[part])] -= 1.0
            deltas = [dz]
            for w, (z, a), kind in zip(self.weights[:0:-1], layers[-2::-1], self.activations[-2::-1]):
                dz = dz @ w
                dz *= self.scale
                dz *= derivative(z, a, kind)
                deltas.append(dz)
            rate = lr if single else lr / len(dz)
            self.scale *= 1.0 - rate * l2
            if not self.scale > 1e-3:
                for w in (*self.weights, outputs, held):
                    w *= self.scale
                self.scale = 1.0
            held[part] = dz * (rate / self.scale)
            self.biases[0] -= rate * (dz if single else dz.sum(axis=0))
            for w, b, dz, (_, a) in zip(self.weights[1:], self.biases[1:], deltas[-2::-1], layers):
                b -= rate * (dz if single else dz.sum(axis=0))
                dz = dz * (rate / self.scale)
                w -= dz[:, None] * a if single else dz.T @ a
        self.weights[0] -= held.T @ x


def he_init(sizes: list[int], seed: int):
    """Weights N(0, 1) * sqrt(2 / fan_in), biases zero."""
    rng = np.random.default_rng(seed)
    return [
        (rng.standard_normal((sizes[l + 1], sizes[l])) * np.sqrt(2.0 / sizes[l]), np.zeros(sizes[l + 1]))
        for l in range(len(sizes) - 1)
    ]


_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def mix64(v: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser: a fixed, portable bijection on 64-bit integers."""
    with np.errstate(over="ignore"):
        v = v.astype(np.uint64)
        v = (v ^ (v >> np.uint64(30))) * _M1
        v = (v ^ (v >> np.uint64(27))) * _M2
        return v ^ (v >> np.uint64(31))


def epoch_order(row_ids: np.ndarray, seed: int, epoch: int) -> np.ndarray:
    """Index order of the rows for one pass: a hash of (seed, epoch, row_id), ties by row_id."""
    salt = mix64(np.array([(int(seed) * 1_000_003 + int(epoch)) & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64))[0]
    keys = mix64(row_ids.astype(np.uint64) ^ salt)
    return np.lexsort((row_ids, keys))
