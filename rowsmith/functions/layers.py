"""Network layers as Spark column expressions over array<double> columns.

These run inside whole-stage code generation with no Python worker, for small
layers applied in SQL or in a select: an affine map by a literal matrix, the
activations, softmax and arg-max. Wide layers (hundreds of inputs and outputs)
belong in the Arrow-batched scorer, where one matrix product serves a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.network import ACTIVATIONS, SIGMOID_CLIP


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(x, weights, bias=None) -> Column:
    """z = W x + b for one row: W is a list of output rows, each as long as x."""
    x = _col(x)
    outs = []
    for k, row in enumerate(weights):
        w = F.array(*[F.lit(float(v)) for v in row])
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        outs.append(dot + F.lit(float(bias[k]) if bias is not None else 0.0))
    return F.array(*outs)


def activate(z, kind: str) -> Column:
    """Element-wise activation; sigmoid clips z to +-250 first. Unknown names raise."""
    z = _col(z)
    if kind == "relu":
        return F.transform(z, lambda v: F.when(v > 0, v).otherwise(F.lit(0.0)))
    if kind == "tanh":
        return F.transform(z, lambda v: F.tanh(v))
    if kind == "sigmoid":
        return F.transform(
            z, lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-F.least(F.greatest(v, F.lit(-SIGMOID_CLIP)), F.lit(SIGMOID_CLIP))))
        )
    if kind == "linear":
        return z
    if kind == "softmax":
        return softmax(z)
    raise ValueError(f"unknown activation {kind!r}; expected one of {', '.join(ACTIVATIONS)}")


def softmax(z) -> Column:
    """exp(z - max z) / sum, per row."""
    z = _col(z)
    shifted = F.transform(z, lambda v: F.exp(v - F.array_max(z)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(shifted, lambda v: v / total)


def argmax(p) -> Column:
    """0-based index of the largest value; the lowest index wins ties."""
    p = _col(p)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def log_loss_term(p, label, eps: float = 1e-8) -> Column:
    """-ln(p[label] + eps) for one row: the data part of the cross-entropy loss."""
    return -F.log(F.element_at(_col(p), _col(label).cast("int") + 1) + F.lit(eps))


