"""Saved checkpoints: completeness, norms, and loading one as a model.

A checkpoint is the set of `model_weights` rows of one (run_id, epoch), one row
per parameter `(layer, kind, i, j, value)`. Checks run as aggregates over that long
table. Loading a checkpoint gathers its parameters on the driver, which is bounded
by the architecture (layer sizes), not by any data table, and is size-checked
before the model is broadcast to tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.runlog import validate_run_spec

# Largest model, in parameters, that is gathered and broadcast (8 bytes each).
MAX_PARAMS = 50_000_000
BLOCK = 4096


@dataclass(frozen=True)
class Model:
    """Network weights with their run settings; params[l] = (W of (out, in), b of (out,))."""

    sizes: tuple[int, ...]
    activations: tuple[str, ...]
    params: tuple
    l2: float = 0.0

    @property
    def num_classes(self) -> int:
        return self.sizes[-1]


def param_count(sizes) -> int:
    return sum(sizes[l + 1] * sizes[l] + sizes[l + 1] for l in range(len(sizes) - 1))


def checkpoint_completeness(weights: DataFrame, runs: DataFrame) -> DataFrame:
    """Per checkpoint: expected, distinct, missing, extra, repeated and conflicting parameters."""
    per_pos = weights.groupBy("run_id", "epoch", "layer", "kind", "i", "j").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("nv")
    )
    shape = runs.select("run_id", "layer_sizes", F.lit(True).alias("known"))
    sizes = F.col("layer_sizes")
    layer = F.col("layer")
    n_layers = F.size(sizes) - 1
    out_size = F.try_element_at(sizes, layer + 1)
    in_size = F.try_element_at(sizes, layer)
    valid_layer = (layer >= 1) & (layer <= n_layers)
    in_shape = F.coalesce(
        valid_layer
        & (F.col("i") >= 0)
        & (F.col("i") < out_size)
        & (
            ((F.col("kind") == "W") & (F.col("j") >= 0) & (F.col("j") < in_size))
            | ((F.col("kind") == "b") & (F.col("j") == 0))
        ),
        F.lit(False),
    )
    joined = per_pos.join(shape, "run_id", "left")
    agg = joined.groupBy("run_id", "epoch").agg(
        F.first("layer_sizes", ignorenulls=True).alias("layer_sizes"),
        F.max(F.coalesce("known", F.lit(False))).alias("known"),
        F.count(F.lit(1)).alias("distinct_params"),
        F.count_if(in_shape).alias("in_shape"),
        F.count_if(~in_shape).alias("extra"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.count_if(F.col("nv") > 1).alias("conflicting"),
    )
    expected = F.when(
        F.col("known"),
        F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size("layer_sizes") - 1, F.lit(1))),
            F.lit(0).cast("long"),
            lambda acc, l: acc
            + F.when(
                l < F.size("layer_sizes"),
                F.element_at("layer_sizes", l + 1).cast("long") * (F.element_at("layer_sizes", l).cast("long") + 1),
            ).otherwise(F.lit(0).cast("long")),
        ),
    )
    missing = expected - F.col("in_shape")
    return agg.select(
        F.col("run_id").cast("long"),
        F.col("epoch").cast("int"),
        expected.alias("expected"),
        F.col("distinct_params").cast("long"),
        missing.cast("long").alias("missing"),
        F.col("extra").cast("long"),
        F.col("repeated").cast("long"),
        F.col("conflicting").cast("long"),
        F.coalesce((missing == 0) & (F.col("extra") == 0) & (F.col("conflicting") == 0) & F.col("known"), F.lit(False)).alias(
            "complete"
        ),
    )


def weight_norms(weights: DataFrame) -> DataFrame:
    """Per checkpoint and layer: squared sums of W and b, largest magnitude, distinct positions."""
    distinct = weights.dropDuplicates(["run_id", "epoch", "layer", "kind", "i", "j", "value"])
    return distinct.groupBy("run_id", "epoch", "layer").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "W", F.col("value") * F.col("value"))), F.lit(0.0)).alias("sum_sq_w"),
        F.coalesce(F.sum(F.when(F.col("kind") == "b", F.col("value") * F.col("value"))), F.lit(0.0)).alias("sum_sq_b"),
        F.max(F.abs("value")).alias("max_abs"),
        F.count_distinct("kind", "i", "j").alias("params"),
    ).select(
        F.col("run_id").cast("long"),
        F.col("epoch").cast("int"),
        F.col("layer").cast("int"),
        "sum_sq_w",
        "sum_sq_b",
        "max_abs",
        F.col("params").cast("long"),
    )


def usable_checkpoints(weights: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, epoch) of complete checkpoints whose run passes the spec checks."""
    valid = validate_run_spec(runs).where("valid").select("run_id")
    complete = checkpoint_completeness(weights, runs).where("complete").select("run_id", "epoch")
    return complete.join(valid, "run_id", "left_semi")


# Parameters in a row of the packed table, about as many as an image has pixels.
PACKED = 1024


def packed_models(weights: DataFrame, runs: DataFrame) -> DataFrame:
    """Every usable checkpoint as few rows of consecutive parameters, packed by Spark.

    Columns: run_id, epoch, part (from 0), layer_sizes, activations and `params`, which go
    through the layers in order, each with the rows of W and then b. Repeated saves count once.
    """
    sizes, layer = F.col("layer_sizes"), F.col("layer")
    inputs, outputs = F.element_at(sizes, layer).cast("long"), F.element_at(sizes, layer + 1).cast("long")
    before = F.aggregate(
        F.sequence(F.lit(1), layer), F.lit(0).cast("long"),
        lambda total, k: total + F.when(k < layer, (F.element_at(sizes, k).cast("long") + 1) * F.element_at(sizes, k + 1)).otherwise(F.lit(0).cast("long")),
    )
    at = before + F.when(F.col("kind") == "W", F.col("i") * inputs + F.col("j")).otherwise(inputs * outputs + F.col("i"))
    shapes = usable_checkpoints(weights, runs).join(runs.select("run_id", "layer_sizes", "activations"), "run_id")
    placed = weights.join(shapes, ["run_id", "epoch"]).select("run_id", "epoch", "layer_sizes", "activations", at.alias("at"), "value")
    packed = placed.groupBy("run_id", "epoch", F.floor(F.col("at") / PACKED).cast("int").alias("part")).agg(
        F.first("layer_sizes").alias("layer_sizes"), F.first("activations").alias("activations"),
        F.array_sort(F.collect_set(F.struct("at", "value"))).alias("params"),
    )
    return packed.withColumn("params", F.col("params.value"))


def load_model(weights: DataFrame, runs: DataFrame, run_id: int, epoch: int) -> Model:
    """Gather one usable checkpoint into numpy arrays; an unusable one raises."""
    ok = usable_checkpoints(
        weights.where((F.col("run_id") == run_id) & (F.col("epoch") == epoch)), runs.where(F.col("run_id") == run_id)
    ).count()
    if ok == 0:
        raise ValueError(f"checkpoint ({run_id}, {epoch}) is not usable: its run fails the spec or it is incomplete")
    run = runs.where(F.col("run_id") == run_id).select("layer_sizes", "activations", "l2").first()
    sizes = tuple(int(s) for s in run["layer_sizes"])
    if param_count(sizes) > MAX_PARAMS:
        raise ValueError(f"model of {param_count(sizes)} parameters exceeds the broadcast limit {MAX_PARAMS}")
    rows = (
        weights.where((F.col("run_id") == run_id) & (F.col("epoch") == epoch))
        .select("layer", "kind", "i", "j", "value")
        .dropDuplicates(["layer", "kind", "i", "j"])
        .toPandas()
    )
    params = []
    for l in range(1, len(sizes)):
        w = np.zeros((sizes[l], sizes[l - 1]))
        b = np.zeros(sizes[l])
        part = rows[rows["layer"] == l]
        wp = part[part["kind"] == "W"]
        bp = part[part["kind"] == "b"]
        w[wp["i"].to_numpy(), wp["j"].to_numpy()] = wp["value"].to_numpy()
        b[bp["i"].to_numpy()] = bp["value"].to_numpy()
        params.append((w, b))
    return Model(sizes, tuple(run["activations"]), tuple(params), float(run["l2"] or 0.0))


def model_rows(model: Model, run_id: int, epoch: int):
    """The model as long rows (run_id, epoch, layer, kind, i, j, value), as a pandas frame."""
    import pandas as pd

    frames = []
    for l, (w, b) in enumerate(model.params, start=1):
        ii, jj = np.indices(w.shape)
        frames.append(pd.DataFrame({"layer": l, "kind": "W", "i": ii.ravel(), "j": jj.ravel(), "value": w.ravel()}))
        frames.append(pd.DataFrame({"layer": l, "kind": "b", "i": np.arange(len(b)), "j": 0, "value": b}))
    out = pd.concat(frames, ignore_index=True)
    out.insert(0, "epoch", int(epoch))
    out.insert(0, "run_id", int(run_id))
    return out.astype({"run_id": "int64", "epoch": "int32", "layer": "int32", "i": "int32", "j": "int32"})


def write_checkpoint(spark, model: Model, run_id: int, epoch: int, path: str) -> None:
    """Append one checkpoint to a weights table; existing checkpoints are never overwritten."""
    write_checkpoints(spark, [(model, run_id, epoch)], path)


def write_checkpoints(spark, items, path: str) -> None:
    """Append several (model, run_id, epoch) checkpoints to a weights table in one write."""
    import pandas as pd

    if not items:
        return
    pdf = pd.concat([model_rows(m, r, e) for m, r, e in items], ignore_index=True)
    spark.createDataFrame(pdf).write.mode("append").parquet(path)
