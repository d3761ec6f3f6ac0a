import math

import numpy as np
import pytest

from rowsmith.functions import layers, network as nn
from rowsmith.operators import columns


def wide(spark):
    return spark.createDataFrame(
        [(0, 3, 1.0, " 2", "x"), (1, None, 0.5, "", "4"), (2, 7, 255.0, "1e2", None)],
        "row_id long, label long, p0 double, p1 string, p2 string",
    )


def test_pack_features_keeps_column_order_and_nulls_text(spark):
    rows = {r["row_id"]: r for r in columns.pack_features(wide(spark)).collect()}
    assert rows[0]["label"] == 3.0 and rows[0]["features"] == [1.0, 2.0, None]
    assert rows[1]["label"] is None and rows[1]["features"] == [0.5, None, 4.0]
    assert rows[2]["features"] == [255.0, 100.0, None]


def test_pack_features_by_position_and_without_label(spark):
    by_pos = columns.pack_features(wide(spark), label=0).first()
    assert by_pos["label"] == 3.0
    none = columns.pack_features(wide(spark), label=None).first()
    assert none["label"] is None and none["features"] == [3.0, 1.0, 2.0, None]


def test_kinds_blanks_and_label_filters(spark):
    df = wide(spark)
    assert columns.select_by_kind(df, "numeric") == ["p0"]
    assert columns.select_by_kind(df, "text") == ["p1", "p2"]
    blank = {r["row_id"]: r["p1"] for r in columns.blank_to_null(df).collect()}
    assert blank[1] is None and blank[0] == " 2"
    coerced = {r["row_id"]: r["p2"] for r in columns.coerce_numeric(df, ["p2"]).collect()}
    assert coerced == {0: None, 1: 4.0, 2: None}
    labels = spark.createDataFrame([(0, 2.5), (1, 9.0), (2, 11.0), (3, None)], "row_id long, label double")
    kept = columns.filter_label_range(columns.drop_missing_label(labels))
    assert sorted(r["row_id"] for r in kept.collect()) == [0, 1]


def test_column_layers_match_the_numpy_network(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6, 3)) * 4
    w = rng.normal(size=(4, 3))
    b = rng.normal(size=4)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, x array<double>")
    z = layers.project("x", w.tolist(), b.tolist())
    out = df.select(
        "id", z.alias("z"),
        *[layers.activate(z, k).alias(k) for k in ("relu", "tanh", "sigmoid", "linear", "softmax")],
        layers.argmax(layers.softmax(z)).alias("pred"),
    ).orderBy("id").collect()
    zz = x @ w.T + b
    for r, zrow in zip(out, zz):
        assert r["z"] == pytest.approx(list(zrow))
        for k in ("relu", "tanh", "sigmoid", "linear", "softmax"):
            assert r[k] == pytest.approx(list(nn.activate(zrow[None, :], k)[0]))
        assert r["pred"] == int(nn.predict(nn.activate(zrow[None, :], "softmax"))[0])
    with pytest.raises(ValueError):
        layers.activate(z, "swish")


def test_log_loss_term(spark):
    df = spark.createDataFrame([([0.25, 0.75], 1)], "p array<double>, y int")
    got = df.select(layers.log_loss_term("p", "y").alias("l")).first()["l"]
    assert got == pytest.approx(-math.log(0.75 + 1e-8))
