import datetime

import pytest

from rowsmith.operators import runlog

LOG_DDL = (
    "run_id bigint, attempt int, epoch int, loss double, train_accuracy double, dev_accuracy double, "
    "epoch_seconds double, elapsed_seconds double, learning_rate double, logged_at timestamp"
)
T = datetime.datetime(2025, 1, 1)


def log(spark, rows):
    return spark.createDataFrame([r + (0.1, T) for r in rows], LOG_DDL)


def test_clean_log_keeps_latest_attempt_and_one_copy(spark):
    rows = [
        (1, 1, 0, 2.0, 0.1, 0.1, 1.0, 1.0),
        (1, 1, 0, 2.0, 0.1, 0.1, 1.0, 1.0),
        (1, 1, 1, 1.5, 0.2, 0.2, 1.0, 2.0),
        (1, 2, 1, 1.4, 0.3, 0.3, 1.0, 2.5),
    ]
    got = sorted((r["epoch"], r["attempt"], r["loss"]) for r in runlog.clean_log(log(spark, rows)).collect())
    assert got == [(0, 1, 2.0), (1, 2, 1.4)]


def test_compound_and_step_schedules(spark):
    runs = spark.createDataFrame(
        [(1, 1.0, "compound", 101), (2, 1.0, "step", 302), (3, 0.5, "none", 2)],
        "run_id bigint, learning_rate double, decay string, max_epochs int",
    )
    got = {(r["run_id"], r["epoch"]): r["expected_lr"] for r in runlog.expected_learning_rates(runs).collect()}
    for e, v in [(0, 1.0), (1, 1.0), (10, 0.956133), (50, 0.299610), (100, 0.008283)]:
        assert got[(1, e)] == pytest.approx(v, abs=1e-6)
    assert got[(2, 150)] == 1.0 and got[(2, 151)] == pytest.approx(0.85) and got[(2, 301)] == pytest.approx(0.7225)
    assert got[(3, 1)] == 0.5


RUN_DDL = (
    "run_id bigint, layer_sizes array<int>, activations array<string>, mode string, batch_size int, "
    "learning_rate double"
)


def test_run_spec_reasons_in_order(spark):
    runs = spark.createDataFrame(
        [
            (1, [784, 10], ["softmax"], "batch", None, 0.1),
            (2, [784], [], "batch", None, 0.1),
            (3, [784, 5, 10], ["relu"], "batch", None, 0.1),
            (4, [784, 5, 10], ["ReLU", "softmax"], "batch", None, 0.1),
            (5, [784, 5, 10], ["softmax", "softmax"], "batch", None, 0.1),
            (6, [784, 10], ["softmax"], "minibatch", 64, 0.1),
            (7, [784, 10], ["softmax"], "mini-batch", None, 0.1),
            (8, [784, 10], ["softmax"], "batch", None, float("nan")),
        ],
        RUN_DDL,
    )
    got = {r["run_id"]: r["reason"] for r in runlog.validate_run_spec(runs).collect()}
    assert got == {1: None, 2: "layers", 3: "activation_count", 4: "activation_name", 5: "softmax_hidden",
                   6: "mode", 7: "batch_size", 8: "learning_rate"}


def test_resume_chains_follow_parents_and_break_cycles(spark):
    runs = spark.createDataFrame(
        [(1, None, T), (2, 1, T + datetime.timedelta(1)), (3, 2, T + datetime.timedelta(2)), (4, 99, T),
         (5, 6, T), (6, 5, T + datetime.timedelta(1)), (7, 6, T)],
        "run_id bigint, resumed_from bigint, submitted_at timestamp",
    )
    clean = spark.createDataFrame([(1, 0), (1, 1), (3, 0), (7, 0)], "run_id bigint, epoch int")
    got = {r["root_run_id"]: (r["runs"], r["last_run_id"], r["epochs_logged"]) for r in runlog.resume_chains(runs, clean).collect()}
    assert got == {1: (3, 3, 3), 4: (1, 4, 0), 5: (3, 6, 1)}
