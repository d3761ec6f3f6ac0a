"""Tables derived or kept by an application follow changes of their input."""

import datetime

from conftest import raw_table

from rowsmith.plans import cleaning

T = datetime.datetime(2025, 1, 1)
LOG = "run_id long, attempt int, epoch int, loss double, train_accuracy double, dev_accuracy double, epoch_seconds double, elapsed_seconds double, learning_rate double, logged_at timestamp"


def test_flags_follow_new_lines(spark, tmp_path):
    lines = [(i, str(i % 10), ["1"] * 784) for i in range(6)]
    for n in (6, 2, 4):
        raw_table(spark, lines[:n], 784).write.mode("overwrite").parquet(str(tmp_path / "digit_rows.parquet"))
        assert cleaning.row_flags(spark, str(tmp_path)).count() == n


def log_row(run, attempt, epoch, loss):
    return run, attempt, epoch, loss, 0.5, None, 1.0, 1.0, 0.1, T
