"""Training-run analytics over the metric log and the run configurations.

The raw log holds resent copies and, after a restart, a second attempt that
re-logs some epochs. The *clean log* keeps, per (run_id, epoch), the row with the
largest attempt; copies are identical, so one aggregate per key both removes them
and resolves attempts, whatever order rows arrived in.

Per-run reports are aggregates keyed by run_id, combined map-side. Running means
use a window per run, whose size is the run's logged passes, bounded by its
configured max_epochs rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = (
    "run_id", "epoch", "attempt", "loss", "train_accuracy", "dev_accuracy",
    "epoch_seconds", "elapsed_seconds", "learning_rate", "logged_at",
)
VALID_ACTIVATIONS = ("relu", "tanh", "sigmoid", "linear", "softmax")
VALID_MODES = ("batch", "mini-batch", "stochastic")


def clean_log(log: DataFrame) -> DataFrame:
    """One current row per (run_id, epoch): the largest attempt, copies counted once."""
    value_cols = [c for c in LOG_COLUMNS if c not in ("run_id", "epoch")]
    best = log.groupBy("run_id", "epoch").agg(F.max(F.struct(*value_cols)).alias("r"))
    return best.select(
        F.col("run_id").cast("long"),
        F.col("epoch").cast("int"),
        *[F.col(f"r.{c}").alias(c) for c in value_cols],
    )


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def run_summary(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Per logged run of `runs`: final metrics, totals and target reach, plus config columns.

    The target check reads train or dev accuracy as the run's target_on says; the
    smallest reaching epoch and its elapsed time come from one min over structs.
    """
    cfg = runs.select("run_id", "target_accuracy", "target_on")
    joined = clean.join(cfg, "run_id")
    metric = F.when(F.col("target_on") == "train", F.col("train_accuracy")).when(
        F.col("target_on") == "dev", F.col("dev_accuracy")
    )
    hit = F.coalesce((metric >= F.col("target_accuracy")) & F.col("target_accuracy").isNotNull(), F.lit(False))
    agg = joined.groupBy("run_id").agg(
        F.max(F.struct("epoch", "loss", "train_accuracy", "dev_accuracy", "elapsed_seconds")).alias("last"),
        F.count(F.lit(1)).alias("epochs_logged"),
        F.min(F.when(hit, F.struct("epoch", "elapsed_seconds"))).alias("reach"),
    )
    return agg.select(
        "run_id",
        F.col("last.epoch").cast("int").alias("last_epoch"),
        F.col("epochs_logged").cast("long"),
        F.col("last.loss").alias("final_loss"),
        F.col("last.train_accuracy").alias("final_train_accuracy"),
        F.col("last.dev_accuracy").alias("final_dev_accuracy"),
        F.col("last.elapsed_seconds").alias("total_seconds"),
        F.col("reach").isNotNull().alias("reached"),
        F.col("reach.epoch").cast("int").alias("reached_epoch"),
        F.col("reach.elapsed_seconds").alias("seconds_to_target"),
    )


RESULT_COLUMNS = (
    "run_id", "last_epoch", "epochs_logged", "final_loss", "final_train_accuracy",
    "final_dev_accuracy", "total_seconds", "reached", "reached_epoch",
)


def run_results(clean: DataFrame, runs: DataFrame) -> DataFrame:
    return run_summary(clean, runs).select(*RESULT_COLUMNS)


def best_runs(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment and metric, the leading run; ties go to the run submitted first."""
    joined = results.join(runs.select("run_id", "experiment", "submitted_at"), "run_id")
    metrics = [
        ("fastest", "total_seconds", 1.0),
        ("best_dev", "final_dev_accuracy", -1.0),
        ("lowest_loss", "final_loss", 1.0),
        ("best_train", "final_train_accuracy", -1.0),
    ]
    long = joined.select(
        "experiment",
        "run_id",
        "submitted_at",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"), F.lit(sign).alias("sign"))
                for name, col, sign in metrics
            ])
        ).alias("m"),
    ).select("experiment", "run_id", "submitted_at", "m.metric", "m.value", "m.sign")
    candidates = long.where(is_finite(F.col("value")))
    order = F.struct((F.col("sign") * F.col("value")).alias("k"), "submitted_at", "run_id")
    best = candidates.groupBy("experiment", "metric").agg(
        F.min_by(F.struct("run_id", "value"), order).alias("b")
    )
    return best.select("experiment", "metric", F.col("b.run_id").alias("run_id"), F.col("b.value").alias("value"))


def run_efficiency(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds per configured epoch and dev accuracy per second; null on a zero or null divisor."""
    joined = results.join(runs.select("run_id", "max_epochs"), "run_id", "left")
    return joined.select(
        "run_id",
        F.try_divide(F.col("total_seconds"), F.col("max_epochs").cast("double")).alias("seconds_per_epoch"),
        F.try_divide(F.col("final_dev_accuracy"), F.col("total_seconds")).alias("dev_per_second"),
    )


def timing_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.sum("epoch_seconds").alias("total_seconds"),
        F.avg("epoch_seconds").alias("mean_seconds"),
        F.min("epoch_seconds").alias("min_seconds"),
        F.max("epoch_seconds").alias("max_seconds"),
    )


def running_epoch_time(clean: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return clean.select("run_id", "epoch", "epoch_seconds", F.avg("epoch_seconds").over(w).alias("running_mean"))


def learning_curves(clean: DataFrame) -> DataFrame:
    """Long table of plotted series: accuracies in percent, loss, cumulative time."""
    series = F.array(
        F.struct(F.lit("train_accuracy").alias("metric"), (F.col("train_accuracy") * 100).alias("value")),
        F.struct(F.lit("dev_accuracy").alias("metric"), (F.col("dev_accuracy") * 100).alias("value")),
        F.struct(F.lit("loss").alias("metric"), F.col("loss").alias("value")),
        F.struct(F.lit("elapsed_seconds").alias("metric"), F.col("elapsed_seconds").alias("value")),
    )
    long = clean.select("run_id", "epoch", F.inline(series))
    return long.where((F.col("metric") != "dev_accuracy") | F.col("value").isNotNull())


def architecture_grid(clean: DataFrame, runs: DataFrame) -> DataFrame:
    grid = runs.where(F.col("experiment") == "arch_grid").select("run_id", "layer_sizes")
    summary = run_summary(clean, runs)
    return summary.join(grid, "run_id").select(
        "run_id",
        (F.size("layer_sizes") - 2).cast("int").alias("depth"),
        F.try_element_at("layer_sizes", F.lit(2)).cast("int").alias("width"),
        "reached",
        "reached_epoch",
        "seconds_to_target",
        F.col("final_dev_accuracy"),
    )


def normalise_mode(c: Column) -> Column:
    m = F.lower(F.trim(c))
    return F.when(m.isin("minibatch", "mini_batch"), F.lit("mini-batch")).otherwise(m)


def mode_comparison(clean: DataFrame, runs: DataFrame) -> DataFrame:
    compare = runs.where(F.col("experiment") == "mode_compare").select("run_id", normalise_mode(F.col("mode")).alias("mode"))
    summary = run_results(clean, runs).join(compare, "run_id")
    return summary.groupBy("mode").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("total_seconds").alias("mean_seconds"),
        F.avg("final_train_accuracy").alias("mean_train_accuracy"),
        F.avg("final_dev_accuracy").alias("mean_dev_accuracy"),
        F.avg(F.when(is_finite(F.col("final_loss")), F.col("final_loss"))).alias("mean_final_loss"),
    )


def best_checkpoint_epoch(clean: DataFrame) -> DataFrame:
    """Per run, the epoch with the best positive dev accuracy (earliest on ties), else the last."""
    positive = F.col("dev_accuracy") > 0
    agg = clean.groupBy("run_id").agg(
        F.max(F.when(positive, F.struct("dev_accuracy", (-F.col("epoch")).alias("neg_epoch")))).alias("best"),
        F.max(F.struct("epoch", "dev_accuracy")).alias("last"),
    )
    improved = F.col("best").isNotNull()
    return agg.select(
        "run_id",
        F.when(improved, -F.col("best.neg_epoch")).otherwise(F.col("last.epoch")).cast("int").alias("best_epoch"),
        F.when(improved, F.col("best.dev_accuracy")).otherwise(F.col("last.dev_accuracy")).alias("best_dev_accuracy"),
        improved.alias("improved"),
    )


def expected_learning_rates(runs: DataFrame) -> DataFrame:
    """(run_id, epoch, expected_lr) for every configured pass under the run's decay rule.

    Compounding decay divides the rate by 1 + 0.001k after each pass k, so pass e
    uses lr / prod_{k<e}(1 + 0.001k); the product is a running sum of logarithms
    over the run's passes. Step decay multiplies by 0.85 after passes 150, 300, ...
    """
    passes = runs.select(
        "run_id", "learning_rate", "decay",
        F.explode(F.sequence(F.lit(0), F.col("max_epochs") - 1)).alias("epoch"),
    )
    w = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    log_factor = F.coalesce(F.sum(F.log1p(F.col("epoch") * 0.001)).over(w), F.lit(0.0))
    steps = F.greatest(F.floor((F.col("epoch") - 1) / 150), F.lit(0))
    lr = F.col("learning_rate")
    expected = (
        F.when(F.col("decay") == "none", lr)
        .when(F.col("decay") == "compound", lr / F.exp(log_factor))
        .when(F.col("decay") == "step", lr * F.pow(F.lit(0.85), steps))
    )
    return passes.select("run_id", F.col("epoch").cast("int"), expected.alias("expected_lr"))


def learning_rate_schedule(runs: DataFrame, clean: DataFrame) -> DataFrame:
    expected = expected_learning_rates(runs)
    logged = clean.select("run_id", "epoch", F.col("learning_rate").alias("logged_lr"))
    joined = expected.join(logged, ["run_id", "epoch"], "left")
    diff = F.abs(F.col("expected_lr") - F.col("logged_lr"))
    scale = F.greatest(F.abs("expected_lr"), F.abs("logged_lr"))
    matches = F.when(F.col("logged_lr").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(diff <= F.lit(1e-9) * scale, F.lit(False))
    )
    return joined.select("run_id", "epoch", "expected_lr", "logged_lr", matches.alias("matches"))


def validate_run_spec(runs: DataFrame) -> DataFrame:
    """Each run's validity and the first failing check, in a fixed order."""
    sizes, acts = F.col("layer_sizes"), F.col("activations")
    n_layers = F.size(sizes)
    bad_layers = (n_layers < 2) | F.coalesce(F.exists(sizes, lambda s: s.isNull() | (s < 1)), F.lit(True))
    bad_count = F.size(acts) != n_layers - 1
    bad_name = F.coalesce(F.exists(acts, lambda a: a.isNull() | ~a.isin(*VALID_ACTIVATIONS)), F.lit(True))
    last = F.size(acts)
    softmax_hidden = F.exists(
        F.sequence(F.lit(1), F.greatest(last - 1, F.lit(1))),
        lambda i: (i < last) & (F.element_at(acts, i) == "softmax"),
    )
    bad_mode = ~F.coalesce(F.col("mode").isin(*VALID_MODES), F.lit(False))
    needs_batch = F.col("mode").isin("mini-batch", "stochastic")
    bad_batch = needs_batch & F.coalesce(F.col("batch_size") <= 0, F.lit(True))
    lr = F.col("learning_rate")
    bad_lr = ~F.coalesce((lr > 0) & ~F.isnan(lr) & (lr != float("inf")), F.lit(False))
    reason = (
        F.when(bad_layers, "layers")
        .when(bad_count, "activation_count")
        .when(bad_name, "activation_name")
        .when(softmax_hidden, "softmax_hidden")
        .when(bad_mode, "mode")
        .when(bad_batch, "batch_size")
        .when(bad_lr, "learning_rate")
    )
    return runs.select("run_id", reason.isNull().alias("valid"), reason.alias("reason"))


def restart_plan(runs: DataFrame, clean: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Valid runs that stopped before they were done, with where each can restart.

    `checkpoints` holds the (run_id, epoch) of complete checkpoints. A run is done when its
    last pass was logged or saved, or when it reached its target. Each input is reduced to one
    row per run before it is joined.
    """
    valid = validate_run_spec(runs).where("valid").select("run_id")
    passes = runs.join(valid, "run_id", "left_semi").select("run_id", "max_epochs")

    def per_run(epochs: DataFrame, latest: str, ended: str) -> DataFrame:
        at_end = F.col("epoch") == F.col("max_epochs") - 1
        return epochs.join(passes, "run_id").groupBy("run_id").agg(
            F.max("epoch").cast("int").alias(latest), F.bool_or(at_end).alias(ended)
        )

    reached = run_summary(clean, runs).where("reached").select("run_id")
    continued = runs.where(F.col("resumed_from") != F.col("run_id")).select(F.col("resumed_from").alias("run_id")).distinct()
    stopped = (
        passes.join(reached, "run_id", "left_anti")
        .join(per_run(clean, "last_epoch", "logged_end"), "run_id", "left")
        .join(per_run(checkpoints, "checkpoint_epoch", "saved_end"), "run_id", "left")
        .where(~F.coalesce("logged_end", F.lit(False)) & ~F.coalesce("saved_end", F.lit(False)))
        .join(continued.withColumn("continued", F.lit(True)), "run_id", "left")
    )
    next_epoch = F.coalesce(F.col("checkpoint_epoch") + 1, F.lit(0))
    repeated = F.greatest(F.coalesce(F.col("last_epoch") - next_epoch + 1, F.lit(0)), F.lit(0))
    return stopped.select(
        "run_id", "last_epoch", "checkpoint_epoch", next_epoch.alias("next_epoch"),
        repeated.alias("repeated_passes"), F.coalesce("continued", F.lit(False)).alias("continued"),
    )


def resume_chains(runs: DataFrame, clean: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Roots of restart chains, found by pointer doubling over parent links.

    A run's parent is its resumed_from when that run exists. Each round replaces a
    run's pointer by its pointer's pointer and keeps the smallest run id passed, so
    after r rounds a run sees 2^r steps up its chain: log2(chain length) joins. A
    run whose chain ends at a root (its own parent) takes that root; a run that
    enters a cycle takes the cycle's smallest id, which covers the cycle once the
    step count passes its length.
    """
    ids = runs.select("run_id")
    parents = runs.select("run_id", "resumed_from").join(
        ids.withColumnRenamed("run_id", "resumed_from"), "resumed_from", "left_semi"
    )
    ptr = ids.join(parents, "run_id", "left").select(
        "run_id",
        F.coalesce("resumed_from", "run_id").alias("ptr"),
        F.coalesce("resumed_from", "run_id").alias("low"),
    )
    ptr = ptr.select("run_id", "ptr", F.least("run_id", "low").alias("low"))
    n = ptr.count()
    rounds = 1
    while (1 << rounds) < 2 * max(n, 1) and rounds < max_rounds:
        rounds += 1
    checkpoint_every = 4
    for r in range(rounds):
        nxt = ptr.alias("a").join(ptr.alias("b"), F.col("a.ptr") == F.col("b.run_id")).select(
            F.col("a.run_id").alias("run_id"),
            F.col("b.ptr").alias("ptr"),
            F.least(F.col("a.low"), F.col("b.low")).alias("low"),
        )
        ptr = nxt.checkpoint() if (r + 1) % checkpoint_every == 0 else nxt
    # ptr now lies on the run's terminal root or cycle; that node's low is the root.
    root_of = ptr.alias("a").join(ptr.alias("b"), F.col("a.ptr") == F.col("b.run_id")).select(
        F.col("a.run_id").alias("run_id"), F.col("b.low").alias("root_run_id")
    )
    members = root_of.join(runs.select("run_id", "submitted_at"), "run_id")
    logged = clean.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    with_logs = members.join(logged, "run_id", "left")
    return with_logs.groupBy("root_run_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct("submitted_at", "run_id")).alias("last"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("epochs_logged"),
    ).select("root_run_id", F.col("runs").cast("long"), F.col("last.run_id").alias("last_run_id"), "epochs_logged")
