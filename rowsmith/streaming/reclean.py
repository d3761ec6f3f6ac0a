"""Keep the reject-cleaned digit table current while raw lines keep arriving.

Raw line files land in a folder. A Structured Streaming query reads them, parses
each line and folds it into one state row per pixel fingerprint: the smallest and
largest non-missing label, the group's first row (row id, own flag, label) and the
group's pixels. The fold is min/max, so it is associative and order-free: the
state after any set of increments is the fingerprint aggregate that the batch
cleaner computes over everything received, and a group's verdict (kept when it has
no label conflict and its first row has no flag of its own) is exactly the batch
verdict. A late row can take over as first row, or turn a group into a conflict
group, so earlier kept rows can leave the table; rejected rows return only when a
new clean first row arrives.

Each micro-batch emits only the groups it touched (update mode) and writes them as
one change folder keyed by batch id. A replayed batch rewrites its own folder, so
the sink is idempotent, and the streaming checkpoint makes a restarted query go on
after the last finished increment. Every `compact_every` batches the change folders
are folded into a new base snapshot, so readers scan one base plus a short tail.

Scale. The state lives in the RocksDB state store, partitioned by fingerprint over
spark.sql.shuffle.partitions (fixed at the query's first start, so choose it for
the final table size). A fingerprint holding a third of all rows is still one
state row; its rows are combined map-side before the state shuffle. Change folders
hold only touched groups, and rejected groups carry no pixels.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators import flags, parse
from rowsmith.session import ensure_checkpoint_dir, finished_tables
from rowsmith.sources.tables import DIGIT_ROWS_SCHEMA
from rowsmith.spec import DEFAULT_SPEC, TableSpec

_BATCH = re.compile(r"^batch=(\d+)$")
_BASE = re.compile(r"^base=(\d+)$")

# State store settings used when the session names none: RocksDB keeps state on
# executor disk instead of the JVM heap, and changelog checkpointing uploads only
# the keys a batch changed.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def raw_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw line records from Parquet files landing in a folder."""
    reader = spark.readStream.schema(DIGIT_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def fingerprint_state(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Fold well-formed lines into one row per fingerprint (a streaming aggregate).

    The fingerprint is kept as its 32 raw bytes to halve the state key. All rows of
    a group share their pixels, so any one of them gives the group's features.
    """
    rows = flags.with_row_flags(parse.parse_digit_rows(raw, spec), spec).select(
        F.unhex(flags.fingerprint()).alias("fp"),
        "row_id",
        "label",
        "features",
        (F.col("missing") | F.col("out_of_range") | F.col("bad_label")).alias("own_flag"),
    )
    return rows.groupBy("fp").agg(
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.min(F.struct("row_id", "own_flag", "label")).alias("first"),
        F.any_value("features").alias("features"),
    )


def group_records(groups: DataFrame, batch_id: int) -> DataFrame:
    """Change records of touched groups: kept ones carry their row, others are tombstones."""
    kept = ~flags.is_conflict() & ~F.col("first.own_flag")
    return groups.select(
        "fp",
        F.lit(batch_id).cast("long").alias("batch_id"),
        kept.alias("kept"),
        F.col("first.row_id").alias("row_id"),
        F.col("first.label").cast("int").alias("label"),
        F.when(kept, F.col("features")).alias("features"),
    )


def _complete(spark: SparkSession, root: str, pattern: re.Pattern) -> list[int]:
    """Numbers of the finished folders under root, ascending."""
    names = (path.rsplit("/", 1)[1] for path in finished_tables(spark, f"{root}/*"))
    return sorted(int(m.group(1)) for m in map(pattern.match, names) if m)


def _batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, "changes", f"batch={batch_id:09d}")


def _base_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, "bases", f"base={batch_id:09d}")


def _records(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, list[DataFrame]]:
    """The newest finished base snapshot and the change folders written after it."""
    bases = _complete(spark, os.path.join(table_dir, "bases"), _BASE)
    base_id = bases[-1] if bases else -1
    base = spark.read.parquet(_base_path(table_dir, base_id)) if bases else None
    tail = [
        spark.read.parquet(_batch_path(table_dir, b))
        for b in _complete(spark, os.path.join(table_dir, "changes"), _BATCH)
        if b > base_id
    ]
    return base, tail


def _current_records(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Kept records (fp, batch_id, kept, row_id, label, features) of the current table.

    The newest change of a fingerprint wins. Base rows whose fingerprint changed
    since the base was written are removed with an anti join on the narrow set of
    changed keys, which adaptive execution broadcasts when the tail is small.
    """
    base, tail = _records(spark, table_dir)
    if not tail:
        return base
    changes = tail[0]
    for more in tail[1:]:
        changes = changes.unionByName(more)
    latest = changes.groupBy("fp").agg(F.max_by(F.struct(*changes.columns), "batch_id").alias("r")).select("r.*")
    fresh = latest.where("kept")
    if base is None:
        return fresh
    return base.join(latest.select("fp"), "fp", "left_anti").unionByName(fresh)


def read_cleaned(spark: SparkSession, table_dir: str, columns=("row_id", "label", "features")) -> DataFrame:
    """The cleaned table as of the last finished increment."""
    current = _current_records(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no finished increment under {table_dir}")
    return current.select(*columns)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Fold the change folders into a new base snapshot named after the newest batch."""
    done = _complete(spark, os.path.join(table_dir, "changes"), _BATCH)
    bases = _complete(spark, os.path.join(table_dir, "bases"), _BASE)
    if not done or (bases and bases[-1] >= done[-1]):
        return
    current = _current_records(spark, table_dir)
    current.write.mode("overwrite").parquet(_base_path(table_dir, done[-1]))


def _upsert_batch(table_dir: str, compact_every: int):
    def write(groups: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        group_records(groups, batch_id).write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(groups.sparkSession, table_dir)

    return write


def _ensure_state_store(spark: SparkSession) -> None:
    for key, value in STATE_STORE_CONF.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


def start_reclean(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 10,
    spec: TableSpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Start the stream that keeps `table_dir` equal to reject cleaning of all landed lines.

    `checkpoint` defaults to a folder inside table_dir's owner checkpoint area: a
    fixed path under the shared work folder named after the table, so a restart
    finds it. With available_now the query processes what has landed and stops;
    otherwise it runs on a processing-time trigger.
    """
    _ensure_state_store(spark)
    if checkpoint is None:
        checkpoint = os.path.join(table_dir, "_stream_checkpoint")
    ensure_checkpoint_dir(spark)
    writer = (
        fingerprint_state(raw_line_stream(spark, landing_dir), spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(table_dir, compact_every))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_increment(spark: SparkSession, landing_dir: str, table_dir: str, **kwargs) -> DataFrame:
    """Process every line landed so far (resuming after the last finished increment)."""
    query = start_reclean(spark, landing_dir, table_dir, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_cleaned(spark, table_dir)
