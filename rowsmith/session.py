"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings this library is tuned for; a caller's session keeps its own values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "rowsmith") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's session."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by spark.checkpoint.dir.

    When the session names none and runs in local mode, a fresh private folder is
    made and set; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for a table written by a job."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table of their own under the shared work folder, read back from it.

    An aggregate that is joined to the rows it was made from is written first: adaptive execution
    splits a hot key only where a join reads both sides straight from their shuffles.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df, spark: SparkSession | None = None):
    """Round-robin a DataFrame whose scan yields fewer tasks than the cluster has cores.

    Large inputs have far more file splits than cores and pass through unchanged; a
    small file with few row groups would otherwise leave most cores idle through
    every CPU-heavy stage that follows.
    """
    spark = spark or df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern that hold a completely written table, in any file system Spark reads."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(pattern.rstrip("/") + "/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def input_version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a file below `path` is added, removed or written anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


_MATERIALISED: dict = {}


def _materialised_key(spark: SparkSession, key: tuple) -> tuple:
    name, tables_dir, *rest = key
    return (spark.sparkContext.applicationId, name, tables_dir, input_version(spark, f"{tables_dir}/digit_rows.parquet"), *rest)


def materialise(spark: SparkSession, key: tuple, build) -> DataFrame:
    """Write a table derived from the digit rows once per application and input, then scan it.

    `key` holds the table's name, the folder of its input and its parameters. Later jobs of the
    same application read the written table instead of recomputing its lineage, until the
    input's files change; the write also cuts the lineage for recovery.
    """
    full = _materialised_key(spark, key)
    path = _MATERIALISED.get(full)
    if path is None:
        path = work_path(spark, key[0])
        build().write.mode("errorifexists").parquet(path)
        _MATERIALISED[full] = path
    return spark.read.parquet(path)


def is_materialised(spark: SparkSession, key: tuple) -> bool:
    """Whether this application has already written the table named by `key` from the present input."""
    return _materialised_key(spark, key) in _MATERIALISED


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of the session's cluster.

    Once per Spark application, the driver zips the package into a temporary folder of
    its own and adds it with addPyFile, which sends it to the executors. Clusters that
    install the package on their executors pay one small file per application.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="rowsmith-"), "rowsmith.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
