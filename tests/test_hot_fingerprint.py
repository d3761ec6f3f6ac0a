"""One fingerprint on most rows: the joins back to its group are split over several tasks."""

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import flags

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_partitions(spark):
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in SETTINGS:
        spark.conf.unset(name)


@pytest.fixture
def hot_rows(spark, tmp_path):
    """40,000 rows, nine tenths of them with one image and two labels."""
    i = F.col("id")
    image = F.when(i % 10 != 0, F.array(F.lit(1.0), F.lit(2.0))).otherwise(F.array(i.cast("double"), F.lit(0.0)))
    label = F.when(i == 1, 4.0).otherwise(3.0)
    rows = spark.range(0, 40_000, 1, 8).select(i.alias("row_id"), label.alias("label"), image.alias("features"))
    rows.write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


@pytest.mark.parametrize("job, found", [(flags.label_conflict_rows, 36_000), (flags.reject_flags, 40_000)])
def test_hot_fingerprint_is_split(hot_rows, small_partitions, job, found):
    rows = job(hot_rows)
    assert len(rows.collect()) == found
    assert "skew=true" in rows._jdf.queryExecution().toString()


def test_hot_duplicates_are_split(hot_rows, small_partitions):
    rows = flags.feature_duplicates(hot_rows.where("row_id != 1"))
    assert {r["first_row_id"] for r in rows.collect()} == {2}
    assert rows.count() == 35_998
    assert "skew=true" in rows._jdf.queryExecution().toString()
