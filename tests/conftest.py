import os

import pytest

from rowsmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, named by the environment."""
    return os.environ["TEST_DATA_DIR"]


def raw_table(spark, rows, width):
    """Raw line table from (row_id, label_text, cells) tuples; other columns filled in."""
    from rowsmith.sources.tables import DIGIT_ROWS_SCHEMA
    import datetime

    ts = datetime.datetime(2025, 1, 1)
    data = [(rid, 1, i + 1, None, label, cells, ts) for i, (rid, label, cells) in enumerate(rows)]
    return spark.createDataFrame(data, DIGIT_ROWS_SCHEMA)
