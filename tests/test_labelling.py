"""Predicted labels cover exactly the intact images without a usable label."""

import os

import duckdb
import pytest

from rowsmith.plans import models
from rowsmith.plans.oracles import FLAGGED_ROWS


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return models.label_unlabelled_rows(spark, os.path.join(data_dir, "sf0.01")).collect()


def test_intact_unlabelled_images_are_labelled(labelled, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW digit_rows AS SELECT * FROM read_parquet('{data_dir}/sf0.01/digit_rows.parquet')")
    want = con.execute(f"""
        WITH {FLAGGED_ROWS}
        SELECT f.row_id, d.label_text, f.f FROM flagged f JOIN digit_rows d USING (row_id)
        WHERE bad_label AND NOT out_of_range AND len(list_filter(f.f, lambda x: x IS NULL)) = 0
    """).fetchall()
    assert {(r["row_id"], r["label_text"]) for r in labelled} == {(i, t) for i, t, _ in want}
    assert len(labelled) == len(want) > 0
    predicted = {r["row_id"]: r["prediction"] for r in labelled}
    by_pixels = {}
    for row_id, _, pixels in want:
        by_pixels.setdefault(tuple(pixels), set()).add(predicted[row_id])
    assert all(len(p) == 1 for p in by_pixels.values())


def test_one_model_labels_all(labelled):
    assert len({(r["run_id"], r["epoch"]) for r in labelled}) == 1
    assert all(0 <= r["prediction"] <= 9 and 0.1 <= r["score"] <= 1 for r in labelled)
