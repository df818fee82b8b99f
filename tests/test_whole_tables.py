"""Folder tables, late files, keys below other keys, and images whose latest answer failed."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from glint.operators import labels as L
from glint.plans import jobs, labelling
from glint.sources import objectstore

COPIED = ("upload_events", "texts", "opinion_words", "stored_objects")


@pytest.fixture(scope="module")
def folders(spark, sf_dir) -> str:
    """The tables as Spark writes them: folders of files whose rows are in no order."""
    root = tempfile.mkdtemp(prefix="glint-folders-")
    for name in COPIED:
        table = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        table.repartition(12, F.xxhash64(table.columns[0])).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [jobs.sentiment_stream, jobs.resize_uploads_stream])
def test_streams_read_folders_like_files(spark, sf_dir, folders, job):
    want = sorted(map(tuple, job(spark, sf_dir).collect()), key=repr)
    assert want
    assert sorted(map(tuple, job(spark, folders).collect()), key=repr) == want


def test_a_key_and_a_longer_one_below_it_are_both_stored(spark):
    root = tempfile.mkdtemp(prefix="glint-store-")
    keys = ["a", "a/b.png", "a/b.png/", "/", "x" * 450]
    rows = spark.createDataFrame([("b", k, k.encode(), "t") for k in keys], "bucket string, key string, content binary, content_type string")
    assert all(r.written for r in objectstore.write_objects(rows, root).collect())
    found = objectstore.read_objects(objectstore.list_objects(spark, root, "b"), root).collect()
    assert {r.key: bytes(r.content) for r in found} == {k: k.encode() for k in keys}


def test_an_image_whose_latest_answer_failed_keeps_no_labels(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    labels = [("Cat", 90.0, [], [])]
    rows = [
        (1, "b", "x.png", day, "v", labels, None),
        (2, "b", "x.png", day + dt.timedelta(1), "v", None, "Throttled"),
        (3, "b", "y.png", day, "v", None, "Throttled"),
        (4, "b", "y.png", day + dt.timedelta(1), "v", labels, None),
    ]
    kind = "array<struct<name:string,confidence:float,parents:array<string>,categories:array<string>>>"
    schema = f"response_id long, bucket string, key string, requested_at timestamp, model_version string, labels {kind}, error string"
    answers = spark.createDataFrame(rows, schema)
    assert [r.image for r in L.kept_labels_per_image(answers).collect()] == ["y.png"]
    assert [r.image for r in L.build_label_records(L.image_outcomes(answers)).collect()] == ["y.png"]


def test_failure_report_reads_no_labels(spark, sf_dir):
    plan = labelling.split_label_failures(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "labels" not in plan.split("ReadSchema")[-1]
