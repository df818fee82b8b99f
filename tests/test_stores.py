"""Object stores and object tables: listings in rounds, replaced and unreadable objects, lasting types, few files read."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glint.operators import objects as O
from glint.operators import thumbnails
from glint.operators.events import NOTIFICATION_SCHEMA
from glint.sources import objectstore
from glint.streaming import resize
from glint.streaming.resize import run_resize_stream
from test_supplied_models import png

OBJECTS = "bucket string, key string, content binary, content_type string"
NOTE = (
    '{"Records":[{"eventTime":"2026-03-01T00:00:00.000Z","eventName":"ObjectCreated:Put",'
    '"s3":{"bucket":{"name":"photo-inbox-east"},"object":{"key":"%s"}}}]}'
)


def store(spark, root: str, rows: list[tuple]) -> None:
    made = f"{root}-manifest-{len(glob.glob(f'{root}-manifest-*'))}"
    objectstore.write_objects(spark.createDataFrame(rows, OBJECTS), root).write.parquet(made)
    objectstore.record_types(spark.read.parquet(made), root)


def notifications(spark, keys: list[str]):
    rows = [(i, dt.datetime(2026, 3, 1), NOTE % k) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, NOTIFICATION_SCHEMA)


def test_listing_in_rounds_finds_every_object(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(objectstore, "ENTRIES_PER_TASK", 3)
    keys = [f"flat{i}" for i in range(300)] + [f"one/prefix/{i % 7}/{i}/x" for i in range(100)] + ["a/" * 12 + "deep"]
    root = str(tmp_path / "store")
    store(spark, root, [("b", k, k.encode(), None) for k in keys])
    assert sorted(r.key for r in objectstore.list_objects(spark, root, "b").collect()) == sorted(keys)
    assert objectstore.list_objects(spark, root, "none").count() == 0


def test_objects_replaced_after_the_listing_stay(spark, tmp_path):
    root = str(tmp_path / "store")
    store(spark, root, [("b", k, b"old", None) for k in ("kept", "gone", "missing")])
    listing = objectstore.list_objects(spark, root, "b").checkpoint()
    os.remove(objectstore._object_path(root, "b", "missing"))
    store(spark, root, [("b", "kept", b"new", None)])
    got = {r.key: (r.deleted, r.replaced) for r in objectstore.delete_objects(listing, root).collect()}
    assert got == {"kept": (False, True), "gone": (True, False), "missing": (True, False)}
    left = objectstore.read_objects(objectstore.list_objects(spark, root, "b"), root).collect()
    assert [(r.key, bytes(r.content)) for r in left] == [("kept", b"new")]


def test_unreadable_objects_fail_alone_and_types_last(spark, tmp_path):
    root, image = str(tmp_path / "store"), bytearray(png(np.full((5, 7, 3), 40, np.uint8)))
    store(spark, root, [("photo-inbox-east", "a.png", image, "image/png"), ("photo-inbox-east", "b.png", image, "image/x-png")])
    os.makedirs(objectstore._object_path(root, "photo-inbox-east", "folder.png"))  # in the place of an object's file
    first = notifications(spark, ["a.png", "folder.png", "none.png"])
    thumbnails.resize_object_store(spark, first, root, str(tmp_path / "one"))
    failed = {r.key: (r.status, r.error) for r in spark.read.parquet(str(tmp_path / "one/failed")).collect()}
    assert failed["none.png"] == ("missing", "missing")
    assert failed["folder.png"][0] == "unreadable" and failed["folder.png"][1] and len(failed) == 2
    held = thumbnails.resize_object_store(spark, notifications(spark, ["b.png"]), root, str(tmp_path / "two")).collect()
    assert sorted((r.key, r.content_type) for r in held) == [("a.png", "image/png"), ("b.png", "image/x-png")]


@pytest.fixture(scope="module")
def object_files(spark, sf_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("objects") / "stored_objects.parquet")
    spark.read.parquet(f"{sf_dir}/stored_objects.parquet").repartitionByRange(12, "key").write.parquet(path)
    return path


def test_only_files_with_wanted_keys_are_read(spark, object_files, monkeypatch):
    objects = spark.read.parquet(object_files)
    uploads = {r.key: bytes(r.content) for r in O.in_bucket(objects, O.UPLOAD_BUCKET).collect()}
    some = sorted(uploads)[:3]
    found, missing = O.named_objects(spark.createDataFrame([(k,) for k in [*some, some[0], "no such key"]], "key string"), objects, ["content"])
    assert {r.key: bytes(r.content) for r in found.collect()} == {k: uploads[k] for k in some}
    assert [r.key for r in missing.collect()] == ["no such key"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        few, _ = O.named_objects(spark.createDataFrame([(some[0],)], "key string"), objects, ["content"])
        few.collect()
        leaves = few._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
        assert [m.apply("numFiles").value() for m in metrics if m.contains("numFiles")] == [1]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

    monkeypatch.setattr(O, "KEYS_AT_ONCE", 20)
    monkeypatch.setattr(O, "FILES_BY_NAME", 2)
    keys = O.in_bucket(objects, O.UPLOAD_BUCKET).select("key")
    found, missing = O.named_objects(keys, objects, ["content"])
    assert {r.key: bytes(r.content) for r in found.collect()} == uploads and missing.isEmpty()
    assert found.count() == len(uploads)


def test_resize_stream_goes_on_after_a_restart(spark, sf_dir, object_files, tmp_path):
    events = spark.read.parquet(f"{sf_dir}/upload_events.parquet").repartition(2, "event_id")
    events.write.parquet(str(tmp_path / "parts"))
    inbox, out, made = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "store")
    inbox.mkdir()
    runs = []
    for part in sorted(glob.glob(str(tmp_path / "parts/part-*"))):
        shutil.copy(part, inbox)
        stream = spark.readStream.schema(NOTIFICATION_SCHEMA).parquet(str(inbox))
        done = run_resize_stream(spark, stream, lambda: spark.read.parquet(object_files), made, out)
        runs.append({r.key: tuple(r)[1:] for r in done.collect()})
    whole = thumbnails.run_resize(spark, thumbnails.uploaded_keys(events), spark.read.parquet(object_files), made, str(tmp_path / "batch"))
    assert len(runs[0]) < len(runs[1]) and runs[1] == {r.key: tuple(r)[1:] for r in whole.collect()}


def test_key_index_follows_the_object_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "objects of today")

    def add(*keys: str, mode: str = "append") -> None:
        rows = [("photo-inbox-east", k, bytearray(b"x"), None) for k in keys]
        spark.createDataFrame(rows, OBJECTS).coalesce(1).write.mode(mode).parquet(table)

    def found(*keys: str) -> set[str]:
        wanted = spark.createDataFrame([(k,) for k in keys], "key string")
        rows, missing = O.named_objects(wanted, *(lambda objects, known: (objects, ["content"], known))(*index.find(wanted)))
        got = [r.key for r in rows.collect()]
        assert len(got) == len(set(got)) and {r.key for r in missing.collect()} == set(keys) - set(got)
        return set(got)

    monkeypatch.setattr(resize, "MOST_ADDITIONS", 2)
    add("a", "b")
    index = resize.KeyIndex(spark, lambda: spark.read.parquet(table))
    assert found("a", "c") == {"a"}
    first = index.path
    add("c")
    assert found("a", "c", "d") == {"a", "c"} and index.path == first
    add("d")
    assert found("a", "c", "d") == {"a", "c", "d"} and index.path != first
    add("a", "e", mode="overwrite")
    assert found("a", "c", "e") == {"a", "e"}


def test_objects_are_fetched_and_resized_by_many_tasks(spark, tmp_path):
    root = str(tmp_path / "store")
    store(spark, root, [("photo-inbox-east", "a.png", b"none", None)])
    thumbnails.resize_object_store(spark, notifications(spark, [f"{i}.png" for i in range(400)]), root, str(tmp_path / "run"))
    parts = spark.read.parquet(str(tmp_path / "run/results")).groupBy(F.input_file_name()).count().collect()
    assert len(parts) >= 8 and max(r["count"] for r in parts) <= 100


def test_writing_copies_one_object_at_a_time():
    size = 1 << 20
    batch = pa.RecordBatch.from_pydict({"key": [str(i) for i in range(30)], "content": [bytes(size)] * 30})
    tracemalloc.start()
    assert [(r["key"], len(r["content"])) for r in objectstore._rows(batch)] == [(str(i), size) for i in range(30)]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * size
