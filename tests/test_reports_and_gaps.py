"""Object reports on a few made images, daily key counts, and the supplied models' answers checked one by one."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import os
import re

import numpy as np
import onnxruntime
import pytest

from glint.operators import models
from glint.plans import jobs, storage
from test_supplied_models import png

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
OBJECTS = "bucket string, key string, size long, modified_at timestamp, etag string, content_type string, content binary"
LABELS = "array<struct<name: string, confidence: float, parents: array<string>, categories: array<string>>>"


def picture(width: int, height: int, shade: int = 90) -> bytes:
    return png(np.random.default_rng(shade).integers(0, 256, (height, width, 3), dtype=np.uint8))


@pytest.fixture(scope="module")
def root(spark, sf_dir, tmp_path_factory) -> str:
    """Objects made up for the test, with the models and answers they need."""
    path = str(tmp_path_factory.mktemp("made"))
    inbox, thumbs, later = "photo-inbox-east", "photo-thumbs-east", DAY + dt.timedelta(1)
    rows = [
        (inbox, "done.png", picture(40, 20), DAY), (thumbs, "done.png", picture(300, 300), later),
        (inbox, "stale.png", picture(400, 300), later), (thumbs, "stale.png", picture(300, 300), DAY),
        (inbox, "new.png", picture(10, 700), DAY), (inbox, "copy.PNG", picture(10, 700), DAY),
        (inbox, "broken.png", picture(9, 9)[:-4], DAY), (thumbs, "broken.png", picture(300, 300), DAY),
        (thumbs, "orphan.png", picture(30, 300), DAY), (inbox, "note.jpg", b"a note", DAY),
    ]
    full = [(b, k, len(c), at, f'"{hashlib.md5(c).hexdigest()}"', None, bytearray(c)) for b, k, c, at in rows]
    spark.createDataFrame(full, OBJECTS).write.parquet(f"{path}/stored_objects.parquet")
    os.symlink(f"{sf_dir}/model_files.parquet", f"{path}/model_files.parquet")
    cat = [("Cat", 90.0, [], []), ("Cat", 95.0, [], []), (None, 99.0, [], []), ("Dog", 71.0, [], []), ("Low", 60.0, [], [])]
    answers = [
        (1, inbox, "done.png", later, "v", cat, None), (2, inbox, "stale.png", DAY, "v", cat, None),
        (3, inbox, "note.jpg", later, "v", None, "InvalidImageFormat"), (4, inbox, "copy.PNG", later, "v", [], None),
    ]
    schema = f"response_id long, bucket string, key string, requested_at timestamp, model_version string, labels {LABELS}, error string"
    spark.createDataFrame(answers, schema).write.parquet(f"{path}/label_responses.parquet")
    return path


def test_resize_backlog_and_verification(spark, root):
    assert {(r.key, r.reason) for r in storage.resize_backlog(spark, root).collect()} == {
        ("stale.png", "stale"), ("new.png", "no_thumbnail"), ("copy.PNG", "no_thumbnail"),
    }
    got = {tuple(r) for r in storage.resize_output_verification(spark, root).collect()}
    assert got == {
        ("done.png", "PNG", 300, 300, "PNG", True), ("stale.png", "PNG", 300, 300, "PNG", True),
        ("broken.png", "PNG", 300, 300, None, False), ("orphan.png", "PNG", 30, 300, None, False),
    }


def test_image_dimensions(spark, root):
    row = storage.image_dimension_profile(spark, root).collect()
    sizes = [(40, 20), (400, 300), (10, 700), (10, 700), (9, 9)]
    mean = sum(w * h for w, h in sizes) / 5 / 1e6
    assert [tuple(r) for r in row] == [("PNG", 5, 9, 400, 9, 700, pytest.approx(mean), 1, 4)]


def model_labels(spark, root: str, content: bytes) -> dict[str, float]:
    """The model's own answer, from cells averaged here."""
    model = models.load_model(spark.read.parquet(f"{root}/model_files.parquet"), "scene-labels")
    import zlib

    at, parts = 8, {}
    while at < len(content):
        size = int.from_bytes(content[at : at + 4], "big")
        parts[content[at + 4 : at + 8]] = content[at + 8 : at + 8 + size]
        at += 12 + size
    width, height = (int.from_bytes(parts[b"IHDR"][i : i + 4], "big") for i in (0, 4))
    lines = np.frombuffer(zlib.decompress(parts[b"IDAT"]), np.uint8).reshape(height, -1)[:, 1:]
    pixels = lines.reshape(height, width, 3).repeat(16, axis=0).repeat(16, axis=1).astype(float)
    cells = pixels.reshape(16, height, 16, width, 3).mean(axis=(1, 3))[None].astype(np.float32)
    return dict(zip(model.outputs, 100 * onnxruntime.InferenceSession(model.content).run(None, {"image": cells})[0][0]))


def test_gaps_are_filled_once_by_the_model(spark, root, tmp_path, monkeypatch):
    table = str(tmp_path / "answers")
    got = collections.defaultdict(list)
    for r in jobs.fill_label_gaps(spark, root, table=table, out=str(tmp_path / "out")).collect():
        got[r.image].append(tuple(r)[1:])
    assert got["done.png"] == [("Cat", 95.0, "answer", None), ("Dog", 71.0, "answer", None)]
    assert got["copy.PNG"] == [(None, None, "answer", None)]
    assert got["note.jpg"] == [(None, None, "model", "InvalidImageFormat")]
    assert got["broken.png"] == [(None, None, "model", "ImageDecodeError")]
    for key, content in (("stale.png", picture(400, 300)), ("new.png", picture(10, 700))):
        scores = model_labels(spark, root, content)
        want = sorted((-c, name) for name, c in scores.items() if c >= 70)[:10]
        assert [r[0] for r in got[key]] == ([name for _, name in want] or [None])
        assert all(r[1] == pytest.approx(scores[r[0]], abs=1e-3) for r in got[key] if r[0])
    assert {r.key for r in spark.read.parquet(str(tmp_path / "out/failed")).collect()} == {"note.jpg", "broken.png"}

    monkeypatch.setattr(models, "image_answers", None)  # a second run doesn't need the model
    again = collections.defaultdict(list)
    for r in jobs.fill_label_gaps(spark, root, table=table).collect():
        again[r.image].append(tuple(r)[1:])
    assert again == got


def test_posts_get_the_models_scores(spark, sf_dir):
    model = models.load_model(spark.read.parquet(f"{sf_dir}/model_files.parquet"), "post-sentiment")
    run = onnxruntime.InferenceSession(model.content)
    posts = {r.text_id: r.tweet for r in spark.read.parquet(f"{sf_dir}/texts.parquet").collect() if r.tweet and r.tweet.strip()}
    rows = jobs.detect_sentiment_pretrained(spark, sf_dir).collect()
    assert sorted(r.text_id for r in rows) == sorted(posts)
    for r in rows[:50]:
        words = re.findall(r"[^\W\d_]+", posts[r.text_id].lower())
        scores = run.run(None, {"counts": np.array([[words.count(w) for w in model.vocabulary]], np.float32)})[0][0]
        assert [r[c.lower()] for c in model.outputs] == pytest.approx(list(scores), abs=1e-6)
