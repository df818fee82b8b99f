"""Jobs that run a supplied model, and the codec on large, small and incomplete images."""

from __future__ import annotations

import datetime as dt
import re
import struct
import zlib

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck_for
from glint.operators import models, sentiment, thumbnails
from glint.plans import jobs, storage, texts
from glint.sources import objectstore


def png(pixels: np.ndarray) -> bytes:
    """An RGB or grey PNG file."""
    h, w = pixels.shape[:2]
    rows = np.hstack([np.zeros((h, 1), np.uint8), pixels.reshape(h, -1)]).tobytes()
    parts = [(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2 if pixels.ndim == 3 else 0, 0, 0, 0)), (b"IDAT", zlib.compress(rows, 1)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in parts
    )


# A complete GIF of one pixel.
GIF = bytes.fromhex("47494638396101000100800000ff0000ffffff2c00000000010001000002024401003b")


def statuses(spark, files: dict[str, bytes]) -> dict[str, str]:
    rows = spark.createDataFrame([(k, bytearray(v), None) for k, v in files.items()], "key string, content binary, content_type string")
    return {r.key: r.status for r in thumbnails.thumbnails_of(spark, rows).collect()}


def test_files_without_their_end_are_not_resized(spark):
    whole = png(np.full((20, 30, 3), 90, np.uint8))
    files = {"png": whole, "gif": GIF, "png-chunk": whole[:-12], "png-byte": whole[:-1], "gif-byte": GIF[:-1], "empty": b""}
    got = statuses(spark, files)
    assert {k for k, v in got.items() if v == "resized"} == {"png", "gif"}


def test_model_labels_are_cut_and_failures_reported(spark, sf_dir):
    every = {}
    for r in jobs.detect_labels_pretrained(spark, sf_dir).collect():
        every.setdefault(r.key, []).append((-r.confidence, r.label))
    formats = {r.key: r.format for r in storage.resize_stored_images(spark, sf_dir).collect()}
    want = set()
    for key, fmt in formats.items():
        if not key.lower().endswith((".jpg", ".jpeg", ".png")):
            continue
        if fmt in ("JPEG", "PNG"):
            want |= {(key, label) for c, label in sorted(every[key])[:10] if -c >= 70}
        else:
            want.add((key, None))
    got = jobs.label_images_by_model(spark, sf_dir).collect()
    assert {(r.image, r.label) for r in got} == want and len(got) == len(want)
    assert all((r.label is None) == (r.error in ("InvalidImageFormat", "ImageDecodeError")) for r in got)


def test_model_scores_whole_posts(spark, sf_dir, tmp_path):
    content, outputs, words = duck_for(sf_dir).execute(
        f"SELECT content, outputs, vocabulary FROM '{sf_dir}/model_files.parquet' WHERE model = 'post-sentiment'"
    ).fetchone()
    model = onnxruntime.InferenceSession(content)
    got = jobs.analyze_texts_by_model(spark, sf_dir, out=str(tmp_path)).collect()
    posts = spark.read.parquet(f"{sf_dir}/texts.parquet").collect()
    assert len(got) == sum(bool(r.tweet and r.tweet.strip()) for r in posts)
    for r in got[:300]:
        found = re.findall(r"[^\W\d_]+", r.tweet.lower())
        counts = np.array([[found.count(w) for w in words]], np.float32)
        scores = dict(zip(outputs, model.run(None, {"counts": counts})[0][0]))
        assert [r.positive, r.negative, r.neutral, r.mixed] == pytest.approx(
            [scores[c] for c in ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")], abs=1e-6
        )
        assert scores[r.sentiment] == max(scores.values())
    assert spark.read.json(f"{tmp_path}/records").count() == len(got)
    assert spark.read.parquet(f"{tmp_path}/failures").count() == len(posts) - len(got)


def test_named_uploads_are_fetched_resized_and_read_back(spark, tmp_path):
    image = bytearray(png(np.full((5, 7, 3), 40, np.uint8)))
    stored = [("a", image, "image/png"), ("a/b c.png", image, None), ("broken.png", image[:-1], "image/png"), ("unnamed.png", image, None)]
    rows = spark.createDataFrame([("photo-inbox-east", *r) for r in stored], "bucket string, key string, content binary, content_type string")
    store = str(tmp_path / "store")
    objectstore.write_objects(rows, store).write.parquet(str(tmp_path / "manifest"))
    objectstore.record_types(spark.read.parquet(str(tmp_path / "manifest")), store)
    note = '{"Records":[{"eventTime":"2026-03-01T00:00:00.000Z","eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"photo-inbox-east"},"object":{"key":"%s"}}}]}'
    events = [(i, note % k) for i, k in enumerate(["a", "a", "a/b+c.png", "broken.png", "gone.png"])] + [(9, None), (10, "{")]
    events = spark.createDataFrame(events, "event_id long, payload string").selectExpr("event_id", "timestamp'2026-03-01' AS received_at", "payload")
    for run in ("one", "two"):
        got = thumbnails.resize_object_store(spark, events, store, str(tmp_path / run))
        assert sorted(map(tuple, got.collect())) == [("a", "image/png", "PNG", 300, 300), ("a/b c.png", None, "PNG", 300, 300)]
        failed = {r.key: r.status for r in spark.read.parquet(str(tmp_path / run / "failed")).collect()}
        assert failed == {"broken.png": "undecodable", "gone.png": "missing"}


def test_models_above_the_size_bound_are_refused(spark):
    files = spark.createDataFrame(
        [("m", bytearray(100), ["a"], None)], "model string, content binary, outputs array<string>, vocabulary array<string>"
    )
    assert models.load_model(files, "m", most_bytes=100).outputs == ["a"]
    with pytest.raises(ValueError, match="100 bytes"):
        models.load_model(files, "m", most_bytes=99)
    with pytest.raises(ValueError, match="no model"):
        models.load_model(files, "other")


def test_posts_are_written_with_scores_or_a_reason(spark, tmp_path):
    posts = spark.createDataFrame([(1, "fine"), (2, " "), (3, "new"), (4, "odd"), (5, None)], "text_id long, tweet string")
    scores, at = (0.5, 0.25, 0.25, 0.0), dt.datetime(2026, 3, 1)
    answers = spark.createDataFrame(
        [(1, "POSITIVE", scores, at, None), (2, "NEUTRAL", scores, at, None), (4, None, None, at, "Throttled")],
        "text_id long, sentiment string, scores struct<positive: float, negative: float, neutral: float, mixed: float>, "
        "scored_at timestamp, error string",
    ).withColumn("language_code", F.lit("en"))
    done = texts.write_sentiment(sentiment.analyze_text_sentiment(posts, answers), str(tmp_path / "out"))
    assert [tuple(r) for r in done.collect()] == [(1, "fine", "POSITIVE", 0.5, 0.25, 0.25, 0.0)]
    failed = spark.read.parquet(str(tmp_path / "out/failures")).collect()
    assert {r.text_id: r.reason for r in failed} == {2: "blank_text", 3: "no_response", 4: "Throttled", 5: "blank_text"}
    assert [r.tweet for r in spark.read.json(str(tmp_path / "out/records")).collect()] == ["fine"]


def test_image_models_get_bounded_batches():
    sizes = []

    def score(pixels):
        sizes.append(len(pixels))
        return pixels[:, 0, 0, :2] / 1000

    cells = [None if i % 7 == 0 else np.full(768, i, "<f4").tobytes() for i in range(900)]
    got = models._confidences(score, pd.Series(cells))
    assert max(sizes) <= models.IMAGES_AT_ONCE and sum(sizes) == sum(c is not None for c in cells)
    for i, row in enumerate(got):
        assert row is None if cells[i] is None else row == pytest.approx([i / 10, i / 10], rel=1e-5)
