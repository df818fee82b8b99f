"""Operator semantics on small rows built here, including odd rows, and properties on the tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from glint.functions.keys import is_image_key
from glint.functions.timefmt import utc_iso_text
from glint.operators import labels as L
from glint.operators import sentiment as S
from glint.sources import exports
from glint.operators.labels import latest_per_key
from glint.sources.batches import append_batch, read_batches
from glint.sources.objectstore import decode_key, delete_objects, encode_key, list_objects, purge_bucket, write_objects

LABELS = "response_id long, bucket string, key string, requested_at timestamp, model_version string, " \
    "labels array<struct<name:string,confidence:float,parents:array<string>,categories:array<string>>>, error string"


def entry(name, conf):
    return (name, conf, [], [])


def test_threshold_inclusive_before_rounding(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "b", "k", t, "v", [entry("a", 70.0), entry("b", 69.996), entry("c", 100.0)], None)]
    got = L.filter_labels(spark.createDataFrame(rows, LABELS)).collect()
    assert [(r.position, r.label) for r in got] == [(0, "a"), (2, "c")]


def test_cap_and_tie_break_by_name(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    names = [f"n{i:02d}" for i in range(11)]
    rows = [(1, "b", "k", t, "v", [entry(n, 90.0) for n in reversed(names)], None),
            (2, "b", "e", t, "v", [], None), (3, "b", "z", t, "v", None, None)]
    got = L.top_labels_per_response(spark.createDataFrame(rows, LABELS)).collect()
    assert [(r.response_id, r.rank, r.label) for r in got] == [(1, i + 1, names[i]) for i in range(10)]


def test_records_keep_empty_images_and_latest_wins(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(seconds=5)
    rows = [
        (1, "b", "x", t0, "v", None, "Throttled"),
        (2, "b", "x", t1, "v", [entry("dog", 0.125 + 70)], None),
        (3, "b", "y", t1, "v", [entry("cat", 10.0)], None),
        (4, "b", "f", t0, "v", [entry("cat", 90.0)], None),
        (5, "b", "f", t1, "v", None, "InvalidImageFormat"),
    ]
    outcomes = L.image_outcomes(spark.createDataFrame(rows, LABELS))
    recs = {r.image: r for r in L.build_label_records(outcomes).collect()}
    assert set(recs) == {"x", "y"}
    assert recs["x"].analyzed_at == "2026-03-01T00:00:05"
    assert recs["x"].labels[0].confidence == 70.12
    assert recs["y"].labels == []
    assert L.flatten_label_records(L.build_label_records(outcomes)).count() == 1
    assert [r.image for r in L.split_label_failures(outcomes).collect()] == ["f"]


def test_iso_text_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        t = dt.datetime(2026, 3, 1, 23, 59, 59, 120, tzinfo=dt.timezone.utc)
        got = spark.createDataFrame([(t,)], "t timestamp").select(utc_iso_text(F.col("t"))).first()[0]
        assert got == "2026-03-01T23:59:59.000120"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_image_key_suffixes(spark):
    keys = ["A.JPG", "x.Png", "a.jpeg", "a.jpg.txt", "noext", "b.jpg\n", "c.gif"]
    got = {r.k for r in spark.createDataFrame([(k,) for k in keys], "k string").filter(is_image_key(F.col("k"))).collect()}
    assert got == {"A.JPG", "x.Png", "a.jpeg"}


def test_lexicon_scores_and_ties(spark):
    # Posts made up for the test.
    texts = spark.createDataFrame(
        [(1, "Great great, but awful"), (2, "nothing here"), (3, "GREAT!"), (4, "gréat"), (5, "   "), (1, "Great great, but awful")],
        "text_id long, tweet string",
    )
    got = {r.text_id: r for r in S.lexicon_scores(texts, ["great"], ["awful"]).dropDuplicates(["text_id"]).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].positive_hits, got[1].negative_hits) == (2, 1)
    assert got[1].sentiment == "MIXED" and got[1].mixed == pytest.approx(2 / 3.5)
    assert got[2].sentiment == "NEUTRAL" and got[4].sentiment == "NEUTRAL"
    assert got[3].sentiment == "POSITIVE"
    for r in got.values():
        assert r.positive + r.negative + r.neutral + r.mixed == pytest.approx(1.0)


def test_csv_round_trip_with_awkward_strings(spark):
    # Strings made up to exercise quoting.
    rows = [(" lead", 'say "hi"', 1e-4), ("trail ", "a,b", 2.5), ("multi\nline", "", None), (None, "x", 0.0), ("é ✨", "\ttab", 70.12)]
    df = spark.createDataFrame(rows, "image string, label string, confidence double")
    out = tempfile.mkdtemp(prefix="glint-csv-")
    exports.write_csv(df, out)
    back = exports.read_csv(spark, out, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part"))
    assert text.startswith("image,label,confidence\n")
    assert '" lead"' in text and '"trail "' in text and '"say ""hi"""' in text


def test_empty_csv_export_has_only_header(spark):
    out = tempfile.mkdtemp(prefix="glint-csv-")
    exports.write_csv(spark.createDataFrame([], "image string, label string, confidence double"), out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part"))
    assert text == "image,label,confidence\n"


def test_batches_in_any_order_or_repeated_give_the_same_rows(spark):
    schema, batches = "k string, v int", [[("a", 1), ("b", 5)], [("a", 3)], [("a", 2), ("c", 1)]]
    for order in ([0, 1, 2], [2, 1, 0, 1], [1, 1, 0, 2, 0]):
        path = tempfile.mkdtemp(prefix="glint-batches-") + "/t"
        assert read_batches(spark, path, schema).count() == 0
        for i in order:
            append_batch(spark.createDataFrame(batches[i], schema), path)
        rows = latest_per_key(read_batches(spark, path, schema), ["k"], ["v"])
        assert sorted(map(tuple, rows.collect())) == [("a", 3), ("b", 5), ("c", 1)]


@pytest.mark.parametrize(
    "key",
    ["a/b.jpg", "x/", "../up", "a//b", "sp ace+plus%2B.jpg", "café", "nl\n", ".hidden", "_x", "%",
     "u/" + "x" * 450 + ".jpg", "é" * 300, "%" * 120 + "/y"],
)
def test_key_encoding_round_trip(key):
    path = encode_key(key)
    assert decode_key(path) == key
    assert ".." not in path.split("/")
    assert max(len(p.encode()) for p in path.split("/")) <= 255


def test_object_store_purge(spark):
    root = tempfile.mkdtemp(prefix="glint-store-")
    keys = ["a/b.jpg", "folder/", "_under", ".dot", "sp ace.png", "nl\n", "deep/x/y/z.gif", "long_" + "y" * 400]
    rows = [("thumbs", k, f"data-{i}".encode(), "image/png") for i, k in enumerate(keys)] + [("inbox", "keep.jpg", b"x", None)]
    df = spark.createDataFrame(rows, "bucket string, key string, content binary, content_type string")
    assert write_objects(df, root).filter("written").count() == len(rows)
    listed = {r.key: r.size for r in list_objects(spark, root, "thumbs").collect()}
    assert listed == {k: len(f"data-{i}") for i, k in enumerate(keys)}
    dry = purge_bucket(spark, root, "thumbs", tempfile.mkdtemp(prefix="glint-m-"), dry_run=True)
    assert dry.count() == len(keys) and list_objects(spark, root, "thumbs").count() == len(keys)
    done = purge_bucket(spark, root, "thumbs", tempfile.mkdtemp(prefix="glint-m-"), dry_run=False).collect()
    assert len(done) == len(keys) and all(r.deleted for r in done)
    assert purge_bucket(spark, root, "thumbs", tempfile.mkdtemp(prefix="glint-m-"), dry_run=False).count() == 0
    assert [r.key for r in list_objects(spark, root, "inbox").collect()] == ["keep.jpg"]
    again = delete_objects(spark.createDataFrame([("thumbs", "a/b.jpg")], "bucket string, key string"), root).first()
    assert again.deleted


def test_a_replayed_batch_replaces_itself(spark):
    path, schema = tempfile.mkdtemp(prefix="glint-batches-") + "/t", "k string, v int, batch long"
    for batch, rows in ((0, [("a", 1)]), (1, [("b", 2)]), (1, [("b", 2)]), (2, [])):
        append_batch(spark.createDataFrame(rows, "k string, v int"), path, batch)
    assert sorted(map(tuple, read_batches(spark, path, schema).collect())) == [("a", 1, 0), ("b", 2, 1)]
