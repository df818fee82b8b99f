"""Erasure, reconciliation, trends and posts to label, on a few rows made up for the tests."""

import datetime as dt
import json

import pytest

from glint.operators import  events, reconcile, trends

AT = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
INBOX = "photo-inbox-east"
FOLDERS = ["users/u1/"]


def record(key: str, name: str = "ObjectCreated:Put", seq: str = "01", size: int | None = 5, etag: str | None = "AB") -> dict:
    facts = {"key": key, "size": size, "eTag": etag, "sequencer": seq}
    return {"eventTime": "2026-03-01T12:00:00.000Z", "eventName": name, "s3": {"bucket": {"name": INBOX}, "object": facts}}


def notifications(spark, payloads: list[str | None]):
    return spark.createDataFrame([(i, AT, p) for i, p in enumerate(payloads)], events.NOTIFICATION_SCHEMA)


def test_each_kind_of_disagreement(spark):
    removed = "ObjectRemoved:Delete"
    told = [
        record("same"), record("gone"), record("grown", size=6), record("other", etag="CD"), record("bare", size=None, etag=None),
        record("back"), record("back", removed, "02", None, None), record("late", removed, "01", None, None), record("late", seq="02"),
        record("left", removed), record("bad%zz"),
    ]
    held = [(INBOX, k, 5, '"ab"', AT) for k in ("same", "grown", "other", "bare", "back", "late", "new")] + [("photo-thumbs-east", "gone", 5, '"ab"', AT)]
    objects = spark.createDataFrame(held, "bucket string, key string, size long, etag string, modified_at timestamp")
    rows = notifications(spark, [json.dumps({"Records": [r]}) for r in told] * 2)
    got = {r.key: r.problem for r in reconcile.reconcile_uploads(rows, objects).collect()}
    assert got == {"gone": "missing", "grown": "changed", "other": "changed", "back": "not_deleted", "new": "unannounced"}


def test_trending_words(spark):
    day = dt.timedelta(1)
    rows = [(1, AT, "old news"), (2, AT, "old, old NEWS"), (3, AT + day, "old Storm"), (3, AT + day, "old Storm"), (4, AT + day, "storm news"), (5, AT + day, None), (6, AT + 9 * day, "storm")]
    got = trends.trending_words(spark.createDataFrame(rows, "text_id long, posted_at timestamp, tweet string")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 3, 2), 1, "storm", 2, 0, pytest.approx(2.0))]
