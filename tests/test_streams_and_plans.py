"""Stream restarts, plan shapes of the per-image operators, and properties of the label cap."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glint.operators import events as E
from glint.operators import labels as L
from glint.operators import sentiment as S
from glint.streaming.sentiment import run_sentiment_stream
from glint.streaming.uploads import notification_stream, run_hourly_upload_counts


def _split_into_files(spark, sf_dir: str, table: str, column: str) -> tuple[str, str, str]:
    """Copy a table into two Parquet files (earlier and later half by ``column``) in two folders."""
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    us = F.unix_micros(F.col(column))
    cut = df.select(us.alias("_u")).approxQuantile("_u", [0.5], 0.0)[0]
    base = tempfile.mkdtemp(prefix="glint-stream-")
    df.filter(us < cut).coalesce(1).write.parquet(f"{base}/first")
    df.filter(us >= cut).coalesce(1).write.parquet(f"{base}/second")
    return base, f"{base}/first", f"{base}/second"


def _move_parts(src: str, dst: str, tag: str) -> None:
    import glob
    import os
    import shutil

    os.makedirs(dst, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{src}/part-*.parquet"))):
        shutil.copy(f, f"{dst}/{tag}-{i}.parquet")


def test_hourly_stream_resumes_without_double_counting(spark, sf_dir):
    base, first, second = _split_into_files(spark, sf_dir, "upload_events", "received_at")
    inbox = f"{base}/inbox"
    out = f"{base}/out"
    _move_parts(first, inbox, "a")
    run_hourly_upload_counts(spark, notification_stream(spark, inbox), f"{out}/t", f"{out}/c")
    _move_parts(second, inbox, "b")
    resumed = run_hourly_upload_counts(spark, notification_stream(spark, inbox), f"{out}/t", f"{out}/c")
    recounted = spark.read.parquet(f"{out}/t/counts").groupBy("batch").agg(F.count_distinct(F.to_date("window_start")).alias("days"))
    assert [r.days for r in recounted.orderBy("batch").collect()][1] < resumed.select(F.to_date("window_start")).distinct().count()
    again = run_hourly_upload_counts(spark, notification_stream(spark, inbox), f"{out}/t", f"{out}/c")
    records = E.distinct_records(E.explode_records(spark.read.parquet(f"{sf_dir}/upload_events.parquet")))
    batch = (
        records.filter(E.is_created() & F.col("event_time").isNotNull())
        .groupBy("bucket", F.window("event_time", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("uploads"), F.sum("size").alias("bytes"))
    )
    want = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in resumed.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_sentiment_stream_restart_gives_no_duplicates(spark, sf_dir):
    from glint.plans.texts import TEXT_SCHEMA

    base, first, second = _split_into_files(spark, sf_dir, "texts", "posted_at")
    inbox = f"{base}/inbox"
    words = spark.read.parquet(f"{sf_dir}/opinion_words.parquet")

    def stream():
        return spark.readStream.schema(TEXT_SCHEMA).parquet(inbox)

    _move_parts(first, inbox, "a")
    run_sentiment_stream(spark, stream(), words, f"{base}/sink", f"{base}/ckpt")
    _move_parts(second, inbox, "b")
    final = run_sentiment_stream(spark, stream(), words, f"{base}/sink", f"{base}/ckpt")
    got = final.collect()
    assert len(got) == len({r.text_id for r in got})
    want = S.lexicon_scores(spark.read.parquet(f"{sf_dir}/texts.parquet"), *S.load_lexicon(words)).dropDuplicates(["text_id"])
    assert len(got) == want.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_image_operators_do_not_shuffle(spark, sf_dir):
    responses = spark.read.parquet(f"{sf_dir}/label_responses.parquet")
    for df in (
        L.filter_labels(responses),
        L.top_labels_per_response(responses),
        S.build_sentiment_records(spark.read.parquet(f"{sf_dir}/sentiment_responses.parquet")),
        L.flatten_label_records(
            responses.select(F.col("key").alias("image"), F.lit("t").alias("analyzed_at"),
                             L.record_labels(L.top_labels(F.col("labels"))).alias("labels"))
        ),
    ):
        assert "Exchange" not in _plan(df)


def test_listing_does_not_read_bytes(spark, sf_dir):
    from glint.plans import storage

    plan = storage.list_bucket_objects(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


entries = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "Z", "é", "a b"]),
              st.sampled_from([50.5, 69.996, 70.0, 70.004, 80.0, 99.5, 100.0])),
    max_size=25,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(entries, min_size=1, max_size=30), st.integers(min_value=1, max_value=12))
def test_cap_properties(spark, arrays, k):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "b", f"k{i}", t, "v", [(n, c, [], []) for n, c in arr], None) for i, arr in enumerate(arrays)]
    schema = ("response_id long, bucket string, key string, requested_at timestamp, model_version string, "
              "labels array<struct<name:string,confidence:float,parents:array<string>,categories:array<string>>>, error string")
    got = {}
    for r in L.top_labels_per_response(spark.createDataFrame(rows, schema), 70.0, k).collect():
        got.setdefault(r.response_id, []).append((r.rank, r.label, r.confidence))
    import numpy as np

    for i, arr in enumerate(arrays):
        kept = sorted(((float(np.float32(c)), n) for n, c in arr if np.float32(c) >= 70.0), key=lambda x: (-x[0], x[1]))[:k]
        want = [(j + 1, n, c) for j, (c, n) in enumerate(kept)]
        assert sorted(got.get(i, [])) == want


def test_hourly_stream_emits_closed_windows_once(spark, sf_dir):
    from glint.streaming.uploads import closed_windows

    base, first, second = _split_into_files(spark, sf_dir, "upload_events", "received_at")
    inbox, out = f"{base}/inbox", f"{base}/out"
    _move_parts(first, inbox, "a")
    run_hourly_upload_counts(spark, notification_stream(spark, inbox), f"{out}/t", f"{out}/c")
    early = {(r.bucket, r.window_start): (r.uploads, r.bytes) for r in closed_windows(spark, f"{out}/t").collect()}
    _move_parts(second, inbox, "b")
    running = run_hourly_upload_counts(spark, notification_stream(spark, inbox), f"{out}/t", f"{out}/c")
    final = closed_windows(spark, f"{out}/t")
    rows = {(r.bucket, r.window_start): (r.uploads, r.bytes) for r in final.collect()}
    assert final.count() == len(rows)
    totals = {(r.bucket, r.window_start): (r.uploads, r.bytes) for r in running.collect()}
    assert rows and all(totals[k] == v for k, v in rows.items())
    assert all(rows[k] == v for k, v in early.items())


def test_a_joined_word_list_gives_the_same_scores(spark, sf_dir):
    texts, words = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("texts", "opinion_words"))
    words = words.union(words.limit(3))
    embedded, joined = (sorted(map(tuple, S.score_by_word_table(texts, words, most).collect())) for most in (1000, 10))
    assert embedded == joined and embedded
