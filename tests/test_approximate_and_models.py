"""Queries without exact SQL: checked against brute force, exact counts or held-out bounds."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import pytest

from conftest import duck_for
from glint.operators import similarity
from glint.plans import jobs, labelling, storage


def test_quantiles_within_one_percent(spark, sf_dir):
    got = {r.label: r for r in labelling.label_confidence_quantiles_approx(spark, sf_dir).collect()}
    con = duck_for(sf_dir)
    rows = con.execute(
        "SELECT u.e.name, list(u.e.confidence::DOUBLE ORDER BY u.e.confidence) FROM label_responses, UNNEST(labels) AS u(e) "
        "WHERE error IS NULL GROUP BY 1"
    ).fetchall()
    assert len(rows) == len(got)
    for name, values in rows:
        r = got[name]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = values[math.ceil(q * len(values)) - 1]
            assert abs(v - exact) <= 0.01 * abs(exact)


def test_near_duplicates_against_brute_force(spark, sf_dir):
    texts = spark.read.parquet(f"{sf_dir}/texts.parquet").collect()
    sets = {}
    for r in texts:
        if r.tweet is None or not r.tweet.strip():
            continue
        words = frozenset(re.findall(r"[^\W_]+", r.tweet.lower()))
        sets[r.text_id] = words
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) if sets[a] or sets[b] else 1.0
        if s >= 0.7:
            exact[(a, b)] = s
    got = {(r.text_id_a, r.text_id_b): r.similarity for r in jobs.near_duplicate_texts_approx(spark, sf_dir).collect()}
    assert all(p in exact and got[p] == pytest.approx(exact[p]) for p in got)
    strong = [p for p, s in exact.items() if s >= 0.8]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_posts_that_repeat_word_sets_are_paired_in_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity, "GROUP", 3)
    # Posts made up for the test: two similar texts and one unlike them, repeated, and posts without words.
    texts = ["a b c d e f g h i"] * 11 + ["a b c d e f g h i j"] * 5 + ["k l m"] * 4 + ["!"] * 3 + ["a b c d e f g h x y z"]
    posts = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "text_id long, tweet string")
    sets = [frozenset(re.findall(r"\w", t)) for t in texts]
    want = {}
    for a, b in combinations(range(len(texts)), 2):
        likeness = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) if sets[a] | sets[b] else 1.0
        if likeness >= 0.7:
            want[a, b] = likeness
    got = similarity.near_duplicate_pairs(posts).collect()
    assert len(got) == len(want) and {(r.text_id_a, r.text_id_b): r.similarity for r in got} == want


def test_sketches_part_unlike_word_sets(spark):
    draw = random.Random(2)
    sets = [draw.sample(range(1000, 1200), 14) for _ in range(400)]
    signature = similarity._signature_udf(similarity._coefficients(4, 7), 2, 2)
    rows = spark.createDataFrame([(s,) for s in sets], "h array<long>").select(signature("h")["sketch"].alias("s")).collect()
    bits = [(r.s[0] % (1 << 64)) << 64 | r.s[1] % (1 << 64) for r in rows]
    passed = 0
    for a, b in combinations(range(len(sets)), 2):
        apart = (bits[a] ^ bits[b]).bit_count()
        assert apart <= len(set(sets[a]) ^ set(sets[b]))
        passed += apart <= 0.3 / 1.7 * 28
    assert passed <= 10  # of 79,800 pairs


def test_resize_jobs_agree(spark, sf_dir):
    batch = {tuple(r) for r in jobs.resize_uploads_backfill(spark, sf_dir).collect()}
    stream = {tuple(r) for r in jobs.resize_uploads_stream(spark, sf_dir).collect()}
    assert batch == stream
    statuses = {r[1] for r in batch}
    assert statuses <= {"missing", "resized", "undecodable"}
    assert all(r[3] == 300 and r[4] == 300 for r in batch if r[1] == "resized")


def test_resize_statuses_follow_bytes(spark, sf_dir):
    rows = storage.resize_stored_images(spark, sf_dir).collect()
    sniff = {r.key: r.format for r in storage.inspect_image_bytes(spark, sf_dir).collect()}
    for r in rows:
        if r.status == "resized":
            assert r.format == sniff[r.key] and (r.width, r.height) == (300, 300)
        else:
            assert r.format is None
