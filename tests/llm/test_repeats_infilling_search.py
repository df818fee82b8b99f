"""Periodic runs, fill-in-the-middle texts and vector search against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pytest

from glint.llm import infill, periodic_runs, queries, vector_search


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request) -> str:
    path = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Periodic runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with each period, kept where no smaller period holds for it."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                length = i - start
                part = words[start:i]
                if length >= max(6, 4 * p) and not any(part[q:] == part[:-q] for q in range(1, p)):
                    found.append((start, length, p))
                start = i - p + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force_on_random_words():
    draw = np.random.default_rng(3)
    for _ in range(400):
        words = draw.integers(0, draw.integers(1, 4), draw.integers(0, 40)).tolist()
        for _ in range(draw.integers(0, 3)):
            at, p = draw.integers(0, 30), draw.integers(1, 12)
            words[at:at] = (words[at : at + p] or [7]) * int(draw.integers(2, 7))
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_repeats_are_taken_out(spark):
    texts = [
        (1, "so " + "very " * 7 + "good"), (2, "a b c\n" * 4 + "a"), (3, None), (4, " \t "), (5, "no no no"),
        (None, "x  y " * 3), (7, "a a a a a a b " * 5), (7, "ü ß " * 40_000),
    ]
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(rows).collect()]
    inner = [(7 * i, 6, 1) for i in range(5)]
    assert got == [
        (1, [(1, 7, 1)], "so very good"), (2, [(0, 13, 3)], "a b c"), (3, [], ""), (4, [], ""), (5, [], "no no no"),
        (None, [], "x y x y x y"), (7, sorted([*inner, (0, 35, 7)]), "a b"), (7, [(0, 80_000, 2)], "ü ß"),
    ]
    flat = [tuple(r) for r in periodic_runs.run_digests(periodic_runs.periodic_runs(rows)).collect()]
    assert flat[6] == (7, 6, 0, 6, 1, 6000, sha("".join(f"{s},{n},{p}\n" for s, n, p in got[6][1])), sha("a b"))
    assert flat[2] == (3, 0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.periodic_runs(rows.limit(0)).collect() == []


# Fill in the middle


def test_infilling_texts(spark, root):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = queries.infilling_texts(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    forms = []
    for r in rows:
        text, digest = docs[r.doc_id], hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        made, form = f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm"
        if h[3] % 100 < 20:
            made, form = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm"
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            made, form, a, b = text, "plain", None, None
        assert tuple(r)[1:] == (len(text), form, a, None if a is None else b - a, sha(made), sha(text))
        forms.append(form)
    assert set(forms) == {"plain", "psm", "spm"}


def test_places_in_long_texts_of_wide_characters():
    text = " \n" + "wörter 日本 😀\t\tx " * 3000
    data = text.encode()
    words = [m.start() for m in re.finditer(r"\S+", text)]
    for unit, starts in (("character", range(len(text))), ("word", [0, *words[1:]])):
        index = infill.TextIndex(data, unit)
        assert index.total == len(starts)
        for n in (0, 1, 2, 999, 4096, len(starts) // 2, len(starts) - 1):
            assert index.place(n) == (len(text[: starts[n]].encode()), starts[n])
        assert index.place(len(starts)) == (len(data), len(text))


@pytest.mark.parametrize("unit", ["character", "word"])
def test_odd_texts_come_back(spark, unit):
    texts = [None, "", " ", "a", "holds <S> itself", "<", "a < P > <", "é" * 9000, "one two  three\n"] * 9
    rows = spark.createDataFrame([(i or None, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = infill.fill_in_middle(rows, unit, percent=100, suffix_first=50)
    got = made.withColumn("back", infill.restored(made.output, made.form)).collect()
    assert [r.back for r in got] == [t or "" for t in texts]
    assert all((r.form == "plain") == (t in (None, "", "holds <S> itself")) for r, t in zip(got, texts))
    assert infill.fill_in_middle(rows.limit(0)).collect() == []


# Vector search


def plain_search(vectors: list, queries: list, k: int) -> list[tuple]:
    def scaled(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v):
            return None
        return [int(np.floor(1024 * x)) for x in v]

    vectors, queries = ([(i, s) for i, v in t if i is not None and (s := scaled(v)) is not None] for t in (vectors, queries))
    out = []
    for q, a in queries:
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def test_nearest_vectors(spark, root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    want = plain_search(rows, [r for r in rows if r[0] % 100 == 0], 10)
    assert sorted(map(tuple, queries.nearest_vectors(spark, root).collect())) == want


def test_search_of_odd_vectors(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=12).tolist()) for i in range(300)] + [(i, [0.5] * 12) for i in range(300, 340)]
    rows += [(400, None), (401, []), (402, [1.0, None]), (403, [float("nan")] * 12), (404, [float("-inf")]), (None, [9.0] * 12), (405, [3.0] * 14), (7, [2.0])]
    asked = rows[:5] + rows[300:302] + rows[340:]
    schema, extra = "vec_id long, embedding array<double>, score string", lambda t: [(*r, "x") for r in t]
    tables = [spark.createDataFrame(extra(t), schema) for t in (rows, asked)]
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 4)
    assert sorted(map(tuple, vector_search.top_inner_products(*tables).collect())) == plain_search(rows, asked, 10)
    assert vector_search.top_inner_products(tables[0].limit(0), tables[1]).collect() == []
    assert vector_search.top_inner_products(tables[0], tables[1].limit(0)).collect() == []


def test_scores_stay_exact_for_large_components(spark):
    for size in (30.0, 1e5, 1e6):
        rows = [(i, [size + i / 1024, -size, i / 2048]) for i in range(40)]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert sorted(map(tuple, vector_search.top_inner_products(table, table, 3).collect())) == plain_search(rows, rows, 3)
