"""The operators on whole test tables, clean and odd, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib
from pathlib import Path

import pytest

from glint.llm import queries

WHITE = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request) -> str:
    path = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, root) -> list:
    return spark.read.parquet(f"{root}/documents.parquet").collect()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, root, docs):
    groups = collections.defaultdict(list)
    for d in docs:
        groups[sha(WHITE.sub("", d.text or ""))].append((-len(d.text or ""), d.doc_id))
    want = {i: (min(g)[1], len(g), i == min(g)[1], s) for s, g in groups.items() for _, i in g}
    got = {r.doc_id: tuple(r)[1:] for r in queries.exact_duplicates(spark, root).collect()}
    assert got == want


def shingle_sets(docs, words: int) -> dict:
    sets = {}
    for d in docs:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        sets[d.doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    return sets


def test_near_duplicates(spark, root, docs):
    sets = shingle_sets(docs, 4)
    group = {i: i for i in sets}
    holders = collections.defaultdict(list)
    for i in sorted(sets):
        shared = collections.Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
        for s in sets[i]:
            holders[s].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in queries.near_duplicates(spark, root).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_source_mix(spark, root, docs):
    rows = {r.doc_id: r for r in queries.mix_sources(spark, root).collect()}
    sizes, taken = collections.Counter(), collections.Counter()
    for d in docs:
        assert rows[d.doc_id].size == len(WORD.findall(d.text or ""))
        assert 0 <= rows[d.doc_id].taken <= 2 * rows[d.doc_id].size
        sizes[d.source] += rows[d.doc_id].size
        taken[d.source] += rows[d.doc_id].taken
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, excess, free = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while excess > 1e-6:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += excess * weight[s] / total
        excess = sum(max(0, target[s] - 2 * sizes[s]) for s in free)
        for s in [s for s in free if target[s] >= 2 * sizes[s]]:
            target[s] = 2 * sizes[s]
            free.remove(s)
    for r in rows.values():
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 64 for s in order)


def test_shards(spark, root, docs):
    rows = queries.shard_documents(spark, root).collect()
    texts = {d.doc_id: (d.text or "").encode() for d in docs}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    loads, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(loads.values()) / 16
    assert len(loads) == 16 and max(abs(x - mean) for x in loads.values()) < 0.02 * mean
    copies = collections.Counter(texts.values())
    apart = sum(len(h) > 1 for t, h in homes.items() if copies[t] > 1)
    assert apart <= 0.2 * sum(n > 1 for n in copies.values())


def test_archives(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {}
    for i, html in pages.items():
        origin = first[html] if len(html) >= 100 and first[html] != i else None
        want[i] = (len(html), hashlib.sha256(html).hexdigest(), "revisit" if origin is not None else "response", origin)
    assert {r.page_id: tuple(r)[1:] for r in queries.archive_pages(spark, root).collect()} == want


BASE_PII = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BASE_SECRETS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind: str, m: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
        "assign": lambda: len(m[2]) >= 6,
        "access": lambda: len(m[0]) >= 20,
        "hex": lambda: len(m[0]) >= 24,
    }[kind]()


@pytest.mark.parametrize("forms, query", [(BASE_PII, queries.find_personal_data), (BASE_SECRETS, queries.find_secrets)])
def test_spans(spark, root, docs, forms, query):
    got = {r.doc_id: r for r in query(spark, root).collect()}
    more = 0
    for d in docs:
        spans = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(forms.items()) for m in re.finditer(p, d.text or "") if holds(k, m)]
        named = [f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)]
        row = got[d.doc_id]
        assert [row[f"n_{k}"] for k in forms] == [sum(s[3] == k for s in spans) for k in forms]
        assert row.base_sha256 == sha(",".join(named))
        assert set(named) <= set(row.spans.split(",")) or not named
        more += row.spans != ",".join(named)
    assert more <= 2  # prose holds no disguised identifiers and no stray random strings


def test_fingerprints(spark, root, docs):
    rows = {r.doc_id: r for r in queries.fingerprint_documents(spark, root).collect()}
    order = sorted(docs, key=lambda d: -d.doc_id)
    assert len(rows) == len(order)
    prints, closer = {}, 0
    for d, after in zip(order, order[1:] + order[:1]):
        text, r = d.text or "", rows[d.doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + (after.text or "")[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        closer += r.near_edited > r.near_next or text == (after.text or "")
    assert closer > 0.95 * len(order)


def test_toxicity(spark):
    root = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    rows = {r.doc_id: r for r in queries.score_toxicity(spark, root).collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in rows.items())
    tests = [(rows[i].score, y) for i, y in labels.items() if i in rows and rows[i].held_out and y is not None]
    toxic, clean = ([s for s, y in tests if y == k] for k in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert wins >= 0.93 * len(toxic) * len(clean)


def test_pieces_equal_the_library(spark, root, docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    got = {r.doc_id: r for r in queries.encode_pieces(spark, root).collect()}
    assert all(got[d.doc_id].pieces == model.encode(d.text or "") and got[d.doc_id].round_trip for d in docs)
