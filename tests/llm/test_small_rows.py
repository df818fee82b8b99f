"""Odd inputs for every operator and pipeline stage: nulls, empty and long texts, repeated rows, empty tables, clashing names."""

from __future__ import annotations

import gzip
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glint.llm import exact_dedup, fingerprints, mixture, near_dedup, pii, secrets, sentencepiece, sharding, toxicity, warc
from glint.llm.queries import piece_model
from glint.llm.tables import components

# Columns that operators use inside; they must not disturb them when a table has its own.
EXTRA = "row string, id long, key string, rank int, size string, pieces string, toxicity string, start string, rows int, dropped long"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
TEXTS = [
    (1, "one two three four five six seven eight nine ten"),
    (2, "one two  three four\nfive six seven eight nine ten"),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (6, "short"),
    (7, LONG),
    (7, LONG),
    (8, LONG + " more"),
    (9, "日本語のテキスト 😀 é"),
    (None, "a row without an id"),
    (None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    filler = ("r", 1, "k", 2, "s", "p", "t", "x", 3, 4)
    rows = [(i, t, None, None if k % 3 == 0 else "web", None, *filler) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def lexicon():
    return toxicity.Lexicon({"nasty": 3.0, "nastyplant": 0.0})


OPERATORS = {
    "mix": mixture.mix_sources,
    "exact": exact_dedup.exact_duplicates,
    "near": near_dedup.near_duplicates,
    "pieces": lambda docs: sentencepiece.decode(sentencepiece.encode(docs, piece_model()), piece_model()),
    "secrets": secrets.find_secrets,
    "shards": sharding.shard_documents,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.Lexicon({"nasty": 3.0})),
    "personal data": pii.find_personal_data,
    "fingerprints": fingerprints.fingerprint_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(odd, name):
    got = OPERATORS[name](odd).collect()
    assert sorted((r.doc_id for r in got), key=str) == sorted((i for i, _ in TEXTS), key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(odd, name):
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_small_sources_get_their_words(spark):
    rows = [(i, " ".join(["word"] * 10), f"s{i:03}") for i in range(100)]
    got = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in got) and abs(sum(r.taken for r in got) - 1500) <= 1


def test_rows_with_one_id_are_mixed_equally_often(spark):
    rows = [(1, "a b c", "x"), (1, "a b", "x"), (2, "", "x")]
    got = mixture.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    times = {text: sum(r.text == text for r in got) for _, text, _ in rows}
    assert times["a b c"] == times["a b"] > 0 == times[""]


def test_a_large_batch_meets_a_small_snapshot_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 50)
    rows = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id % 1500) as text")
    snapshot = exact_dedup.take_snapshot(exact_dedup.digests(rows.where("doc_id < 40")))
    groups = exact_dedup.absorb(snapshot, exact_dedup.digests(rows.where("doc_id >= 40"))).collect()
    assert snapshot.buckets == 1 and len(groups) == 1500
    assert sorted((r.best.doc_id, r.group_size) for r in groups) == [(i, 2 if i < 500 else 1) for i in range(1500)]


def test_one_outlying_id_leaves_the_ranges_even(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 200)
    ids = [*range(6000), 10**15, None]
    rows = spark.createDataFrame([(i, f"text number {i} " * 3) for i in ids], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = fingerprints.fingerprint_documents(rows.repartition(4))
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == len(ids) and max(sizes) < 3000


def test_long_texts_full_of_finds():
    # Addresses and hashes made up for the test.
    text = "10.0.0.1, " * 150_000
    assert len(pii.plain(text)) == 150_000 and pii.disguised(text + " 10 dot 0 dot 0 dot 2", pii.plain(text))
    text = "0123456789abcdef01234567 " * 100_000
    known = secrets.known_forms(text)
    assert len(known) == 100_000 and secrets.random_strings(text, known) == []


def test_leading_zeros_of_any_length():
    text = "0" * 5000 + "1.2.3.4 and 1.2.3.0256"
    assert pii.plain(text) == [(0, 5007, "ip")]


def test_groups_of_small_rows(odd):
    exact = {r.doc_id: r for r in exact_dedup.exact_duplicates(odd).collect() if r.doc_id}
    assert (exact[1].keep_id, exact[2].keep_id, exact[1].group_size) == (2, 2, 2)  # the longer original stays
    assert (exact[3].keep_id, exact[7].group_size) == (5, 2) and exact[3].group_size == 4
    near = {r.doc_id: r for r in near_dedup.near_duplicates(odd).collect() if r.doc_id}
    assert (near[2].component_id, near[8].component_id) == (1, 7)
    assert [near[i].n_shingles for i in (1, 3, 4, 5, 6)] == [6, 0, 0, 0, 1]


def test_stages_keep_columns_and_clean_documents(spark, odd):
    root = tempfile.mkdtemp(prefix="glint-llm-")
    odd.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    left = [12, 7, None, None]
    for (name, stage), rows in zip(corpus_pipeline.STAGES[:-1], left):
        got = stage(spark, odd, root)
        assert got.schema.names == odd.schema.names, name
        assert rows is None or got.count() == rows, name
        assert stage(spark, odd.limit(0), root).count() == 0, name
    assert corpus_pipeline.run(spark, root).count() > 0


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    # Texts made up for the test: all share a long passage, and families of them are near copies.
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 16)
    draw, texts = np.random.default_rng(9), []
    common = [f"c{i}" for i in range(120)]
    for family in range(60):
        own = [f"f{family}x{i}" for i in range(int(draw.integers(5, 90)))]
        for copy in range(int(draw.integers(1, 12))):
            texts.append(" ".join([*common, *own, *(f"t{family}y{copy}z{i}" for i in range(int(draw.integers(0, 12))))]))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group)) and len(set(group)) > 5

    bucket = spark.range(40_000).selectExpr("id", "1L as key", "40000L as rows", "id as component")
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 2048)
    sizes = near_dedup._tiles(bucket, across=False).groupBy("low", "high").count().collect()
    assert sum(r["count"] for r in sizes) == 40_000 and max(r["count"] for r in sizes) < 2300


def test_fuse_filter_holds_its_keys_and_few_others():
    keys = np.random.default_rng(1).integers(0, 2**63, 200_000).astype(np.uint64)
    for n in (0, 1, 2, 3, 50, 100_000):
        made = exact_dedup.build_filter(keys[:n])
        assert exact_dedup.may_contain(keys[:n], *made).all()
    assert exact_dedup.may_contain(keys[100_000:], *made).mean() < 0.006


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 30)] + [(50, 50)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 30)}}


def test_version_lines_inside_pages(spark):
    inner = f"<p>{warc.MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{warc.MAGIC}</p>"
    pages = [(1, "u", inner * 3), (2, None, inner * 3), (3, "u v", None), (4, "u", warc.MAGIC), (5, "u", "é" * 60), (6, "u", "é" * 60), (7, "", "tiny"), (8, "", "tiny")]
    path = tempfile.mkdtemp(prefix="glint-warc-") + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    size = len(inner.encode()) * 3
    assert got == {
        1: (size, "response", None), 2: (size, "revisit", 1), 3: (0, "response", None), 4: (10, "response", None),
        5: (120, "response", None), 6: (120, "revisit", 5), 7: (4, "response", None), 8: (4, "response", None),
    }


def test_archives_of_other_writers_and_repeated_ids(spark):
    def record(kind: str, block: bytes, version: str, content: str = "application/http; msgtype=response") -> bytes:
        head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Target-URI: http://a/\r\nwarc-payload-digest: sha1:X\r\nContent-Type: {content}\r\n"
        return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    http, page = b"HTTP/1.0 200 Fine\r\nServer: x", b"\xff\xe9 WARC/1.0\r\n page\r\n\r\n"
    path = tempfile.mkdtemp(prefix="glint-warc-")
    with gzip.open(f"{path}/a.warc.gz", "wb") as f:
        f.write(record("warcinfo", b"software: x", "1.0", "application/warc-fields") + record("response", http + b"\r\n\r\n" + page, "1.0"))
        f.write(record("revisit", http + b"\r\n\r\n", "1.1"))
    got = {r.record_type: (r.url, r.http_headers, bytes(r.payload)) for r in warc.read_archives(spark, path).collect()}
    want = ("http://a/", http.decode(), page)
    assert got == {"warcinfo": ("http://a/", None, b"software: x"), "response": want, "revisit": want}

    pages = [(1, "u", "a" * 200), (1, "u", "b" * 300), (2, "v", "a" * 200), (3, "w", "b" * 300)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{path}/own")
    rows = warc.read_archives(spark, f"{path}/own").collect()
    assert sorted((r.page_id, r.url, r.payload.decode()) for r in rows) == pages


def test_disguised_identifiers_map_back_to_the_source():
    # All identifiers here are made up for the test.
    for text, want in {
        "write to jane dot doe at example dot com today": "jane dot doe at example dot com",
        "mail bob [at] example [dot] org": "bob [at] example [dot] org",
        "call plus one five five five two three four five six seven eight now": "plus one five five five two three four five six seven eight",
        "аnna@example.com": "аnna@example.com",
    }.items():
        found = pii.disguised(text, pii.plain(text) if "а" not in text else [])
        assert [text[a:b] for a, b, _ in found] == [want]
    for clean in ("We met at noon, near the dot on the map.", "one or two or three", "meet at example.com"):
        assert pii.disguised(clean, []) == []


@pytest.mark.parametrize(
    "before, hidden, after",
    [  # All identifiers here are made up for the test.
        ("call ", "+1 555 oh one two three four five", " now"),
        ("host ", "one nine two dot one six eight dot one dot one", " is up"),
        ("host ", "192 dot 168 dot 0 dot 12", " is up"),
        ("host ", "192[.]168[.]0[.]12", ", one of two"),
        ("card ", "Four one one one 1111 1111 one one one one", " ok"),
        ("write to ", "bob at exаmple dot com", ""),
        ("write to ", "jane at example.com", ", not to the recipe at example.com"),
        ("write to ", "bob@example[.]com", " or look at example.com"),
        ("İ ", "JANE DOT DOE AT EXAMPLE DOT COM", " İ"),
    ],
)
def test_each_disguise_is_judged_by_its_own_words(before, hidden, after):
    text = before + hidden + after
    assert [text[a:b] for a, b, _ in pii.disguised(text, pii.plain(text))] == [hidden]


def test_random_strings_pass_and_words_do_not():
    # Random letters made for the test, not a real key.
    made = "".join(np.random.default_rng(5).choice(list(secrets.ALPHABETS["base62"]), 40))
    name, _, least = secrets.randomness(made)
    assert name == "base62" and least > secrets.LEAST_P
    assert secrets.randomness("internationalization-of-things") is None
    assert secrets.randomness("a1" * 20)[2] < secrets.LEAST_P


def test_random_strings_need_no_digit_and_can_be_parts(spark):
    # Random letters made for the test, not real keys.
    draw = np.random.default_rng(7).choice
    letters, safe = ("".join(draw(list(secrets.ALPHABETS[k]), 44)) for k in ("letters", "base62"))
    prose = "The internationalization-of-things/takes_time, and getElementsByClassNameFromThePage is a long name. " * 20
    texts = [f"{prose}key {letters} end", f"{prose}see /some-long/path_to/{safe}/the-last+page end", prose]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(rows).collect()}
    at = texts[0].index(letters), texts[1].index(safe)
    assert found == {0: f"random:{at[0]}:{at[0] + 44}", 1: f"random:{at[1]}:{at[1] + 44}", 2: ""}


def test_lexicon_folds_disguises_and_knows_exceptions(lexicon):
    hits, curve = lexicon.functions()
    assert hits("so N4$ty") == hits("so nasty") > hits("so nаsty plants grow here and there") > 0
    assert hits("nastyplants") == hits("") == hits(None) == 0
    assert 0 <= curve(0) < curve(3) <= 1


def learned(spark, rows: list[tuple[str, int]]) -> toxicity.Lexicon:
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.learn_lexicon(table.drop("toxic"), table.drop("text"))


def test_harmless_phrases_are_exceptions(spark):
    # Labelled remarks made up for the test.
    rows = [(f"you are nasty number{i}", 1) for i in range(200)] + [(f"a plain remark about number{i}", 0) for i in range(600)]
    rows += [(f"seeds of the nasty weed grow near number{i}", 0) for i in range(20)]
    lexicon = learned(spark, rows)
    hits, _ = lexicon.functions()
    assert "nasty weed" in lexicon.phrases and "are nasty" not in lexicon.phrases
    assert hits("the nasty weed") == 0 < hits("nasty") and hits("nasty weed, nasty you") > 0


def test_copies_of_a_labelled_text_count_once(spark):
    # Labelled remarks made up for the test.
    rows = [(f"{'nasty' if i % 3 == 0 else 'plain'} remark about number{i}", int(i % 3 == 0)) for i in range(120)]
    once, often = (learned(spark, rows + rows[1:3] * n) for n in (0, 400))
    assert once.weights["nasty"] > 0 and often.weights == once.weights
    assert (often.slope, often.middle) == pytest.approx((once.slope, once.middle))


def test_scripts_without_spaces_encode_like_the_library():
    import sentencepiece as library

    model, pieces = library.SentencePieceProcessor(model_file=piece_model()), sentencepiece.Pieces.load(piece_model())
    for text in ("中国的文字" * 40, "theinera" * 60, "é😀ﬁ" * 50):
        unit = sentencepiece.SPACE + text
        assert pieces.split(unit) == model.encode(text)
        assert pieces.decode(pieces.split(unit)) == text


def test_phrases_are_those_of_plain_parsing():
    text, known, at = b"abababcabcabcdababab" * 30, {b""}, 0
    while at < len(text):
        end = at + 1
        while text[at:end] in known and end <= len(text):
            end += 1
        known.add(text[at:end])
        at = end
    found: dict[int, int] = {}
    fingerprints.extend(found, 0, text)
    assert abs(len(found) - (len(known) - 1)) <= 1
    assert not re.search("[^0-9a-f]", fingerprints.Parsed(1, "x").signature.tobytes().hex())
