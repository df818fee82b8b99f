"""Image codec: format sniffing, header sizes, full decode, resize and the colour test model.

Small images are built in the test with a minimal PNG encoder (zlib), and
checked against a brute-force PNG decoder written here.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from glint.operators import objects as O


def png_bytes(pixels: np.ndarray, colour_type: int = 2) -> bytes:
    """Encode an (h, w, c) uint8 array as PNG (grey=0, RGB=2, RGBA=6)."""
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def decode_png_means(data: bytes) -> tuple[float, float, float]:
    """Brute-force decode of 8-bit PNGs (all filters) -> mean R, G, B."""
    pos, chunks = 8, {}
    idat = b""
    while pos < len(data):
        n = struct.unpack(">I", data[pos:pos + 4])[0]
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + n]
        if kind == b"IDAT":
            idat += body
        else:
            chunks[kind] = body
        pos += 12 + n
    w, h, depth, ctype = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[ctype]
    raw = zlib.decompress(idat)
    stride = w * channels
    rows, prev = [], bytearray(stride)
    for y in range(h):
        f = raw[y * (stride + 1)]
        line = bytearray(raw[y * (stride + 1) + 1:(y + 1) * (stride + 1)])
        for x in range(stride):
            a = line[x - channels] if x >= channels else 0
            b = prev[x]
            c = prev[x - channels] if x >= channels else 0
            if f == 1:
                line[x] = (line[x] + a) & 255
            elif f == 2:
                line[x] = (line[x] + b) & 255
            elif f == 3:
                line[x] = (line[x] + (a + b) // 2) & 255
            elif f == 4:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pr = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                line[x] = (line[x] + pr) & 255
        rows.append(bytes(line))
        prev = line
    px = np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(h, w, channels).astype(float)
    if ctype == 3:
        pal = np.frombuffer(chunks[b"PLTE"], dtype=np.uint8).reshape(-1, 3).astype(float)
        rgb = pal[px[..., 0].astype(int)]
    elif ctype in (0, 4):
        rgb = np.repeat(px[..., :1], 3, axis=2)
    else:
        rgb = px[..., :3]
    return tuple(rgb.reshape(-1, 3).mean(axis=0))


@pytest.fixture(scope="module")
def made_objects(spark):
    # Images made up for the test: flat colours, a two-colour image, grey and alpha.
    rgb = np.zeros((40, 60, 3), np.uint8)
    rgb[:, :] = (200, 30, 90)
    two = np.zeros((20, 20, 3), np.uint8)
    two[:, :10] = (255, 0, 0)
    two[:, 10:] = (0, 0, 255)
    grey = np.full((5, 7, 1), 77, np.uint8)
    rgba = np.zeros((3, 3, 4), np.uint8)
    rgba[:, :] = (10, 20, 30, 0)
    rows = [
        ("flat.png", png_bytes(rgb)),
        ("two.png", png_bytes(two)),
        ("grey.PNG", png_bytes(grey, 0)),
        ("alpha.png", png_bytes(rgba, 6)),
        ("one.png", png_bytes(np.array([[[1, 2, 3]]], np.uint8))),
        ("truncated.png", png_bytes(rgb)[:60]),
        ("empty.jpg", b""),
        ("webp.jpg", b"RIFF\x00\x00\x00\x00WEBPVP8 junk"),
        ("note.txt", "a text file".encode()),
    ]
    return spark.createDataFrame(
        [("photo-inbox-east", k, v, "image/png") for k, v in rows], "bucket string, key string, content binary, content_type string"
    )


def test_probe_matches_brute_force_decoder(spark, made_objects):
    rows = O.probe_images(spark, made_objects).select("key", "content", "probe.*").collect()
    by_key = {r.key: r for r in rows}
    for key in ("flat.png", "two.png", "grey.PNG", "alpha.png", "one.png"):
        r = by_key[key]
        assert r.format == "PNG"
        want = decode_png_means(bytes(r.content))
        assert (r.mean_r, r.mean_g, r.mean_b) == pytest.approx(want, abs=1e-9)
    for key in ("truncated.png", "empty.jpg", "webp.jpg", "note.txt"):
        assert by_key[key].format is None and by_key[key].error is not None


def test_colour_model(spark, made_objects):
    rows = {(r.key, r.label): r.confidence for r in O.color_model_labels(spark, made_objects).collect()}
    assert {k for k, _ in rows} == {"flat.png", "two.png", "grey.PNG", "alpha.png", "one.png"}
    assert rows[("flat.png", "Red")] == pytest.approx(100 * 200 / 255)
    bright = 100 * (200 + 30 + 90) / 3 / 255
    assert rows[("flat.png", "Bright")] == pytest.approx(bright)
    assert rows[("flat.png", "Dark")] == pytest.approx(100 - bright)
    assert rows[("grey.PNG", "Green")] == pytest.approx(100 * 77 / 255)


def test_colour_model_on_tables_matches_python(spark, sf_dir):
    from glint.plans import storage

    got = {(r.key, r.label): r.confidence for r in storage.detect_labels_color_model(spark, sf_dir).collect()}
    objs = spark.read.parquet(f"{sf_dir}/stored_objects.parquet").filter("bucket = 'photo-inbox-east'").collect()
    checked = 0
    for o in objs:
        data = bytes(o.content)
        if not data.startswith(b"\x89PNG\r\n\x1a\n") or (o.key, "Red") not in got:
            continue
        r, g, b = decode_png_means(data)
        assert got[(o.key, "Red")] == pytest.approx(100 * r / 255, abs=1e-9)
        assert got[(o.key, "Blue")] == pytest.approx(100 * b / 255, abs=1e-9)
        checked += 1
    assert checked > 0
