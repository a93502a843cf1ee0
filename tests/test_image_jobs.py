"""Image jobs on the sf0.01 micrographs against a brute-force NumPy computation.

The TIFF reader here is a second, minimal one written for the test (first IFD, one or more
strips, no compression), independent of the library's decoder.
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest

from labprep.jobs import catalog as jc
from labprep.jobs import images as ji
from labprep.sources.files import read_table


def _read_tiff(blob: bytes):
    if blob[:4] != b"II*\x00":
        return None
    try:
        (ifd,) = struct.unpack_from("<I", blob, 4)
        (n,) = struct.unpack_from("<H", blob, ifd)
        tags = {}
        for i in range(n):
            tag, kind, count, value = struct.unpack_from("<HHII", blob, ifd + 2 + 12 * i)
            if kind == 3 and count == 1:
                value &= 0xFFFF
            if count == 1 and kind in (3, 4):
                tags[tag] = [value]
            elif kind in (3, 4) and tag in (273, 279, 258):
                size = 2 if kind == 3 else 4
                where = value if size * count > 4 else ifd + 2 + 12 * i + 8
                tags[tag] = list(struct.unpack_from("<" + ("H" if kind == 3 else "I") * count, blob, where))
        w, h, c = tags[256][0], tags[257][0], tags.get(277, [1])[0]
        bits = tags[258][0]
        data = b"".join(blob[o:o + k] for o, k in zip(tags[273], tags[279]))
        need = w * h * c * bits // 8
        if tags.get(259, [1])[0] != 1 or len(data) < need or any(o + k > len(blob) for o, k in zip(tags[273], tags[279])):
            return None
        dtype = "<u2" if bits == 16 else "u1"
        return np.frombuffer(data[:need], dtype=dtype).reshape(h, w, c)
    except (struct.error, KeyError):
        return None


def _chw8(hwc):
    eight = (hwc >> 8).astype(np.uint8) if hwc.dtype != np.uint8 else hwc
    chw = np.transpose(eight, (2, 0, 1))
    return np.repeat(chw, 3, axis=0) if chw.shape[0] == 1 else chw


@pytest.fixture(scope="module")
def images(spark, sf001):
    files = read_table(spark, sf001, "micrographs").collect()
    return {r.path: _read_tiff(bytes(r.content)) for r in files}


@pytest.fixture(scope="module")
def footers(spark, sf001):
    return {r.path: r.footer_rows for r in jc.resolve_instrument(spark, sf001).collect()}


def test_decode_and_convert(spark, sf001, images):
    decoded = {r.path: r for r in ji.decode_images(spark, sf001).collect()}
    assert set(decoded) == {p for p, a in images.items() if a is not None}
    chw = {r.path: r for r in ji.to_channels_first(spark, sf001).collect()}
    for path, r in decoded.items():
        assert bytes(r.data) == images[path].astype(images[path].dtype.newbyteorder("<")).tobytes()
        assert bytes(chw[path].data) == _chw8(images[path]).tobytes()


def test_trim_and_grid(spark, sf001, images, footers):
    trimmed = {r.path: r for r in ji.trim_footer(spark, sf001).collect()}
    expected = {p for p, a in images.items() if a is not None and footers.get(p) is not None
                and a.shape[0] > footers[p]}
    assert set(trimmed) == expected
    tiles = {}
    for r in ji.crop_grid(spark, sf001, size=64).collect():
        tiles.setdefault(r.path, []).append(r)
    for path in expected:
        body = _chw8(images[path])[:, : images[path].shape[0] - footers[path], :]
        h, w = body.shape[1:]
        got = sorted(tiles.get(path, []), key=lambda r: r.patch_index)
        assert len(got) == (h // 64) * math.ceil(w / 64)
        for r in got:
            window = body[:, r.top:r.top + r.height, r.left:r.left + r.width]
            assert bytes(r.data) == np.ascontiguousarray(window).tobytes()


def test_dark_flags_and_channel_stats(spark, sf001, images, footers):
    flags = {r.path: r for r in ji.flag_dark_images(spark, sf001).collect()}
    for path, r in flags.items():
        body = _chw8(images[path])[:, : images[path].shape[0] - footers[path], :]
        assert r.max_value == int(body.max()) and r.is_dark == (body.max() < 100)
    per = {}
    for a in images.values():
        if a is None:
            continue
        chw = _chw8(a).reshape(_chw8(a).shape[0], -1) / 255.0
        for c in range(chw.shape[0]):
            per.setdefault(c, []).append((chw[c].mean(), chw[c].std(ddof=1)))
    stats = {r.channel: r for r in ji.channel_stats(spark, sf001).collect()}
    for c, vals in per.items():
        assert stats[c].n_images == len(vals)
        assert abs(stats[c].mean - np.mean([m for m, _ in vals])) < 1e-9
        assert abs(stats[c].std - np.mean([s for _, s in vals])) < 1e-9
