"""TIFF decoding, pixel steps, crops and PNG round trips on hand-built images (made up for the test)."""

from __future__ import annotations

import struct

import numpy as np
import pytest

from labprep.functions import pixels as px


def tiff(pixels: np.ndarray, header: str | None = None) -> bytes:
    """A little-endian, uncompressed, one-strip TIFF of an (H, W, C) uint8/uint16 array."""
    h, w, c = pixels.shape
    bits = 16 if pixels.dtype == np.uint16 else 8
    data = pixels.astype("<u2").tobytes() if bits == 16 else pixels.tobytes()
    extra = (header.encode("latin-1") + b"\0") if header else b""
    entries = [(256, 4, 1, w), (257, 4, 1, h), (258, 3, 1, bits), (259, 3, 1, 1), (262, 3, 1, 1 if c == 1 else 2),
               (273, 4, 1, 0), (277, 3, 1, c), (278, 4, 1, h), (279, 4, 1, len(data))]
    if header:
        entries.append((34682, 2, len(extra), 0))
    n = len(entries)
    ifd_size = 2 + 12 * n + 4
    data_at = 8 + ifd_size
    extra_at = data_at + len(data)
    out = bytearray(b"II*\x00" + struct.pack("<I", 8) + struct.pack("<H", n))
    for tag, kind, count, value in entries:
        if tag == 273:
            value = data_at
        if tag == 34682:
            value = extra_at
        if kind == 3 and count == 1:
            out += struct.pack("<HHIHH", tag, kind, count, value, 0)
        else:
            out += struct.pack("<HHII", tag, kind, count, value)
    out += struct.pack("<I", 0)
    return bytes(out) + data + extra


def test_decode_16_bit_and_to_8bit():
    values = np.array([0, 255, 256, 25599, 25600, 65535], dtype=np.uint16).reshape(1, 6, 1)
    img = px.decode_tiff(tiff(values))
    assert img.bits == 16 and img.pixels.shape == (1, 6, 1)
    assert px.to_8bit(img.pixels).ravel().tolist() == [0, 0, 1, 99, 100, 255]


def test_truncated_and_foreign_files_are_rejected():
    good = tiff(np.zeros((4, 4, 1), dtype=np.uint8))
    for blob in (good[:-3], b"GIF89a....", b""):
        with pytest.raises(px.DecodeError):
            px.decode_tiff(blob)


@pytest.mark.parametrize("shape,want", [((2, 5, 1), (3, 2, 5)), ((2, 5, 3), (3, 2, 5)), ((2, 5, 4), (4, 2, 5))])
def test_channels_first(shape, want):
    assert px.to_channels_first(np.zeros(shape, dtype=np.uint8)).shape == want


def test_grid_boxes():
    assert px.grid_boxes(11, 10, 4) == [(1, 0, 4, 4), (1, 4, 4, 4), (1, 8, 4, 2),
                                        (5, 0, 4, 4), (5, 4, 4, 4), (5, 8, 4, 2)]
    boxes = px.grid_boxes(824, 1024, 256)
    assert len(boxes) == 12 and sorted({b[0] for b in boxes}) == [28, 284, 540]
    assert px.grid_boxes(3, 8, 4) == []


def test_random_boxes_stay_in_bounds_and_are_reproducible():
    a = px.random_boxes(300, 400, 256, 10, 7, "abc")
    assert a == px.random_boxes(300, 400, 256, 10, 7, "abc")
    assert all(0 <= t <= 44 and 0 <= left <= 144 for t, left, _, _ in a)
    assert px.random_boxes(256, 256, 256, 10, 0, "k") == [(0, 0, 256, 256)] * 10
    with pytest.raises(px.DecodeError):
        px.random_boxes(255, 400, 256, 10, 0, "k")


def test_png_round_trip():
    rng = np.random.default_rng(0)
    for c in (3, 4):
        chw = rng.integers(0, 256, (c, 7, 9), dtype=np.uint8)
        hwc = px.decode_png(px.encode_png(chw))
        assert np.array_equal(hwc, np.transpose(chw, (1, 2, 0)))


def test_nothing_is_left_of_an_image_shorter_than_its_footer():
    from labprep.functions.pixels import trim_rows

    assert trim_rows(np.ones((3, 50, 4), np.uint8), 79).shape == (3, 0, 4)
    assert trim_rows(np.ones((3, 80, 4), np.uint8), 79).shape == (3, 1, 4)
