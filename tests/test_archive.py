"""Archive pictures matched with micrographs, on images made up for the test."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from labprep.functions.strips import unpack_bits, unpack_lzw
from tests.test_images import tiff


def deflated(pixels: np.ndarray) -> bytes:
    """The TIFF with its one strip, which lies at the end, compressed by Deflate."""
    plain, size = tiff(pixels), pixels.nbytes
    packed = zlib.compress(plain[-size:])
    head = plain[:-size].replace(struct.pack("<HHIHH", 259, 3, 1, 1, 0), struct.pack("<HHIHH", 259, 3, 1, 8, 0))
    return head.replace(struct.pack("<HHII", 279, 4, 1, size), struct.pack("<HHII", 279, 4, 1, len(packed))) + packed


def codes(*values: int) -> bytes:
    bits = "".join(f"{v:09b}" for v in values)
    return int(bits.ljust(-(-len(bits) // 8) * 8, "0"), 2).to_bytes(-(-len(bits) // 8), "big")


def test_strips():
    assert unpack_bits(bytes([2, 1, 2, 3, 128, 254, 7, 0, 9])) == bytes([1, 2, 3, 7, 7, 7, 9])
    assert unpack_lzw(codes(256, 7, 258, 8, 258, 256, 5, 257)) == bytes([7, 7, 7, 8, 7, 7, 5])
