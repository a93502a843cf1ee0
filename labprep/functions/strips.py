"""Decompression of TIFF strips, for images saved by other programs: PackBits, LZW and Deflate."""

from __future__ import annotations

import zlib

UNCOMPRESSED, LZW, DEFLATE, OLD_DEFLATE, PACKBITS = 1, 5, 8, 32946, 32773


def unpack_bits(data: bytes) -> bytes:
    """Runs: a count below 128 copies that many bytes and one more, one above 128 repeats the next byte."""
    out, at = bytearray(), 0
    while at < len(data):
        n = data[at]
        if n < 128:
            out += data[at + 1 : at + n + 2]
            at += n + 2
        else:
            if n > 128:
                out += data[at + 1 : at + 2] * (257 - n)
            at += 2 if n > 128 else 1
    return bytes(out)


def unpack_lzw(data: bytes) -> bytes:
    """Codes of 9 to 12 bits, high bit first; 256 empties the table and 257 ends the strip.

    Codes grow by a bit one entry before the table needs it, as TIFF writers do.
    """
    start = [bytes([i]) for i in range(256)] + [b"", b""]
    table, out, last = list(start), [], b""
    width, held, bits = 9, 0, 0
    for byte in data:
        held, bits = held << 8 | byte, bits + 8
        if bits < width:
            continue
        bits -= width
        code, held = held >> bits, held & ((1 << bits) - 1)
        if code == 257:
            break
        if code == 256:
            table, last, width = list(start), b"", 9
            continue
        if code < len(table):
            entry = table[code]
        elif code == len(table) and last:
            entry = last + last[:1]
        else:
            raise ValueError("unknown code")
        out.append(entry)
        if last:
            table.append(last + entry[:1])
            if len(table) + 1 >= 1 << width and width < 12:
                width += 1
        last = entry
    return b"".join(out)


def unpack(data: bytes, compression: int) -> bytes:
    """The samples of a strip; ``ValueError`` with a reason if they can't be read."""
    if compression == UNCOMPRESSED:
        return data
    if compression == PACKBITS:
        return unpack_bits(data)
    if compression == LZW:
        return unpack_lzw(data)
    if compression in (DEFLATE, OLD_DEFLATE):
        try:
            return zlib.decompress(data)
        except zlib.error:
            raise ValueError("truncated") from None
    raise ValueError(f"unsupported: compression {compression}")
