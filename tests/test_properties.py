"""Property tests: generated inputs, one Spark job per property, checked against plain Python."""

from __future__ import annotations

import re
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labprep.functions.names import normalize_particle, normalize_replicate, strip_units
from labprep.operators import signals as S
from labprep.sources.scans import POINT_TYPE

TOKENS = st.lists(st.text(alphabet="0123456789.,-xkKµumCRTNAPartpicle ", max_size=12), min_size=1, max_size=40)


def _strip(v: str) -> str:
    return "NA" if v == "NA" else ".".join(re.findall(r"[0-9]+[.]?[0-9]*|[.][0-9]+", v))


def _particle(v: str) -> str:
    rest = v.lower().replace("particle", "").replace("part", "")
    if re.fullmatch(r"[0-9]+", rest) and int(rest) <= 26:
        rest = chr(96 + int(rest))
    return "part" + rest


def _replicate(v: str) -> str:
    low = v.lower().replace("replicate", "rep")
    return low if "rep" in low else "rep" + low


@settings(max_examples=15, deadline=None)
@given(values=TOKENS)
def test_token_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", strip_units("v").alias("s"), normalize_particle("v").alias("p"),
                     normalize_replicate("v").alias("r")).collect()
    for r in rows:
        assert (r.s, r.p, r.r) == (_strip(r.v), _particle(r.v), _replicate(r.v)), r.v


POINTS = st.lists(st.tuples(st.integers(0, 800).map(lambda v: v / 10), st.floats(0, 1000)), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None)
@given(scans=st.lists(POINTS, min_size=1, max_size=5))
def test_resampling_matches_numpy(spark, scans):
    rows = [(i, [(j, float(x), float(y)) for j, (x, y) in enumerate(pts)]) for i, pts in enumerate(scans)]
    df = spark.createDataFrame(rows, f"id int, points {POINT_TYPE}")
    got = {r.id: r.g for r in df.select("id", S.resample_linear("points", 10.0, 70.0, 97).alias("g")).collect()}
    grid = np.linspace(10, 70, 97)
    for i, pts in enumerate(scans):
        order = np.lexsort((np.arange(len(pts)), [x for x, _ in pts]))
        xs = np.array([pts[k][0] for k in order])
        ys = np.array([pts[k][1] for k in order])
        assert np.allclose([e.y for e in got[i]], np.interp(grid, xs, ys), atol=1e-7, rtol=1e-9)


SECTIONS = st.sampled_from(["System", "Detectors", "EBeam", "TLD", "T1", "Sys tem", "A+B"])
KEYS = st.sampled_from(["Name", "Signal", "SystemType", "Dnumber", "HFW", "Mode"])
VALUES = st.text(alphabet="abcXYZ0123.+- =\t", max_size=8)
LINES = st.one_of(
    SECTIONS.map(lambda s: f"[{s}]"),
    st.tuples(KEYS, VALUES, st.sampled_from(["", " ", "\t"])).map(lambda t: f"{t[2]}{t[0]}{t[2]}={t[1]}"),
    st.sampled_from(["", "junk line", "[unclosed", "  "]),
)


def _ini(text: str) -> dict:
    found, section = {}, ""
    for raw in text.split("\n"):
        line = raw.strip(" \t\x0b\f\r")
        if line.startswith("[") and line.endswith("]") and len(line) >= 2:
            section = line[1:-1].strip(" \t\x0b\f\r")
        elif "=" in line:
            key, value = line.split("=", 1)
            found.setdefault((section, key.strip(" \t\x0b\f\r")), value.strip(" \t\x0b\f\r"))
    return found


@settings(max_examples=10, deadline=None)
@given(docs=st.lists(st.lists(LINES, max_size=12), min_size=1, max_size=6), crlf=st.booleans())
def test_ini_lookup_matches_python(spark, docs, crlf):
    from labprep.functions.tiff import ini_value

    sep = "\r\n" if crlf else "\n"
    texts = [sep.join(lines) for lines in docs]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    pairs = [("System", "SystemType"), ("Detectors", "Name"), ("EBeam", "HFW"), ("TLD", "Signal"), ("A+B", "Mode")]
    cols = [ini_value(F.col("t"), s, k).alias(f"c{i}") for i, (s, k) in enumerate(pairs)]
    for text, row in zip(texts, df.select("t", *cols).collect()):
        want = _ini(text)
        for i, key in enumerate(pairs):
            assert row[f"c{i}"] == want.get(key), (text, key)


def _tiff_with_text(text: bytes, extra_tags: list[int], ifd_at_end: bool) -> bytes:
    """A minimal little-endian TIFF whose first IFD holds ``extra_tags`` and tag 34682 = ``text``."""
    payload = b"\x00" * 16
    entries = [(t, 3, 1, 7) for t in extra_tags]
    inline = len(text) <= 4
    body = bytearray(b"II*\x00\x00\x00\x00\x00")
    text_at = None
    if not inline:
        text_at = len(body)
        body += text
    body += payload
    ifd = len(body)
    entries.append((34682, 2, len(text), 0))
    block = bytearray(struct.pack("<H", len(entries)))
    for tag, kind, count, value in entries:
        if tag == 34682:
            field = text.ljust(4, b"\x00") if inline else struct.pack("<I", text_at)
            block += struct.pack("<HHI", tag, kind, count) + field
        else:
            block += struct.pack("<HHIHH", tag, kind, count, value, 0)
    block += struct.pack("<I", 0)
    body += block
    struct.pack_into("<I", body, 4, ifd)
    if not ifd_at_end:
        body += b"\x00" * 8
    return bytes(body)


@settings(max_examples=10, deadline=None)
@given(cases=st.lists(st.tuples(st.binary(min_size=1, max_size=40).filter(lambda b: b"\x00" not in b),
                                st.lists(st.integers(256, 40000).filter(lambda t: t != 34682), max_size=8),
                                st.booleans()), min_size=1, max_size=8))
def test_header_text_found_wherever_it_sits(spark, cases):
    from labprep.functions.tiff import with_header_text

    blobs = [(i, _tiff_with_text(text, tags, end)) for i, (text, tags, end) in enumerate(cases)]
    df = spark.createDataFrame(blobs, "i int, content binary")
    got = {r.i: r.header_text for r in with_header_text(df).select("i", "header_text").collect()}
    for i, (text, _, _) in enumerate(cases):
        assert got[i] == text.decode("latin-1"), (text, cases[i])
