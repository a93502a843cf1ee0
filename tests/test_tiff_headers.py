"""Instrument header fields lifted from TIFF bytes (headers made up for the test)."""

from __future__ import annotations

import numpy as np

from labprep.functions.tiff import with_header_fields
from tests.test_images import tiff

PIXELS = np.zeros((3, 4, 1), dtype=np.uint8)
FULL = ("[System]\r\nSystemType = Helios 600 \r\nDnumber=D1\r\n[Detectors]\r\nName=TLD\r\n"
        "[ETD]\r\nSignal=CN\r\n[TLD]\r\nMode=x\r\nSignal= SE\r\n[EBeam]\r\nHFW=5.12e-06\r\n")
CASES = {
    "full": tiff(PIXELS, FULL),
    "lf": tiff(PIXELS, FULL.replace("\r\n", "\n")),
    "no_signal": tiff(PIXELS, "[Detectors]\nName=T1\n[T1]\nMode=a\n[EBeam]\nHFW=oops\n"),
    "repeat": tiff(PIXELS, "[System]\nSystemType=Teneo\nSystemType=Other\n[System]\nDnumber=D8217\n"),
    "no_tag": tiff(PIXELS),
    "not_tiff": b"\x89PNG\r\n\x1a\n....",
    "truncated": tiff(PIXELS, FULL)[:40],
    "byte_tag": tiff(PIXELS, FULL).replace(b"\x7a\x87\x02\x00", b"\x7a\x87\x01\x00"),
}


def test_header_fields(spark):
    df = spark.createDataFrame([(k, v) for k, v in CASES.items()], "path string, content binary")
    got = {r.path: r for r in with_header_fields(df).collect()}
    for name in ("full", "lf"):
        r = got[name]
        assert (r.has_header, r.detector_name, r.signal, r.system_type, r.dnumber, r.hfw_m) == \
            (True, "TLD", "SE", "Helios 600", "D1", 5.12e-06), name
    r = got["no_signal"]
    assert (r.detector_name, r.signal, r.hfw_m) == ("T1", None, None)
    r = got["repeat"]
    assert (r.system_type, r.dnumber, r.detector_name) == ("Teneo", "D8217", None)
    for name in ("no_tag", "not_tiff", "truncated", "byte_tag"):
        r = got[name]
        assert not r.has_header and r.detector_name is None and r.signal is None, name
