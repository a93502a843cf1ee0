"""Scan readers and signal preprocessing on hand-made scans (made up for the test)."""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from labprep.jobs import signals as js
from labprep.operators import signals as S
from labprep.plans.signals import preprocess_signals, scan_profile
from labprep.session import read_report
from labprep.sources.scans import POINT_TYPE, read_scans, xml_points

FILLER = "".join(f"line {i}\n" for i in range(15))
TEXTS = {
    "raw4.txt": ";RAW4.00\nk=v\n[Data]\nAngle,PSD,\n10,7,\n20,9,\n",
    "cond.csv": "[Measurement conditions]\nk,v\n[Scan points]\nAngle,Intensity,ESD\n10,7,1\n20,9,1\n",
    "tab.txt": "Pos. [°2Th.]\tI\ta\tb\tc\td\te\n10\t7\t0\t0\t0\t0\t0\n20\t9\t0\t0\t0\t0\t0\n",
    "two.txt": "Angle Intensity\n  10  7\n  20  9\n",
    "cmd.txt": "Commander Sample ID S1\n  10  7\n  20  9\n",
    "card.txt": "PDF#00\n" + FILLER + "2-Theta d I(f)\n10 8.8 7\n20 4.4 9\n",
}
XML = b"<RawData><DataRoutes><DataRoute><Datum>1,1,10,5,7</Datum><Datum>1,1,20,10,9</Datum></DataRoute></DataRoutes></RawData>"


def _zip(member: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(member, data)
    return buf.getvalue()


def _files(spark):
    rows = []
    for name, text in TEXTS.items():
        rows.append((f"/x/{name}", text.encode("utf-8")))
        rows.append((f"/x/crlf-{name}", (text.replace("\n", "\r\n") + "\r\n").encode("latin-1")))
    rows += [("/x/a.brml", _zip("Experiment0/RawData0.xml", XML)),
             ("/x/bad.brml", b"not a zip"),
             ("/x/nomember.brml", _zip("other.xml", XML)),
             ("/x/unknown.txt", b"hello\n1 2\n"),
             ("/x/nomarker.txt", b";RAW4.00\n10,7\n"),
             ("/x/scan.raw", b"Angle\n10 7\n"),
             ("/x/_hidden.txt", b"Angle\n10 7\n20 9\n"),
             ("/x/empty.txt", b"")]
    return spark.createDataFrame(rows, "path string, content binary")


def test_every_dialect_and_rejects(spark):
    scans = {r.path: r for r in read_scans(_files(spark)).collect()}
    for path, r in scans.items():
        name = path.rsplit("/", 1)[1].replace("crlf-", "")
        if name in TEXTS or name == "a.brml":
            assert r.reason is None, path
            assert [(p.x, p.y) for p in r.points] == [(10.0, 7.0), (20.0, 9.0)], path
    assert [(p.x, p.y) for p in scans["/x/_hidden.txt"].points] == [(10.0, 7.0), (20.0, 9.0)]
    assert scans["/x/bad.brml"].reason == "bad_archive"
    assert scans["/x/nomember.brml"].reason == "bad_archive"
    assert scans["/x/unknown.txt"].reason == "bad_dialect"
    assert scans["/x/nomarker.txt"].reason == "bad_dialect"
    assert scans["/x/scan.raw"].reason == "bad_suffix"
    assert scans["/x/empty.txt"].reason == "empty"


def test_worked_example_on_a_seven_point_grid(spark):
    pts = [(0, 5.0, 2.0), (1, 20.0, 4.0), (2, 40.0, 12.0), (3, 60.0, 8.0), (4, 80.0, 100.0)]
    df = spark.createDataFrame([(pts,)], f"points {POINT_TYPE}")
    clipped = S.clip_signal(S.subtract_baseline("points"))
    grid = S.resample_linear(clipped, 10.0, 70.0, 7)
    norm = S.normalize_area(grid, 10.0)
    r = df.select(grid.alias("g"), norm.alias("n")).first()
    assert [e.y for e in r.g] == [2, 2, 6, 10, 8, 6, 6]
    assert np.allclose([e.y for e in r.n], np.array([2, 2, 6, 10, 8, 6, 6]) / 360.0)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_resample_matches_numpy_interp(spark, seed):
    rng = np.random.default_rng(seed)
    n = 300
    x = np.round(rng.uniform(5, 75, n), 1)   # repeats and unsorted order on purpose
    y = rng.uniform(0, 1000, n)
    pts = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame([(pts,)], f"points {POINT_TYPE}")
    got = np.array([e.y for e in df.select(S.resample_linear("points").alias("g")).first().g])
    order = np.lexsort((np.arange(n), x))
    grid = np.linspace(10, 70, 4096)
    xs, ys = x[order], y[order]
    want = np.interp(grid, xs, ys)
    # numpy takes the last of repeated x as the right neighbour, as the ordered segments do
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_preprocessed_area_is_one(spark):
    rows = [(f"/x/{k}", v.encode()) for k, v in TEXTS.items()]
    rng = np.random.default_rng(3)
    xs = np.arange(2, 90, 0.05)
    body = "Angle Intensity\n" + "".join(f"{a:.3f} {b:.1f}\n" for a, b in zip(xs, rng.uniform(10, 500, len(xs))))
    rows.append(("/x/long.txt", body.encode()))
    files = spark.createDataFrame(rows, "path string, content binary")
    out = {r.path: r.intensity for r in preprocess_signals(files).signals.collect()}
    v = np.array(out["/x/long.txt"], dtype=np.float64)
    step = 60 / 4095
    assert len(v) == 4096 and (v >= 0).all()
    assert abs(step * (v.sum() - 0.5 * (v[0] + v[-1])) - 1.0) < 1e-5


def test_archive_points_match_the_xpath_reader(spark):
    import os

    from tests.conftest import data_root

    sf = os.path.join(data_root(), "sf0.1")
    by_xpath = sorted(tuple(r) for r in js.scan_xml_points(spark, sf).collect())
    by_archive = sorted(tuple(r) for r in js.scan_archive_points(spark, sf).collect())
    assert by_xpath and by_xpath == by_archive


def test_xml_and_archive_keep_odd_points_in_place(spark):
    xml = XML.replace(b"<Datum>", b"<Datum/><Datum>1,1,9d,5,NaN</Datum><Datum>", 1)
    files = spark.createDataFrame([("/x/a.brml", _zip("Experiment0/RawData0.xml", xml), xml.decode())],
                                  "path string, content binary, xml string")
    want = [(0, None, None), (1, None, None), (2, 10.0, 7.0), (3, 20.0, 9.0)]
    assert [tuple(p) for p in files.select(xml_points("xml")).first()[0]] == want
    assert [tuple(p) for p in read_scans(files).first().points] == want


def test_point_jobs_store_their_rejects(spark, tmp_path):
    files = _files(spark).selectExpr("path", "timestamp'2020-01-01' modificationTime", "length(content) length", "content")
    files.write.parquet(str(tmp_path / "diffraction_files.parquet"))
    for job, rejected in ((js.scan_text_points, {"unknown.txt", "nomarker.txt", "empty.txt"}),
                          (js.scan_archive_points, {"bad.brml", "nomember.brml"}),
                          (js.scan_signals, {"unknown.txt", "nomarker.txt", "empty.txt", "bad.brml", "nomember.brml", "scan.raw"})):
        kept = {r.path for r in job(spark, str(tmp_path)).collect()}
        rejects = {r.path: r.reason for r in read_report(spark, job.__name__, "rejects").collect()}
        assert {p.rsplit("/", 1)[1] for p in rejects} == rejected and not kept & set(rejects) and all(rejects.values())


def test_profile_leaves_out_scans_without_points(spark):
    files = spark.createDataFrame([("/x/none.txt", b"Angle Intensity\n"), ("/x/one.txt", b"Angle Intensity\n10 7\n")],
                                  "path string, content binary")
    assert [(r.path, r.n_points) for r in scan_profile(read_scans(files)).collect()] == [("/x/one.txt", 1)]
