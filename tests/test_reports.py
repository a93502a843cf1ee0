"""Reports recomputed in plain Python from the rows they summarize."""

from __future__ import annotations

from collections import defaultdict

from labprep.jobs import pairs as jp
from labprep.jobs import reports as jr
from labprep.jobs import signals as js
from labprep.presets import ROUTES


def test_scan_profile(spark, sf001):
    points = defaultdict(list)
    for r in js.scan_signals(spark, sf001).collect():
        points[r.path].append((r.pos, r.x, r.y))
    profile = {r.path: r for r in js.scan_profile(spark, sf001).collect()}
    assert set(profile) == set(points)
    for path, pts in points.items():
        pts.sort()
        xs = [x for _, x, _ in pts if x is not None]
        r = profile[path]
        assert r.n_points == len(pts)
        assert (r.x_min, r.x_max) == (min(xs), max(xs))
        assert r.n_in_range == sum(1 for x in xs if 10 <= x <= 70)
        assert r.repeated_x == (len(set(xs)) < len(xs))
        ordered = [x for _, x, _ in pts]
        assert r.unsorted == any(b is not None and a is not None and b < a for a, b in zip(ordered, ordered[1:]))


def test_fold_reports(spark, sf001):
    folded = jp.assign_folds(spark, sf001, seed=3).collect()
    pairs = {(r.manifest_path, r.record_index, r.sem_index): r for r in jp.explode_pairs(spark, sf001).collect()}
    folds = defaultdict(set)
    balance = defaultdict(int)
    for r in folded:
        p = pairs[(r.manifest_path, r.record_index, r.sem_index)]
        folds[("scan", p.xrd_file)].add(r.fold)
        folds[("image", p.sem_file)].add(r.fold)
        if p.route in ROUTES and p.finalmat in ("U3O8", "UO2", "UO3"):
            balance[(r.fold, ROUTES.index(p.route))] += 1
    leaks = {(r.kind, r.file): list(r.folds) for r in jp.fold_leakage_report(spark, sf001, seed=3).collect()}
    assert leaks == {k: sorted(v) for k, v in folds.items() if k[1] is not None and len(v) >= 2}
    got = {(r.fold, r.route_label): r.n for r in jp.route_fold_balance(spark, sf001, seed=3).collect()}
    assert got == dict(balance)


def test_quarantine_reasons_are_known(spark, odd):
    reasons = {r.reason for r in jr.quarantine_bad_inputs(spark, odd).collect()}
    assert reasons <= {"short_name", "bad_image", "bad_suffix", "empty", "bad_dialect", "bad_archive", "bad_json"}
