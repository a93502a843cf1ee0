"""File-name parsing, cleaning functions and header rules on hand-made rows (made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labprep.functions import instrument as ins
from labprep.functions.names import (canonical_material, name_is_parseable, normalize_particle,
                                     normalize_replicate, strip_units, with_name_fields)

M = "50000x_1024x884_3.06um_dSDU_400C_8hr_NA_NA_NA_NA"
NAMES = {
    "complete": f"UO2-Direct_{M}_NA_NA_SE_Au_Replicate1_Particle3_001_20200101.tif",
    "missing": f"U3O8_{M}_NA_TLD_Au_2_part27_002_20200102.tif",
    "split": f"Alpha_UO3_{M}_NA_NA_BSE_Au_rep1_partB_003_20200103.tif",
    "collide": f"Am_UO3_{M}_Fe_8wtpct_SE_Au_rep1_part1_004_20200104.tif",
    "thirteen": f"UO4_{M}_Fe_8wtpct.tif",
}


def _parsed(spark):
    rows = [(k, f"/data/sem/p000/b00/{v}") for k, v in NAMES.items()] + [("short", "/data/sem/UO2_50000x.tif")]
    df = spark.createDataFrame(rows, "case string, path string")
    ok = df.where(name_is_parseable("path"))
    return {r["case"]: r for r in with_name_fields(ok).withColumn(
        "material_c", canonical_material("material")).withColumn(
        "replicate_c", normalize_replicate("replicate")).withColumn(
        "particle_c", normalize_particle("particle")).collect()}


def test_name_cases(spark):
    got = _parsed(spark)
    assert "short" not in got
    expect = {  # material, impurity, concentration, detector, coating, replicate, particle, image, date
        "complete": ("UO2", "NA", "NA", "SE", "Au", "rep1", "partc", "001", "20200101"),
        "missing": ("U3O8", "NA", "NA", "TLD", "Au", "rep2", "part27", "002", "20200102"),
        "split": ("alphaUO3", "NA", "NA", "BSE", "Au", "rep1", "partb", "003", "20200103"),
        "collide": ("amorphousUO3", "NA", "Fe", "8wtpct", "SE", "repau", "partrep1", "part1", "004"),
        "thirteen": ("UO4", "Fe", "8wtpct", "NA", "NA", "repna", "partna", "NA", "NA"),
    }
    for case, want in expect.items():
        r = got[case]
        assert (r["material_c"], r["impurity"], r["impurity_concentration"], r["detector"], r["coating"],
                r["replicate_c"], r["particle_c"], r["image"], r["date"]) == want, case


@pytest.mark.parametrize("raw,want", [("NA", "NA"), ("50000x", "50000"), ("3-06um", "3.06"), ("25kx", "25"),
                                      ("-20C", "20"), ("1.5e3", "1.5.3"), ("RT", ""), ("50,000x", "50.000")])
def test_strip_units(spark, raw, want):
    assert spark.range(1).select(strip_units(F.lit(raw))).first()[0] == want


@pytest.mark.parametrize("raw,want", [("Particle1", "parta"), ("26", "partz"), ("27", "part27"),
                                      ("0", "part`"), ("partB", "partb"), ("NA", "partna")])
def test_normalize_particle(spark, raw, want):
    assert spark.range(1).select(normalize_particle(F.lit(raw))).first()[0] == want


@pytest.mark.parametrize("raw,want", [("aUO3", "alphaUO3"), ("AUO3", "amorphousUO3"), ("alphaU3O8", "alphaU3O8"),
                                      ("uo2", "uo2"), ("Na6U7O24", "SDU")])
def test_canonical_material(spark, raw, want):
    assert spark.range(1).select(canonical_material(F.lit(raw))).first()[0] == want


HEADER_CASES = [  # token, detector_name, signal, system_type, dnumber, hfw_m -> mode, detector, hfw
    ("BSE", "TLD", "SE", "Helios 600", "X1", 5e-6, "SE", "Helios", 5.0),
    ("BSE", "ETD", "CN", "Quanta 600", "X1", 5e-6, "BSE", "Quanta", 5.0),
    ("TLD", "TLD", "CN", None, "D8217", 5e-6, "SE", "Nova", 5.0),
    ("NA", "T1", "A+B", "Teneo", "X1", 5e-6, "BSE", "Teneo", 5.0),
    ("Teneo-T2", "ETD", "A+B", None, None, 5e-6, "SE", "Teneo", 5.0),
    ("NA", "T3", "A+B", "Teneo", "X1", 5e-6, "NA", "Teneo", 5.0),
    ("ETD", "ETD", "SE", "Other", "X1", 5e-6, "SE", "NA", 5.0),
    ("ETD", "ETD", "SE", "Other", None, 5e-6, "SE", "ETD", 3.06),
    ("ETD", "ETD", "SE", "Quattro S", None, None, "SE", "Quattro", 3.06),
    ("SE", None, None, None, None, None, "NA", "SE", 3.06),
]


def test_header_rules(spark):
    schema = ("detector string, detector_name string, signal string, system_type string, dnumber string, "
              "hfw_m double, mode string, want_detector string, want_hfw double")
    df = spark.createDataFrame(HEADER_CASES, schema).withColumn("hfw", F.lit("3.06um"))
    out = df.select("mode", "want_detector", "want_hfw", ins.detector_mode().alias("got_mode"),
                    ins.resolved_detector().alias("got_detector"), ins.field_width().alias("got_hfw")).collect()
    for i, r in enumerate(out):
        assert (r.got_mode, r.got_detector, r.got_hfw) == (r.mode, r.want_detector, r.want_hfw), HEADER_CASES[i]
