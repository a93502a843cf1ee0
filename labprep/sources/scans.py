"""Diffraction scan readers: one row per file with its points as an array.

A scan is small (hundreds to tens of thousands of points) and always comes from one file,
so each file's points stay in one row (``points array<struct<pos, x, y>>``). Every later
signal step then runs as array expressions inside that row: no shuffle is needed to gather
a scan's points, and the whole preprocessing is one map-only stage.

Text files come in five dialects told apart by the first line; ``.brml`` archives are zip files whose
member ``Experiment0/RawData0.xml`` holds the points. One Arrow-batched function reads all of them, so
a folder of mixed formats is scanned once.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labprep.functions.arrays import let
from labprep.functions.large_rows import large_row_udf
from labprep.presets import ARCHIVE_MEMBER, DATUM_SCHEMA
from labprep.sources.files import base_name

POINT_TYPE = "array<struct<pos:int,x:double,y:double>>"

TEXT_SUFFIXES = ("txt", "csv")
ARCHIVE_SUFFIXES = ("brml",)


def suffix(path: Column | str) -> Column:
    """Text after the last dot of the base name (case kept), empty when none."""
    name = base_name(F.col(path) if isinstance(path, str) else path)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def not_hidden(path: str = "path") -> Column:
    """Base name does not start with ``_`` or ``.`` (a folder listing leaves such entries out)."""
    name = base_name(path)
    return ~name.startswith("_") & ~name.startswith(".")


def reader(path: Column | str) -> Column:
    """Which reader takes a file: ``text``, ``archive`` or ``none``.

    Files with equal bytes and the same reader have equal results.
    """
    ending = suffix(path)
    return (F.when(ending.isin(*TEXT_SUFFIXES), "text").when(ending.isin(*ARCHIVE_SUFFIXES), "archive")
            .otherwise("none"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _points_from_fields(lines: Column, sep_regex: str, xi: Column | int, yi: Column | int) -> Column:
    """``(pos, x, y)`` per line from fields ``xi`` and ``yi`` (0-based) of each line."""
    def number(field):
        # A cast alone also reads "9d" and "NaN".
        return F.when(_strip(field).rlike(_NUMBER.pattern), _strip(field).try_cast("double"))

    def parse(idx):
        def point(line, i):
            fields = F.split(line, sep_regex)
            return F.struct(i.cast("int").alias("pos"), number(F.get(fields, idx["xi"])).alias("x"),
                            number(F.get(fields, idx["yi"])).alias("y"))
        return F.transform(lines, point)
    index = F.struct((F.lit(xi) if isinstance(xi, int) else xi).alias("xi"),
                     (F.lit(yi) if isinstance(yi, int) else yi).alias("yi"))
    return let(index, parse)


_ASCII_SPACE = " \t\n\r\f\v"
_WHITESPACE = re.compile(r"[ \t\n\r\f\v]+")
_LINE_BREAK = re.compile(r"\r\n|\n|\r")
_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

# First-line markers of the text dialects, tested in this order.
DIALECT_MARKERS = [(";RAW4.00", "raw4"), ("[Measurement conditions]", "conditions"), ("[°2Th.]", "tabbed"),
                   ("Angle", "two_column"), ("Commander Sample ID", "two_column"), ("PDF#", "card")]
# Section line after which (one line further) the data of a sectioned dialect starts.
SECTION_MARKERS = {"raw4": "[Data]", "conditions": "[Scan points]"}
# Card dialect: 0-based line naming the columns, and the two column names used.
CARD_HEADER_LINE = 16
CARD_COLUMNS = ("2-Theta", "I(f)")

SCAN_STRUCT = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("points", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()), T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType())]))),
])


def _number(text: str | None) -> float | None:
    if text is None:
        return None
    text = text.strip(_ASCII_SPACE)
    return float(text) if _NUMBER.match(text) else None


def _field(fields: list[str], i: int) -> str | None:
    return fields[i] if 0 <= i < len(fields) else None


def parse_text_scan(blob: bytes | None) -> dict:
    """Rejection reason and ``(pos, x, y)`` points of one text scan file.

    Lines are trimmed and blank lines dropped (LF, CRLF or CR). The first line picks the
    dialect; data starts one line after the line following the section marker, at line 2
    for tab and two-column files, and at line 18 for cards whose line 17 names the columns.
    """
    if not blob:
        return {"reason": "empty", "detail": "no bytes", "points": None}
    try:
        text = bytes(blob).decode("utf-8")
    except UnicodeDecodeError:
        text = bytes(blob).decode("latin-1")
    lines = [ln for ln in (raw.strip(_ASCII_SPACE) for raw in _LINE_BREAK.split(text)) if ln]
    first = lines[0] if lines else ""
    dialect = next((name for marker, name in DIALECT_MARKERS if marker in first), None)
    if dialect is None:
        return {"reason": "bad_dialect", "detail": "unknown first line", "points": None}
    xi, yi, sep = 0, 1, None
    if dialect in SECTION_MARKERS:
        marker = SECTION_MARKERS[dialect]
        if marker not in lines:
            return {"reason": "bad_dialect", "detail": f"missing {marker}", "points": None}
        start, sep = lines.index(marker) + 2, ","
    elif dialect == "tabbed":
        start, sep = 1, "\t"
    elif dialect == "two_column":
        start = 1
    else:
        header = _WHITESPACE.split(lines[CARD_HEADER_LINE]) if len(lines) > CARD_HEADER_LINE else []
        if CARD_COLUMNS[0] not in header or CARD_COLUMNS[1] not in header:
            return {"reason": "bad_dialect", "detail": "missing card columns", "points": None}
        start, xi, yi = CARD_HEADER_LINE + 1, header.index(CARD_COLUMNS[0]), header.index(CARD_COLUMNS[1])
    points = []
    for pos, line in enumerate(lines[start:]):
        fields = line.split(sep) if sep else _WHITESPACE.split(line)
        points.append({"pos": pos, "x": _number(_field(fields, xi)), "y": _number(_field(fields, yi))})
    return {"reason": None, "detail": None, "points": points}


def datum_points(datum_texts: Column) -> Column:
    """Points from ``Datum`` texts of five comma fields: x is the third, y the fifth."""
    return _points_from_fields(datum_texts, ",", 2, 4).cast(POINT_TYPE)


def xml_points(xml: Column | str) -> Column:
    """Points of every ``DataRoutes/DataRoute/Datum`` element under the root, in document order."""
    routes = F.from_xml(xml, DATUM_SCHEMA)["DataRoutes"]
    empty = F.array().cast("array<string>")
    texts = F.flatten(F.transform(routes, lambda r: F.flatten(
        F.transform(r["DataRoute"], lambda d: F.coalesce(d["Datum"], empty)))))
    return datum_points(texts)


def _member(blob: bytes | None) -> tuple[bytes, ET.Element] | None:
    """The archive's XML member, read in memory, and its root; None for a bad archive."""
    try:
        with zipfile.ZipFile(io.BytesIO(blob or b"")) as zf:
            xml = zf.read(ARCHIVE_MEMBER)
        return xml, ET.fromstring(xml)
    except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError, EOFError, ValueError, RuntimeError):
        return None


@large_row_udf(T.StringType())
def archive_member_text(content: pa.Array) -> pa.Array:
    """Text of the well-formed XML member ``Experiment0/RawData0.xml``; NULL for a bad archive."""
    members = [_member(b) for b in content.to_pylist()]
    return pa.array([m and m[0].decode("utf-8", errors="replace") for m in members], type=pa.string())


def parse_archive(blob: bytes | None) -> dict:
    """Rejection reason and points of one ``.brml`` archive: the third and fifth field of every ``Datum``."""
    if not blob:
        return {"reason": "empty", "detail": "no bytes", "points": None}
    member = _member(blob)
    if member is None:
        return {"reason": "bad_archive", "detail": "not a zip archive holding " + ARCHIVE_MEMBER, "points": None}
    lines = [(d.text or "").split(",") for d in member[1].findall("DataRoutes/DataRoute/Datum")]
    points = [{"pos": i, "x": _number(_field(f, 2)), "y": _number(_field(f, 4))} for i, f in enumerate(lines)]
    return {"reason": None, "detail": None, "points": points}


def parse_scan(path: str, blob: bytes | None) -> dict:
    """``reason``, ``detail`` and ``points`` of one scan file, read by the suffix of its name."""
    name = path.rsplit("/", 1)[-1]
    ending = name.rsplit(".", 1)[1] if "." in name else ""
    if ending in ARCHIVE_SUFFIXES:
        return parse_archive(blob)
    if ending in TEXT_SUFFIXES:
        return parse_text_scan(blob)
    return {"reason": "bad_suffix", "detail": f"suffix {ending}", "points": None}


_SCAN_ARROW = pa.struct([("reason", pa.string()), ("detail", pa.string()),
                         ("points", pa.list_(pa.struct([("pos", pa.int32()), ("x", pa.float64()), ("y", pa.float64())])))])


@large_row_udf(SCAN_STRUCT)
def _scan(path: pa.Array, content: pa.Array) -> pa.Array:
    return pa.array([parse_scan(p.as_py(), c.as_py()) for p, c in zip(path, content)], type=_SCAN_ARROW)


# Evaluated once per file: its result is never copied into later filters.
scan = _scan.asNondeterministic()


def read_scans(files: DataFrame) -> DataFrame:
    """``path, points, reason, detail`` for every diffraction file of any format, in one scan.

    Suffixes are case-sensitive: ``.brml`` archives, ``.txt`` and ``.csv`` text; anything
    else is rejected (``bad_suffix``). ``reason`` is NULL for usable files.
    """
    return files.select("path", scan("path", "content").alias("scan")).select("path", "scan.points", "scan.reason", "scan.detail")


def explode_points(scans: DataFrame, points: str = "points") -> DataFrame:
    """Long form: one ``(path, pos, x, y)`` row per point."""
    return scans.select("path", F.inline(points))
