"""Instrument headers read from TIFF bytes with native Spark expressions.

Microscopes store an INI-style text header (``[System]``, ``[Detectors]``, ``[EBeam]`` ...)
in TIFF tag 34682. The catalog needs five fields of it for every file. Reading them with
column expressions keeps the whole catalog job inside the JVM: only the bytes of the first
image-file directory (IFD) and the tag's text are touched, and no file content is shipped
to Python workers.

Only little-endian TIFF is recognised; anything else (other formats, truncated files, files
without the tag) yields no header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.presets import HEADER_TAG

ASCII = 2  # the type of a text tag
_LE_MAGIC = bytearray(b"II*\x00")


def _hexbytes(content: Column, offset: Column, n: int) -> Column:
    return F.hex(F.substring(content, offset + 1, F.lit(n)))


def le16(content: Column, offset: Column) -> Column:
    """Unsigned little-endian 16-bit integer at a 0-based byte offset."""
    h = _hexbytes(content, offset, 2)
    return F.conv(F.concat(F.substring(h, 3, 2), F.substring(h, 1, 2)), 16, 10).cast("long")


def le32(content: Column, offset: Column) -> Column:
    """Unsigned little-endian 32-bit integer at a 0-based byte offset."""
    h = _hexbytes(content, offset, 4)
    swapped = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    return F.conv(swapped, 16, 10).cast("long")


def _le_hex(h: Column, start: int, nbytes: int) -> Column:
    """Unsigned little-endian integer from ``nbytes`` bytes of a hex string, from byte ``start``."""
    pairs = [F.substring(h, 2 * (start + i) + 1, 2) for i in reversed(range(nbytes))]
    return F.conv(F.concat(*pairs), 16, 10).cast("long")


def _tag_hex(tag: int) -> str:
    """Hex text of a tag number as its two little-endian bytes appear in the file."""
    return f"{tag & 0xFF:02X}{tag >> 8:02X}"


def with_header_text(df: DataFrame, content: str = "content", out: str = "header_text",
                     tag: int = HEADER_TAG) -> DataFrame:
    """Add the text of an ASCII tag of the first IFD of a little-endian TIFF (NULL when unreadable).

    The IFD's entry block is hex-encoded once and the tag's 12-byte entry is found with one
    regular expression anchored at entry boundaries, so the whole lookup is plain string
    functions that whole-stage code generation compiles. The text is decoded as Latin-1 with
    trailing NUL characters dropped.
    """
    b = F.col(content)
    size = F.length(b).cast("long")
    ifd = le32(b, F.lit(4))
    staged = df.withColumn("__ifd", F.when((F.substring(b, 1, 4) == F.lit(_LE_MAGIC)) & (size >= 8), ifd))
    n = le16(b, F.col("__ifd"))
    staged = staged.withColumn("__n", F.when(size >= F.col("__ifd") + 2, n))
    block_ok = (F.col("__n") > 0) & (size >= F.col("__ifd") + 2 + F.col("__n") * 12)
    block = F.hex(F.substring(b, (F.col("__ifd") + 3).cast("int"), (F.col("__n") * 12).cast("int")))
    pattern = f"^((?:[0-9A-F]{{24}})*?)({_tag_hex(tag)}[0-9A-F]{{20}})"
    staged = (staged.withColumn("__block", F.when(block_ok, block))
              .withColumn("__entry", F.regexp_extract("__block", pattern, 2))
              .withColumn("__before", F.length(F.regexp_extract("__block", pattern, 1))))
    e = F.col("__entry")
    kind, count, value = _le_hex(e, 2, 2), _le_hex(e, 4, 4), _le_hex(e, 8, 4)
    inline_at = F.col("__ifd") + 2 + F.col("__before") / 2 + 8
    at = F.when(count <= 4, inline_at).otherwise(value)
    staged = (staged.withColumn("__count", F.when(F.length(e) == 24, count))
              .withColumn("__kind", kind).withColumn("__at", at.cast("long")))
    found = (F.col("__count").isNotNull() & (F.col("__kind") == ASCII) & (F.col("__count") > 0)
             & (F.col("__at") + F.col("__count") <= size))
    text = F.decode(F.substring(b, (F.col("__at") + 1).cast("int"), F.col("__count").cast("int")), "ISO-8859-1")
    return (staged.withColumn(out, F.when(found, F.regexp_replace(text, "\u0000+$", "")))
            .drop("__ifd", "__n", "__block", "__entry", "__before", "__count", "__kind", "__at"))


_SPACE = "[ \\t\\x0B\\f\\r]"


def _quoted(name: Column | str) -> Column:
    """A regular-expression literal matching ``name`` exactly."""
    c = F.lit(name) if isinstance(name, str) else name
    return F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def ini_value(text: Column, section: Column | str, key: str) -> Column:
    """Value of the first ``key=value`` line below a ``[section]`` line, before the next section.

    Lines are ``[section]`` headers or ``key=value`` entries (split at the first ``=``); names
    and values are trimmed; LF and CRLF endings both work; sections may repeat and the first
    matching entry wins. NULL when absent.
    """
    header = F.concat(F.lit(f"(?md)^{_SPACE}*\\[{_SPACE}*"), _quoted(section), F.lit(f"{_SPACE}*\\]{_SPACE}*$"))
    other = F.lit(f"(?:(?!^{_SPACE}*\\[[^\\n]*\\]{_SPACE}*$)(?s:.))*?")
    line = F.concat(F.lit(f"^{_SPACE}*"), _quoted(key), F.lit(f"{_SPACE}*=([^\\n]*)$"))
    pattern = F.concat(header, other, line)
    hit = F.get(F.regexp_extract_all(text, pattern, F.lit(1)), 0)
    return F.regexp_replace(hit, f"^{_SPACE}+|{_SPACE}+$", "")


HEADER_FIELDS = ["has_header", "detector_name", "signal", "system_type", "dnumber", "hfw_m"]


def with_header_fields(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``has_header`` and the five instrument fields used by the catalog.

    ``signal`` is read from the section named after the detector.
    """
    parsed = with_header_text(df, content, "__text")
    text = F.col("__text")
    named = parsed.withColumn("detector_name", ini_value(text, "Detectors", "Name"))
    return (named
            .withColumn("has_header", text.isNotNull())
            .withColumn("signal", ini_value(text, F.col("detector_name"), "Signal"))
            .withColumn("system_type", ini_value(text, "System", "SystemType"))
            .withColumn("dnumber", ini_value(text, "System", "Dnumber"))
            .withColumn("hfw_m", ini_value(text, "EBeam", "HFW").try_cast("double"))
            .drop("__text"))
