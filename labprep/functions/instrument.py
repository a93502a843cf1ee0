"""Imaging mode, instrument family and field width from header fields and name tokens.

All three follow ordered rules over the header fields of ``functions.tiff.header_fields``
and the raw Detector token of the file name. The header *gate* passes only when the header
names a detector and that detector's section has a Signal; otherwise no rule runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from labprep.functions.names import hfw_from_name
from labprep.presets import FOOTER_ROWS, INSTRUMENT_FAMILIES, NOVA_DNUMBER


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_gate(detector_name: Column | str = "detector_name", signal: Column | str = "signal") -> Column:
    """True when the header names a detector whose section carries a Signal."""
    return _c(detector_name).isNotNull() & _c(signal).isNotNull()


def detector_mode(token: Column | str = "detector", detector_name: Column | str = "detector_name",
                  signal: Column | str = "signal", system_type: Column | str = "system_type") -> Column:
    """``SE``, ``BSE`` or ``NA``; the first matching rule wins (comparisons are case-sensitive)."""
    token, name, sig = _c(token), _c(detector_name), _c(signal)
    system = F.coalesce(_c(system_type), F.lit("unknown"))
    teneo = system.contains("Teneo") | token.contains("Teneo")
    by_teneo_detector = (F.when((name == "T1") | token.contains("T1"), F.lit("BSE"))
                         .when((name == "T2") | token.contains("T2"), F.lit("SE"))
                         .otherwise(F.lit("NA")))
    rules = (F.when(sig.isin("BSE", "SE"), sig)
             .when(token.isin("BSE", "SE"), token)
             .when(sig == "CN", F.lit("SE"))
             .when(teneo, by_teneo_detector)
             .otherwise(F.lit("NA")))
    return F.when(header_gate(name, sig), rules).otherwise(F.lit("NA"))


def instrument_family(token: Column | str = "detector", system_type: Column | str = "system_type",
                      dnumber: Column | str = "dnumber") -> Column:
    """First family name found in the system type or token, else Nova by Dnumber; NULL if none."""
    token, dnum = _c(token), _c(dnumber)
    system = F.coalesce(_c(system_type), F.lit("unknown"))
    chain = None
    for family in INSTRUMENT_FAMILIES:
        cond = system.contains(family) | token.contains(family)
        chain = F.when(cond, F.lit(family)) if chain is None else chain.when(cond, F.lit(family))
    return chain.when(dnum == NOVA_DNUMBER, F.lit("Nova")).when(dnum.isNotNull(), F.lit("NA"))


def resolved_detector(token: Column | str = "detector", detector_name: Column | str = "detector_name",
                      signal: Column | str = "signal", system_type: Column | str = "system_type",
                      dnumber: Column | str = "dnumber") -> Column:
    """The Detector field: the instrument family when the header resolves one, else the raw token.

    The token is kept when the header gate fails, or when no family matches and the header
    has no Dnumber (the lookup fails and nothing is changed).
    """
    family = instrument_family(token, system_type, dnumber)
    return F.when(header_gate(detector_name, signal) & family.isNotNull(), family).otherwise(_c(token))


def instrument_resolved(detector_name: Column | str = "detector_name", signal: Column | str = "signal",
                        token: Column | str = "detector", system_type: Column | str = "system_type",
                        dnumber: Column | str = "dnumber") -> Column:
    """True when the header gate passed and the instrument lookup did not fail."""
    return header_gate(detector_name, signal) & instrument_family(token, system_type, dnumber).isNotNull()


def footer_rows(detector: Column | str = "detector") -> Column:
    """Height of the instrument data bar for known families, else NULL."""
    pairs = reduce(lambda acc, kv: acc + [F.lit(kv[0]), F.lit(kv[1])], FOOTER_ROWS.items(), [])
    return F.try_element_at(F.create_map(*pairs), _c(detector)).cast("int")


def field_width(hfw_token: Column | str = "hfw", hfw_m: Column | str = "hfw_m",
                resolved: Column | None = None) -> Column:
    """Field width in micrometres: header metres x 1e6 rounded half-even to 2 places when the
    header resolved, else the number in the name token (NULL when it is not a number)."""
    ok = instrument_resolved() if resolved is None else resolved
    from_header = F.bround(_c(hfw_m) * F.lit(1e6), 2)
    return F.when(ok & _c(hfw_m).isNotNull(), from_header).otherwise(hfw_from_name(hfw_token))
