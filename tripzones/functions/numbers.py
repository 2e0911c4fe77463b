"""Plain decimal text for doubles, as GeoJSON and WKT exports write them.

Spark writes a double as the JVM's shortest round-trip text, switching to
exponent form below 1e-3 and from 1e7 (``1.0E-4``). The exports want plain
digits, so the exponent is folded back into the digit string with string
functions that stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXP_RE = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def plain_number(col: Column, whole_fraction: bool = True) -> Column:
    """Text of a double with no exponent.

    ``whole_fraction=True`` keeps ``.0`` on whole numbers (``1.0``), as
    GeoJSON writers do; ``False`` drops it (``1``), as WKT writers do. NaN and
    infinities keep Spark's names.
    """
    text = col.cast("string")
    sign = F.regexp_extract(text, _EXP_RE, 1)
    lead = F.regexp_extract(text, _EXP_RE, 2)
    frac = F.regexp_extract(text, _EXP_RE, 3)
    exp = F.regexp_extract(text, _EXP_RE, 4).cast("int")
    # All significant digits, trailing zeros dropped (keep at least one digit).
    digits = F.regexp_replace(F.concat(lead, frac), r"(?<=\d)0+$", "")
    n = F.length(digits)
    point = exp + F.lit(1)  # digits before the decimal point
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    big_whole = F.concat(sign, digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    big_frac = F.concat(
        sign,
        F.substring(digits, F.lit(1), point),
        F.lit("."),
        F.substring(digits, point + F.lit(1), n),
    )
    expanded = (
        F.when(point <= 0, small).when(point >= n, big_whole).otherwise(big_frac)
    )
    plain = F.when(text.rlike(_EXP_RE), expanded).otherwise(text)
    if whole_fraction:
        return plain
    return F.regexp_replace(plain, r"\.0$", "")
