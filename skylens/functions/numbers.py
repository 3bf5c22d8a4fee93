"""Numbers as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(value: Column) -> Column:
    """Shortest decimal text of a double without an exponent: '200' (not '200.0'), '1.5', '0.00001'."""
    size = F.abs(value)
    text = size.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(\d+)\.(\d+)E(-?\d+)$", i)
    exponent = part(3).try_cast("int")
    digits = F.concat(part(1), F.regexp_replace(part(2), "0+$", ""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(F.substring(digits, F.lit(1), exponent + 1), F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))
    plain = F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(text)
    whole = (value == F.round(value, 0)) & (size < F.lit(1e38))
    signed = F.when(value < 0, F.concat(F.lit("-"), plain)).otherwise(plain)
    return F.when(whole, value.cast("decimal(38,0)").cast("string")).when(size < F.lit(1e38), signed).otherwise(value.cast("string"))
