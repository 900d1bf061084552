"""Values as change feeds write them on the wire."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
HEX = "0123456789ABCDEF"
#: Numbers of so many bytes always fit 38 decimal digits.
MAX_BYTES = 15
#: Hex digits that are converted at a time.
PART = 6


def decimal_of_base64(text: Column, scale: int = 2) -> Column:
    """An exact decimal from the base64 text of its unscaled value, a big-endian
    two's-complement number: ``'BNI='`` is 12.34 at scale 2.

    NULL for missing or empty text, text that is not base64, and more than 15 bytes.
    """
    digits = F.hex(F.unbase64(F.when(text.rlike(BASE64) & (text != ""), text)))
    # A negative number is minus one less the number with all its bits turned over.
    negative = F.left(digits, F.lit(1)) >= "8"
    width = 2 * MAX_BYTES
    plain = F.when(F.length(digits) <= width,
                   F.lpad(F.when(negative, F.translate(digits, HEX, HEX[::-1])).otherwise(digits), width, "0"))
    size = reduce(add, (F.conv(F.substring(plain, at + 1, PART), 16, 10).cast("decimal(8,0)")
                        * F.lit(str(16 ** (width - PART - at))).cast("decimal(38,0)") for at in range(0, width, PART)))
    size = F.lpad((size + F.when(negative, 1).otherwise(0)).cast("decimal(38,0)").cast("string"), 38, "0")
    pointed = F.concat(F.when(negative, "-").otherwise(""), F.left(size, F.lit(38 - scale)), F.lit("."),
                       F.right(size, F.lit(scale)))
    return pointed.cast(f"decimal(38,{scale})")
