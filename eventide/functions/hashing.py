"""The string hash used to pick partition keys, evaluated JVM-side.

The hash is the classic 31-multiplier polynomial over UTF-16 code units,
wrapped to a signed 32-bit integer; a bucket is that hash modulo ``n`` with
the sign of the hash kept (truncating division), so ``n = 10`` gives 19
buckets from -9 to 9.  Spark's ``hash``/``pmod`` give different values, so the
polynomial is folded explicitly with 64-bit arithmetic that never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(s: Column | str) -> Column:
    """Signed 32-bit polynomial hash (base 31) of the UTF-16 code units of ``s``."""
    units = F.regexp_extract_all(
        F.hex(F.encode(_col(s), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1
    )
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("long"), F.lit(_TWO_32)),
    )
    return F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded)


def hash_bucket(s: Column | str, buckets: int = 10) -> Column:
    """Bucket text: hash minus ``buckets`` times the truncated quotient, as decimal text."""
    h = java_string_hash(s)
    return (h - F.lit(buckets) * (h / F.lit(buckets)).cast("long")).cast("string")
