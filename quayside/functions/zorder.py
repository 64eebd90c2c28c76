"""Interleaved (Z-order) values for clustering rows on several columns.

Each column is cut into 256 equal-width bins between its smallest and
largest non-NULL value: ``b = min(255, floor(256 * (v - lo) / (hi - lo)))``,
and ``b = 0`` for NULL or when ``hi = lo``.  The z value interleaves the
bins' bits, the first column taking the higher bit of each pair, so for two
columns bit ``i`` of the first lands at ``2i + 1`` and of the second at ``2i``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 8


def as_number(column: Column, kind: T.DataType) -> Column:
    """A number that orders like the column: days, seconds, or the first six bytes of a text."""
    if isinstance(kind, T.DateType):
        return F.unix_date(column).cast("double")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(column.cast("timestamp")).cast("double")
    if isinstance(kind, (T.StringType, T.BinaryType)):
        start = F.rpad(F.hex(F.substring(column.cast("binary"), 1, 6)), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    return column.cast("double")


def quantile_bin(number: Column, bounds: list[float]) -> Column:
    """How many of the ascending bounds lie below a number; 0 for NULL.  An outlier takes one bin and no more."""
    edges = F.lit([float(b) for b in bounds]).cast("array<double>")
    return F.when(number.isNull(), 0).otherwise(F.size(F.filter(edges, lambda edge: number > edge)))


def bin_value(column_sql: str, lo, hi) -> Column:
    """Equal-width bin of a column in ``[lo, hi]``, exact in decimal arithmetic.

    ``column_sql`` is the column's quoted name.  Integer division (``div``)
    of decimals is exact, so a value on a bin edge lands in the upper bin.
    """
    if lo is None or hi is None or lo == hi:
        return F.lit(0)
    dec = "DECIMAL(30,6)"
    v = f"CAST({column_sql} AS {dec})"
    lo_s, hi_s = f"CAST('{lo}' AS {dec})", f"CAST('{hi}' AS {dec})"
    b = F.expr(f"CAST((({v} - {lo_s}) * {1 << BITS}) div ({hi_s} - {lo_s}) AS INT)")
    return F.when(F.expr(column_sql).isNull(), F.lit(0)).otherwise(F.least(b, F.lit((1 << BITS) - 1)))


def interleave(bins: list[Column]) -> Column:
    """Interleave the low ``BITS`` bits of each bin; the first bin is most significant."""
    n = len(bins)
    z = F.lit(0)
    for i in range(BITS):
        for j, b in enumerate(bins):
            bit = F.shiftright(b, i).bitwiseAND(1)
            z = z.bitwiseOR(F.shiftleft(bit, i * n + (n - 1 - j)))
    return z.cast("int")
