"""Order-preserving packing of a timestamp and integers into one number.

``max(struct(date, status))`` is the natural way to take "the greatest
status among the rows at the latest date", but a struct aggregation buffer
forces Spark into a sort-based aggregate. Packing the same tuple into one
``decimal(38,0)`` that orders exactly like the tuple keeps the aggregate a
hash aggregate with partial (map-side) aggregation, inside generated code.

Layout: microseconds since 1970-01-01 (zone-free), then each integer
shifted into an unsigned 32-bit slot. Two integers fit next to any
timestamp of years 0001-9999. Only the integers are unpacked; the date is
aggregated separately where it is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT = 1 << 32
OFFSET = 1 << 31
DECIMAL = "decimal(38,0)"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _big(n: int) -> Column:
    """An exact integer constant of any size (built from text)."""
    return F.lit(str(n)).cast(DECIMAL)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack(date: str | Column, *ints: str | Column) -> Column:
    """One decimal ordering like ``(date, *ints)``; NULL if any part is NULL."""
    out = F.timestamp_diff("MICROSECOND", _epoch(), _c(date)).cast(DECIMAL)
    for i in ints:
        out = out * _big(SLOT) + (_c(i).cast(DECIMAL) + _big(OFFSET))
    return out.cast(DECIMAL)


def unpack_int(packed: str | Column, position: int, count: int) -> Column:
    """Integer ``position`` (0-based) of the ``count`` packed after the date.

    The remainder is taken first, so the division works on a small number,
    and the lower slots are subtracted before dividing, so the division is
    exact (decimal division rounds its result to six places).
    """
    below = count - position
    low = F.pmod(_c(packed), _big(SLOT ** below))
    unit = _big(SLOT ** (below - 1))
    slot = F.floor((low - F.pmod(low, unit)) / unit)
    return (slot - _big(OFFSET)).cast("int")
