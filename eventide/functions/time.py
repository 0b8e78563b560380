"""Event-time expressions: epoch conversions and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
}


def duration_us(d: str | int | float) -> int:
    """A duration such as ``"5 seconds"`` or ``"90 min"`` in microseconds; numbers are seconds."""
    if isinstance(d, (int, float)):
        return int(d * 1_000_000)
    amount, unit = d.strip().split()
    return int(float(amount) * _UNITS_US[unit.lower()])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP."""
    return F.timestamp_millis(_col(ms))


def epoch_millis(ts: Column | str) -> Column:
    """A TIMESTAMP as epoch milliseconds (truncating sub-millisecond digits)."""
    return F.unix_millis(_col(ts))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds, negative when ``later`` is earlier."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def bucket_start(ts: Column | str, size: str | int) -> Column:
    """Start of the epoch-aligned bucket of width ``size`` holding ``ts``."""
    us = duration_us(size)
    t = F.unix_micros(_col(ts))
    return F.timestamp_micros(t - F.pmod(t, F.lit(us)))


def window_bounds(ts: Column | str, size: str | int) -> tuple[Column, Column]:
    """``(start, end)`` of the tumbling, epoch-aligned ``[start, end)`` window of ``ts``."""
    us = duration_us(size)
    t = F.unix_micros(_col(ts))
    start = t - F.pmod(t, F.lit(us))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(us))
