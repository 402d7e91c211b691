"""Time arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (truncating sub-millisecond digits)."""
    return F.unix_millis(ts)


def window_start_ms(ms: Column, width_ms: int) -> Column:
    """Start of the fixed window of ``width_ms`` holding ``ms``, counted from the epoch."""
    return ms - F.pmod(ms, F.lit(int(width_ms)))


def duration_ms(text: str) -> int:
    """Milliseconds of a duration such as ``"10 seconds"``, ``"1 hour"`` or ``"500 ms"``."""
    units = {
        "ms": 1, "millisecond": 1, "milliseconds": 1,
        "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
        "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
        "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
        "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
    }
    amount, unit = str(text).strip().split(None, 1) if " " in str(text).strip() else (text, "ms")
    return int(float(amount) * units[unit.strip().lower()])
