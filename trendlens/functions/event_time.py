"""Event-time and window arithmetic on epoch numbers.

All windows are epoch-aligned and half-open, ``[start, end)``. They are computed on
integral epoch values, never through the session time zone, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_floor(value, step: int) -> Column:
    """Largest multiple of ``step`` not above ``value`` (exact for negative values too)."""
    v = _col(value)
    return v - F.pmod(v, F.lit(step))


def event_time(ts="ts") -> Column:
    """The instant ``ts`` epoch seconds after 1970-01-01 00:00:00 UTC, as TIMESTAMP."""
    return F.timestamp_seconds(_col(ts))


def tumbling_end(value, size: int) -> Column:
    """End of the tumbling window of length ``size`` holding ``value`` (same unit)."""
    return epoch_floor(value, size) + F.lit(size)


def sliding_window_ends(ts, size: int, slide: int, scale: int = 1) -> Column:
    """Array of the ends of every sliding window holding ``ts``, times ``scale``.

    Windows start at multiples of ``slide`` and last ``size`` (the unit of ``ts``), so
    ``ts`` lies in ``ceil(size / slide)`` of them when ``size`` is a multiple of
    ``slide``. ``scale=1000`` turns epoch-second ends into epoch milliseconds.
    """
    t = _col(ts)
    last_start = epoch_floor(t, slide)
    first_start = epoch_floor(t - F.lit(size), slide) + F.lit(slide)
    return F.sequence(
        (first_start + F.lit(size)) * F.lit(scale),
        (last_start + F.lit(size)) * F.lit(scale),
        F.lit(slide * scale).cast("long"),
    )


def window_end_ms_of_arrival(arrival="arrival_time", size_ms: int = 5000) -> Column:
    """End in epoch milliseconds of the tumbling arrival-time window holding a line.

    ``(floor(arrival epoch milliseconds / size) + 1) * size``, computed from the
    microsecond value so that no precision is lost.
    """
    ms = epoch_floor(F.unix_micros(_col(arrival)), 1000) / F.lit(1000)
    return tumbling_end(ms.cast("long"), size_ms)


def hour_end_ms(ts="ts") -> Column:
    """End in epoch milliseconds of the UTC hour holding epoch-second ``ts``."""
    return tumbling_end(_col(ts), 3600) * F.lit(1000)
