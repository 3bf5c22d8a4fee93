"""Time helpers: epoch constants, bucketing and parameter parsing.

Epoch nanoseconds exceed the exact range of a double, so bucketing is done
with integer arithmetic only (``div`` / ``pmod``), never with ``/``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_MS = 1_000_000
NS_PER_S = 1_000_000_000
MS_PER_S = 1_000

MINUTE_S = 60
HOUR_S = 3_600
SIX_HOURS_S = 21_600
DAY_S = 86_400
WEEK_S = 604_800


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(text: str) -> int:
    """Epoch milliseconds of an ISO date or date-time; naive means UTC."""
    value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp() * 1000)


def epoch_ns(text: str) -> int:
    return epoch_ms(text) * NS_PER_MS


def epoch_s(text: str) -> int:
    return epoch_ms(text) // MS_PER_S


def idiv(a, b) -> Column:
    """Exact integer division of BIGINT columns (Spark's ``div``)."""
    return F.call_function("div", _col(a), b if isinstance(b, Column) else F.lit(b))


def bucket_ms_of_ms(ts_ms, step_s: int) -> Column:
    """Epoch-aligned bucket start (ms) of a millisecond timestamp."""
    step = int(step_s) * MS_PER_S
    c = _col(ts_ms)
    return c - F.pmod(c, F.lit(step))


def bucket_ms_of_ns(ts_ns, step_s: int) -> Column:
    """Epoch-aligned bucket start (ms) of a nanosecond timestamp."""
    step = int(step_s) * NS_PER_S
    c = _col(ts_ns)
    return idiv(c - F.pmod(c, F.lit(step)), NS_PER_MS)


def ns_to_ms(ts_ns) -> Column:
    return idiv(ts_ns, NS_PER_MS)


def ns_to_timestamp(ts_ns) -> Column:
    """TIMESTAMP (microseconds) of an epoch-ns column."""
    c = _col(ts_ns)
    return F.timestamp_micros(idiv(c, 1000))


def ms_to_timestamp(ts_ms) -> Column:
    return F.timestamp_millis(_col(ts_ms))


def timestamp_to_ms(ts) -> Column:
    return F.unix_millis(_col(ts))
