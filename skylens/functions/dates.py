"""Parsing of date-time text found in attributes and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: 'T' or a space, optional fraction, optional Z or +hh:mm.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_datetime(text: Column) -> Column:
    """TIMESTAMP of an ISO 8601 date-time text; no offset means UTC; else NULL."""
    ok = F.coalesce(text.rlike(ISO_DATETIME), F.lit(False))
    return F.when(ok, text.try_cast("timestamp"))
