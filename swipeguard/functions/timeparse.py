"""Strict event-time parsing.

Transaction times arrive as text without a zone: year-first in the history
file, day-first in stream messages.  Each source is parsed once, at ingest,
with its own pattern; a text in any other form reads as null and is never
reinterpreted in the other pattern.  Results are UTC instants (the session time
zone is pinned to UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import HISTORY_TIME_PATTERN, STREAM_TIME_PATTERN

# Exact shape of each accepted pattern: two-digit fields, a four-digit year,
# single separators and nothing before or after.
_SHAPES = {
    HISTORY_TIME_PATTERN: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    STREAM_TIME_PATTERN: r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def parse_strict(text: Column, pattern: str) -> Column:
    """Instant named by ``text`` in ``pattern``, or null if it does not match exactly.

    The shape check rejects padding and extra digits; ``try_to_timestamp``
    rejects impossible calendar dates and hours outside 00-23.
    """
    shape = _SHAPES[pattern]
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def parse_history_time(text: Column) -> Column:
    return parse_strict(text, HISTORY_TIME_PATTERN)


def parse_stream_time(text: Column) -> Column:
    return parse_strict(text, STREAM_TIME_PATTERN)
