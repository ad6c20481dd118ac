"""Wall-clock (TIMESTAMP_NTZ) helpers that do not depend on the session time zone.

The crawl logs store wall-clock UTC times without a zone. Truncating them,
turning them into instants for event-time windows and back, and writing
literals all go through microseconds since 1970-01-01 00:00:00, so results are
the same in any session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_literal(value: dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def hour_start(ts: str) -> Column:
    """The wall-clock hour a TIMESTAMP_NTZ falls in."""
    return F.expr(f"timestampadd(HOUR, timestampdiff(HOUR, {_EPOCH}, {ts}), {_EPOCH})")


def ntz_to_instant(ts: str) -> Column:
    """A TIMESTAMP_NTZ read as UTC, as a TIMESTAMP instant (for event-time windows)."""
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, {ts}))")


def instant_to_ntz(ts: Column) -> Column:
    """A TIMESTAMP instant as its UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH))
