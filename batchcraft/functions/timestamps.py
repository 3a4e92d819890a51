"""Zone-free arithmetic on timestamp_ntz values.

The raw timestamps carry no zone (they are UTC). Spark's `date_trunc` and Python
datetime literals go through the session time zone; these helpers do not, so results
are the same whatever zone a session is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A timestamp_ntz literal (parsed from text, so no zone is applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch() -> Column:
    return ntz(dt.datetime(1970, 1, 1))


def floor_to(ts: Column, step: dt.timedelta) -> Column:
    """`ts` floored to a multiple of `step` counted from 1970-01-01 00:00."""
    step_us = int(step.total_seconds() * 1_000_000)
    since = F.timestamp_diff("MICROSECOND", _epoch(), ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(since, F.lit(step_us)), ts)


def hour_of(ts: Column) -> Column:
    """The start of the UTC hour holding `ts`."""
    return floor_to(ts, dt.timedelta(hours=1))
