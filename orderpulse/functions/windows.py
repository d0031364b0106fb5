"""Trailing time windows ending at an as-of instant.

With an explicit ``as_of`` every bound is a literal, so filters on the date
partition column prune partitions and results are reproducible. Without one
the wall clock is used, and windows have no upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_instant(as_of) -> dt.datetime | None:
    """Normalise an as-of value to a naive UTC datetime (None stays None)."""
    if as_of is None:
        return None
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    elif isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of


def ts_literal(value: dt.datetime) -> Column:
    """A UTC timestamp literal (session zone independent)."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


def days_cutoff(as_of=None, days: int = 30) -> Column:
    """The first date of a trailing window of ``days`` days before as_of's date."""
    inst = as_instant(as_of)
    if inst is None:
        return F.date_sub(F.current_date(), days)
    return F.lit(inst.date() - dt.timedelta(days=days))


def hours_cutoff(as_of=None, hours: int = 24) -> Column:
    """The instant ``hours`` hours before as_of."""
    inst = as_instant(as_of)
    if inst is None:
        return F.current_timestamp() - F.make_dt_interval(hours=F.lit(hours))
    return ts_literal(inst - dt.timedelta(hours=hours))


def as_of_bound(as_of=None) -> Column | None:
    inst = as_instant(as_of)
    return None if inst is None else ts_literal(inst)
