"""Scalar column expressions shared by the loaders.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar month label of a sale: four-digit year, hyphen, two-digit month.
MONTH_FORMAT = "yyyy-MM"


def run_timestamp(ts: dt.datetime | None = None) -> Column:
    """The one time a run writes into every start, close and load column.

    The clock is read once per run (on the driver) and the value is embedded
    as a literal, so a version closed by a run and its successor meet exactly.
    """
    if ts is None:
        ts = dt.datetime.now().replace(tzinfo=None)
    # Through text: a datetime literal would pass through the session's time zone.
    return F.lit(str(ts)).cast("timestamp_ntz")


def month_label(time: Column | str) -> Column:
    """'yyyy-MM' of a timestamp without any time-zone shift; NULL stays NULL."""
    c = F.col(time) if isinstance(time, str) else time
    return F.date_format(c.cast("timestamp_ntz"), MONTH_FORMAT)


def round_to_whole(total: Column | str) -> Column:
    """Round a money total to whole units, half away from zero, as decimal(38,0).

    Apply it to a sum, never to single rows: 1.25 + 1.25 gives 3, not 2.
    """
    c = F.col(total) if isinstance(total, str) else total
    return F.round(c, 0).cast("decimal(38,0)")


def differs(old: Column, new: Column) -> Column:
    """True when both sides are known and differ.

    Three-valued on purpose: a change to or from NULL gives NULL, which the
    loaders treat as "no change".
    """
    return old != new


def attribute_changed(old: Iterable[Column], new: Iterable[Column]) -> Column:
    """True when any attribute pair differs with both sides non-NULL.

    The comparison is exact: case, spaces and code points count.  The result
    is never NULL.
    """
    result = F.lit(False)
    for o, n in zip(old, new, strict=True):
        result = result | F.coalesce(differs(o, n), F.lit(False))
    return result


def parent_changed(old_sk: Column, new_sk: Column) -> Column:
    """Parent surrogate keys differ; NULL when either side is NULL."""
    return differs(old_sk, new_sk)


def too_long(column: Column, limit: int) -> Column:
    """True when a text value has more than ``limit`` characters."""
    return F.coalesce(F.char_length(column) > F.lit(limit), F.lit(False))


def null_safe_differs(old: Column, new: Column) -> Column:
    """True when the values differ, counting NULL against a value as a change."""
    return ~old.eqNullSafe(new)
