"""Erasure of personal texts from a warehouse."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from starloom.plans.store import WarehouseStore


def without_active_row() -> Column:
    """Whether a row's member has no active row; the dimension's buckets keep its rows together."""
    return ~F.max("active_flag").over(Window.partitionBy("source_id"))


def erase_closed_members(store: WarehouseStore, name: str) -> list[str]:
    """Erase the texts of a dimension's members that have no active row.

    Their texts become NULL in all versions; keys, dates and flags stay, so the fact and
    its totals don't change.  All other stored copies of the texts go with the runs that
    hold them: only the newest run stays, and its staged export has active members alone.
    The landing tables aren't touched, so after a load that reads old exports again, for
    a late one, erase again.

    Returns the paths of copies that stay because another process wrote them.  They may
    hold erased texts, and their owner has to remove them.
    """
    store.clean_up()
    runs = store.recorded_runs()
    if not runs:
        return []
    attributes = store.star.spec(name).attributes
    marked = runs[-1].tables[name].withColumn("_erase", without_active_row())
    if attributes and not marked.where(F.col("_erase") & F.coalesce(*attributes).isNotNull()).isEmpty():
        kept = {a: F.when(~F.col("_erase"), F.col(a)) for a in attributes}
        store.rewrite(runs[-1], name, marked.withColumns(kept).drop("_erase"))
    return store.old_copies(name)
