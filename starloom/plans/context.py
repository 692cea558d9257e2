"""Shared inputs of the warehouse jobs.

A job names the landing folder it loads.  Its warehouse lives below the
shared state folder under a name derived from that landing folder and from
the entities it loads, so jobs over the same landing data and entities share
one replayed warehouse: the first job replays the exports, later ones find
every export already loaded and only read the state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import run_timestamp
from starloom.operators.dimensions import empty_dimension
from starloom.plans.warehouse import Replay, Run, replay
from starloom.session import shared_dir
from starloom.sources.landing import Landing
from starloom.specs import DIMENSIONS, ancestors, dimension_spec

ALL_DIMENSIONS = tuple(s.name for s in DIMENSIONS)


def landing(spark: SparkSession, folder: str) -> Landing:
    return Landing(spark, folder)


def chain(name: str) -> tuple[str, ...]:
    """A dimension and every dimension it depends on, in load order."""
    return tuple(ancestors(name)) + (name,)


def warehouse_root(spark: SparkSession, folder: str, dimensions: Sequence[str], sales: bool) -> str:
    key = os.path.abspath(folder) if "://" not in folder else folder
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    scope = "-".join(dimensions) + ("-sales" if sales else "")
    return f"{shared_dir(spark)}/starloom/warehouse-{digest}/{scope}"


def warehouse(
    spark: SparkSession,
    folder: str,
    dimensions: Sequence[str] = ALL_DIMENSIONS,
    sales: bool = True,
) -> Replay:
    """The warehouse of ``folder`` with every export loaded (resuming if needed)."""
    root = warehouse_root(spark, folder, dimensions, sales)
    return replay(spark, landing(spark, folder), root, dimensions, sales)


@dataclass
class LastRun:
    """The inputs of one dimension's step in the newest run.

    ``before`` is the dimension after the previous run, ``snapshot`` the
    staged newest export, ``parent`` the parent dimension after its own run
    at ``ts``.
    """

    before: DataFrame
    snapshot: DataFrame
    parent: DataFrame | None
    ts: dt.datetime


def last_run(spark: SparkSession, folder: str, name: str) -> LastRun:
    spec = dimension_spec(name)
    replayed = warehouse(spark, folder, chain(name), sales=False)
    runs = replayed.runs
    newest = runs[-1]
    before = runs[-2].tables[name] if len(runs) > 1 else empty_dimension(spark, spec)
    parent = newest.tables[spec.parent] if spec.parent else None
    return LastRun(before, newest.staged[name], parent, newest.export_ts)


def opening_run(runs: Sequence[Run], name: str) -> Column:
    """The run that inserted a dimension row, as an expression over its ``id_sk``.

    Every run numbers its new rows above all earlier ones, so the highest key
    after each run tells them apart.  One number per run is collected.
    """
    highest = union_all(
        [r.tables[name].agg(F.lit(n).alias("n"), F.coalesce(F.max("id_sk"), F.lit(0)).alias("top")) for n, r in enumerate(runs)]
    ).collect()
    opened = F.lit(None).cast("timestamp_ntz")
    for n, top in sorted(highest, reverse=True):
        opened = F.when(F.col("id_sk") <= top, run_timestamp(runs[n].export_ts)).otherwise(opened)
    return opened


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
