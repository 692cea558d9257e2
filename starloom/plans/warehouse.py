"""Full refreshes of a star's warehouse, one run per export, with restartable state.

``starloom.plans.store`` keeps the tables and the log of runs.  Because only logged
runs count and every table is read back from Parquet,

* a failed run leaves the previous state intact and its files are removed;
* a restarted replay skips the exports already loaded and continues with the rest;
* plans do not grow with the number of runs.

Runs always end up in the order of their export times.  An export that arrives late,
or again with other rows, is loaded onto the state before it, and the runs after it
are repeated on top from their staged copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import run_timestamp as time_literal
from starloom.operators.dimensions import empty_dimension, load_dimension
from starloom.operators.facts import append_aggregate, empty_aggregate, empty_fact, fact_upsert, monthly_store_sales
from starloom.operators.keys import resolve_dimensions
from starloom.plans.store import ROWS_PER_BUCKET, Run, WarehouseStore, bucket_count, grown
from starloom.sources.landing import Landing
from starloom.sources.layers import stage_export
from starloom.specs import RETAIL, SALES, Star

FACT = SALES.fact_table
AGGREGATE = SALES.aggregate_table
TARGET_TABLES = tuple(RETAIL.tables())
#: Members from which on a dimension's keys are too many to broadcast.
LARGE_DIMENSION = 1_000_000


def empty_state(spark: SparkSession, star: Star = RETAIL) -> dict[str, DataFrame]:
    """Targets that do not exist yet: empty, with their declared schemas."""
    state = {spec.name: empty_dimension(spark, spec) for spec in star.dimensions}
    if star.fact:
        state[star.fact.fact_table] = empty_fact(spark, star.fact)
        if star.fact.aggregate_table:
            state[star.fact.aggregate_table] = empty_aggregate(spark)
    return state


Materialize = Callable[[str, DataFrame], DataFrame]


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def load_hierarchy(
    dims: Mapping[str, DataFrame],
    snapshots: Mapping[str, DataFrame],
    ts: dt.datetime,
    order: Sequence[str],
    materialize: Materialize = _as_is,
    star: Star = RETAIL,
) -> dict[str, DataFrame]:
    """One run of several dimensions, parents first.

    Each level is loaded against its parent's state after the parent's own
    run, so a new parent version re-versions the children.  ``materialize``
    receives every new level before its children use it (the refresh writes
    and re-reads it there, which also cuts the lineage).
    """
    new: dict[str, DataFrame] = {}
    for name in order:
        spec = star.spec(name)
        parent = new[spec.parent] if spec.parent else None
        new[name] = materialize(name, load_dimension(dims[name], snapshots[name], spec, ts, parent))
    return new


def refresh_warehouse(
    state: Mapping[str, DataFrame], snapshots: Mapping[str, DataFrame], ts: dt.datetime, star: Star = RETAIL
) -> dict[str, DataFrame]:
    """One full run without any writes: every dimension parents first, then the
    fact and its aggregate.  Returns the next state."""
    new: dict[str, DataFrame] = {}
    for order in star.chains():
        new |= load_hierarchy(state, snapshots, ts, order, star=star)
    fact = star.fact
    if fact:
        events = snapshots[fact.name]
        new[fact.fact_table] = fact_upsert(state[fact.fact_table], resolve_dimensions(events, new, fact), ts, fact).drop("outcome")
        if fact.aggregate_table:
            new[fact.aggregate_table] = append_aggregate(state[fact.aggregate_table], monthly_store_sales(events, new["store"]))[0]
    return new


def run_export(
    store: WarehouseStore,
    landing: Landing,
    before: Sequence[Run],
    export_ts: dt.datetime,
    seq: int,
    after_table: Callable[[str], None] | None = None,
) -> Run:
    """One run at ``export_ts`` into a new folder: stage and validate every
    export, load the dimensions parents first, upsert the fact and append the
    aggregate.  ``before`` are the runs it builds on, oldest first.  The caller
    records the run.

    Exports are staged concurrently, and hierarchies that share no parent
    (location, product, customer) load concurrently, each parents first:
    Spark runs jobs submitted from several threads side by side, so small
    dimension jobs fill idle executors instead of queueing.  ``after_table``
    is called after each table is written (used to stop a run part-way).
    """
    spark, star = store.spark, store.star
    last = before[-1] if before else None
    state = last.tables if last else empty_state(spark, star)
    run = Run(seq, export_ts, store.new_run_folder(seq), last.seq if last else 0)
    tables = {spec.name: spec.name for spec in star.dimensions}
    if star.fact:
        tables[star.fact.name] = star.fact.fact_table

    members: dict[str, int] = {}

    def stage(name: str) -> DataFrame:
        """Stage an export in the buckets of the table it will be merged with."""
        place = star.spec(name), export_ts, f"{run.folder}/stg_{name}"
        if last:
            buckets = last.stored[tables[name]]
            staged = landing.stage(*place, buckets, last.staged[name], last.staged_in[name])
        else:
            rows = landing.source(name).where(F.col("export_ts") == time_literal(export_ts)).count()
            buckets = bucket_count(rows, store.rows_per_bucket)
            staged = landing.stage(*place, buckets)
        run.staged_in[name] = buckets
        members[name] = staged.count()
        most = max(members[name], state[tables[name]].count() if last else 0)
        run.stored[tables[name]] = grown(buckets, most, store.rows_per_bucket)
        return staged

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        staged = dict(zip(tables, pool.map(stage, tables)))

    def materialize(name: str, df: DataFrame) -> DataFrame:
        out = store.write(df, run.folder, name, run.stored[name])
        if after_table:
            after_table(name)
        return out

    new: dict[str, DataFrame] = {}
    chains = star.chains()
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        for loaded in pool.map(lambda chain: load_hierarchy(state, staged, export_ts, chain, materialize, star), chains):
            new |= loaded

    fact = star.fact
    if fact:
        events = staged[fact.name]
        large = [name for name in fact.dimensions if members[name] > LARGE_DIMENSION]
        resolved = resolve_dimensions(events, new, fact, large, run.staged_in[fact.name])
        materialize(fact.fact_table, fact_upsert(state[fact.fact_table], resolved, export_ts, fact).drop("outcome"))
        if fact.aggregate_table:
            store.append(append_aggregate(state[fact.aggregate_table], monthly_store_sales(events, new["store"]))[1], run.folder)
    store.open(run, before)
    return run


def lookup_sizes(run: Run, fact=SALES) -> dict:
    """How the staged events of a run find their dimensions: the large ones and the events' buckets."""
    large = [name for name in fact.dimensions if run.staged[name].count() > LARGE_DIMENSION]
    return {"large": large, "buckets": run.staged_in[fact.name]}


class StagedExport(Landing):
    """The staged copies of an earlier run, as the landing tables of its export."""

    def __init__(self, spark: SparkSession, run: Run):
        super().__init__(spark, run.folder)
        self._run = run

    def source(self, entity: str) -> DataFrame:
        return self._run.staged[entity].withColumn("export_ts", time_literal(self._run.export_ts))

    def stage(self, spec, export_ts, path, buckets, before=None, before_buckets=0) -> DataFrame:
        """Stage the copy again.  Where its buckets only split, each task keeps its rows."""
        splits = buckets % self._run.staged_in[spec.name] == 0
        return stage_export(self.spark, self.source(spec.name), spec, export_ts, path, buckets, splits)


def load_exports(
    store: WarehouseStore,
    runs: Sequence[Run],
    landing: Landing,
    arrived: Mapping[dt.datetime, Landing],
    stop_after: int | None = None,
    after_table: Callable[[int, str], None] | None = None,
    parts: Mapping[dt.datetime, list[str]] | None = None,
) -> list[Run]:
    """Load the exports that arrived onto a warehouse with the given runs.

    An arrived export replaces the runs that loaded an earlier version of it.  All
    other runs keep their exports and take their place by export time, reruns behind
    the first run of their export.  The runs up to the first change stay; the rest is
    repeated and recorded together, so until then the warehouse keeps its old state.
    A repeated run reads its staged copies or, once they are cleaned up, ``landing``.
    Returns the warehouse's runs.
    """
    if not arrived:
        return list(runs)
    last = runs[-1].seq if runs else 0
    steps = [(r.export_ts, r.seq, r) for r in runs if r.export_ts not in arrived] + [(ts, last, None) for ts in arrived]
    steps.sort(key=lambda step: step[:2])
    kept: list[Run] = []
    for (_, _, run), old in zip(steps, runs):
        if run is not old:
            break
        kept.append(old)
    while kept and kept[-1].removed:
        kept.pop()
    open_steps = steps[len(kept) :]
    if any(run and run.removed for _, _, run in open_steps):
        there = landing.export_times([spec.name for spec in store.star.entities()])
        gone = [str(ts) for ts, _, run in open_steps if run and run.removed and ts not in there]
        if gone:
            raise RuntimeError(f"exports {', '.join(gone)} must be loaded again, but were cleaned up and have left the landing tables")

    last_repeated = max((n for n, (_, _, run) in enumerate(open_steps) if run), default=-1)
    unrecorded: list[Run] = []
    seq = last
    try:
        for n, (ts, _, old) in enumerate(open_steps):
            if stop_after is not None and n >= stop_after and not unrecorded:
                break
            seq += 1
            source = arrived[ts] if old is None else landing if old.removed else StagedExport(store.spark, old)
            hook = (lambda name, s=seq: after_table(s, name)) if after_table else None
            run = run_export(store, source, kept, ts, seq, hook)
            run.parts = old.parts if old else list((parts or {}).get(ts, []))
            kept.append(run)
            unrecorded.append(run)
            if n >= last_repeated:
                store.log(unrecorded)
                unrecorded = []
    except BaseException:
        store.discard_unlogged()
        raise
    return kept


def changed_exports(landing: Landing, runs: Sequence[Run], star: Star) -> list[dt.datetime]:
    """The loaded exports whose landing rows differ from those that were staged.

    Each export of each table is reduced to the number of its different rows and a
    combined hash of them, so copies of rows don't count and only these figures are
    collected.  Staged rows have no copies, so only hashes of landing rows are shuffled,
    into tasks of at most about ``ROWS_PER_BUCKET`` rows.
    Runs that were cleaned up have nothing to compare and count as equal.
    """
    def hashes(source: Landing) -> DataFrame:
        frames = []
        for spec in star.entities():
            columns = spec.snapshot_columns
            # A hash passes over NULLs, so it also takes in which values are NULL.
            row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
            frames.append(source.source(spec.name).select(F.lit(spec.name).alias("name"), "export_ts", row.alias("h")))
        return reduce(DataFrame.union, frames)

    def figures(rows: DataFrame) -> dict:
        found = rows.groupBy("name", "export_ts").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor("h").alias("h"))
        return {(r.name, r.export_ts): (r.rows, r.h) for r in found.collect()}

    staged = {r.export_ts: StagedExport(landing.spark, r) for r in runs if not r.removed}
    if not staged:
        return []
    then = figures(reduce(DataFrame.union, map(hashes, staged.values())))
    tasks = sum(rows for rows, _ in then.values()) // ROWS_PER_BUCKET + 1
    now = figures(hashes(landing).repartition(tasks, "h").distinct())
    return sorted(ts for ts in staged if any(then.get((spec.name, ts)) != now.get((spec.name, ts)) for spec in star.entities()))


@dataclass
class Replay:
    """The runs of a replay in order; ``state`` is the warehouse after the last."""

    runs: list[Run]
    state: Mapping[str, DataFrame]
    store: WarehouseStore


def replay(
    spark: SparkSession,
    landing: Landing,
    root: str,
    dimensions: Sequence[str] | None = None,
    sales: bool = True,
    exports: Sequence[dt.datetime] | None = None,
    stop_after: int | None = None,
    after_table: Callable[[int, str], None] | None = None,
    star: Star = RETAIL,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    reload_changed: bool = False,
) -> Replay:
    """Replay exports in ascending order from the state recorded under ``root``.

    A fresh root starts from empty targets.  A root holding completed runs
    loads only the exports that none of them loaded, older ones included, so
    calling ``replay`` again on a finished root does no work.
    ``star`` declares the dimensions and the fact; ``dimensions`` and ``sales``
    choose a part of it.  ``stop_after`` ends the replay after that many new runs.
    With ``reload_changed``, loaded exports are compared with the landing tables, and those
    that were corrected there are loaded anew in their old place.
    The result lists every completed run, earlier ones included.
    """
    if dimensions is not None or not sales:
        star = star.part(dimensions or [s.name for s in star.dimensions], sales)
    store = WarehouseStore(spark, root, star, rows_per_bucket)
    runs = store.recorded_runs()
    if exports is None:
        exports = landing.export_times([spec.name for spec in star.entities()])
    loaded = {r.export_ts for r in runs}
    if reload_changed:
        loaded -= set(changed_exports(landing, runs, star))
    arrived = {ts: landing for ts in exports if ts not in loaded}
    runs = load_exports(store, runs, landing, arrived, stop_after, after_table)
    return Replay(runs, runs[-1].tables if runs else empty_state(spark, star), store)


def rerun_export(landing: Landing, replayed: Replay, export_ts: dt.datetime) -> Run:
    """Run ``export_ts`` once more on top of a replayed warehouse (same run time)."""
    run = run_export(replayed.store, landing, replayed.runs, export_ts, replayed.runs[-1].seq + 1)
    replayed.store.log([run])
    return run


def table_sizes(run: Run) -> DataFrame:
    """Rows and active rows of every table a run holds, tagged with its time."""
    frames = []
    for name, df in sorted(run.tables.items()):
        active = (
            F.count(F.when(F.col("active_flag"), F.lit(1)))
            if "active_flag" in df.columns
            else F.count(F.lit(1))
        )
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows"), active.alias("active_rows")).select(
                F.lit(name).alias("table_name"),
                time_literal(run.export_ts).alias("run_ts"),
                "rows",
                "active_rows",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
