"""Dimension jobs over a landing folder.

Each function takes ``(spark, folder)``: the session and the folder holding
the landing tables.  Loads replay every export in ascending order (run time
= export time) into a warehouse kept below the shared state folder; the
step jobs inspect what the newest run of one dimension does, step by step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import run_timestamp as time_literal
from starloom.functions.columns import attribute_changed as attributes_differ
from starloom.functions.columns import parent_changed as parent_keys_differ
from starloom.operators import dimensions as D
from starloom.operators.keys import active_rows as current_rows
from starloom.operators.keys import parent_lookup_inner as lookup_inner
from starloom.operators.keys import parent_lookup_left as lookup_left
from starloom.operators.keys import project_to_target as shape_target
from starloom.plans.context import ALL_DIMENSIONS, chain, last_run, union_all, warehouse
from starloom.plans.warehouse import replay
from starloom.plans.context import landing as open_landing
from starloom.plans.context import warehouse_root
from starloom.sources.landing import ExportFrames
from starloom.specs import LOCATION_HIERARCHY, PRODUCT_HIERARCHY, DimensionSpec, Star, dimension_spec


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``name`` dimension after every export, parents loaded first each run."""
    spec = dimension_spec(name)
    return warehouse(spark, folder, chain(name), sales=False).state[name].select(*spec.columns)


def country_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Country: soft deletes, in-place description overwrites, new rows for new
    or returning members."""
    return load(spark, folder, "country")


def region_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Region: as country, plus a new version when the country key changes."""
    return load(spark, folder, "region")


def store_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store: as region, versioned on the region key; new region versions cascade."""
    return load(spark, folder, "store")


def category_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Category: a root dimension with descriptions up to 1,024 characters."""
    return load(spark, folder, "category")


def subcategory_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Subcategory: versioned on the category key."""
    return load(spark, folder, "subcategory")


def product_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Product: versioned on the subcategory key; new subcategory versions cascade."""
    return load(spark, folder, "product")


def customer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Customer: any changed name part or address rewrites all four in place."""
    return load(spark, folder, "customer")


def dimension_version_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension, run and member: the key the member pointed to before the run
    and after it, and what the run did to it.

    A run numbers its new rows above all earlier ones and closes rows with its own
    time, so the table after the run tells the state before it as well.
    """
    runs = warehouse(spark, folder).runs
    frames = []
    for name in ALL_DIMENSIONS:
        for n, run in enumerate(runs):
            ts = time_literal(run.export_ts)
            before = runs[n - 1].tables[name] if n else run.tables[name].limit(0)
            top = before.select(F.coalesce(F.max("id_sk"), F.lit(0))).scalar()
            old, active = F.col("id_sk") <= top, F.col("active_flag")
            members = run.tables[name].groupBy("source_id").agg(
                F.max(F.when(old, F.col("id_sk"))).alias("key_before"),
                F.max(F.when(active, F.col("id_sk"))).alias("key_after"),
                F.max(old & (active | (F.col("close_date") == ts))).alias("_was_active"),
            )
            change = (
                F.when(F.col("key_before").isNull(), "new")
                .when(F.col("key_after").isNull(), F.when(F.col("_was_active"), "closed").otherwise("absent"))
                .when(F.col("key_before") == F.col("key_after"), "kept")
                .otherwise(F.when(F.col("_was_active"), "versioned").otherwise("returned"))
            )
            frames.append(
                members.select(
                    F.lit(name).alias("dimension"), ts.alias("run_ts"), "source_id", "key_before", "key_after", change.alias("change")
                )
            )
    return union_all(frames)


HOME_STORE = DimensionSpec("customer_home_store", attributes=(), parent="store")


def home_stores(sales: DataFrame) -> DataFrame:
    """Each export's customers with the store of most of their sales, the smallest id on ties."""
    distinct = sales.where("customer_id IS NOT NULL").select("export_ts", "id", "customer_id", "store_id").distinct()
    counts = distinct.groupBy("export_ts", "customer_id", "store_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.col("store_id")).alias("store")))
    return counts.groupBy("export_ts", "customer_id").agg(best.alias("best")).select(
        F.col("customer_id").alias("id"), (-F.col("best.store")).alias("store_id"), "export_ts"
    )


def customer_home_store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's home store over time, as a dimension below the store.

    The dimension is declared beside those it depends on and loaded by ``replay``
    like any other; nothing else knows of it.
    """
    land = open_landing(spark, folder)
    star = Star((HOME_STORE, *[dimension_spec(name) for name in LOCATION_HIERARCHY]))
    exports = {name: land.source(name) for name in LOCATION_HIERARCHY} | {HOME_STORE.name: home_stores(land.source("sales"))}
    root = warehouse_root(spark, folder, [s.name for s in star.dimensions], sales=False)
    times = land.export_times([*LOCATION_HIERARCHY, "sales"])
    state = replay(spark, ExportFrames(spark, exports), root, star=star, exports=times).state
    stores = state["store"].select(F.col("id_sk").alias("_sk"), F.col("source_id").alias("store_source_id"))
    return state[HOME_STORE.name].join(stores, F.col("store_id_sk") == F.col("_sk"), "left").select(
        "id_sk", "source_id", "store_id_sk", "store_source_id", "start_date", "close_date", "active_flag"
    )


def _hierarchy(spark: SparkSession, folder: str, levels: tuple[str, ...]) -> DataFrame:
    replayed = warehouse(spark, folder, levels, sales=False)
    frames = []
    for run in replayed.runs:
        ts = time_literal(run.export_ts)
        for level in levels:
            frames.append(
                run.tables[level].agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.count(F.when(F.col("active_flag"), 1)).alias("active_rows"),
                    F.count(F.when(F.col("close_date") == ts, 1)).alias("closed_in_run"),
                    F.count(F.when(F.col("start_date") == ts, 1)).alias("opened_in_run"),
                ).select(F.lit(level).alias("level"), ts.alias("run_ts"), "*")
            )
    return union_all(frames)


def location_hierarchy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Country, region and store per run: sizes, active rows, rows closed and opened."""
    return _hierarchy(spark, folder, LOCATION_HIERARCHY)


def product_hierarchy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Category, subcategory and product per run: sizes, active rows, rows closed and opened."""
    return _hierarchy(spark, folder, PRODUCT_HIERARCHY)


def dimension_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """The first run into empty targets: rows, rows with a parent key and distinct keys."""
    root = warehouse_root(spark, folder, ALL_DIMENSIONS, sales=False)
    first = replay(spark, open_landing(spark, folder), root, ALL_DIMENSIONS, False, stop_after=1).runs[0]
    frames = []
    for name in ALL_DIMENSIONS:
        spec = dimension_spec(name)
        with_parent = F.count(spec.parent_sk) if spec.parent else F.lit(0).cast("bigint")
        frames.append(
            first.tables[name].agg(
                F.count(F.lit(1)).alias("rows"),
                with_parent.alias("rows_with_parent"),
                F.count_distinct("id_sk").alias("distinct_sk"),
            ).select(F.lit(name).alias("dimension"), "*")
        )
    return union_all(frames)


# ---- one step of the newest store run ------------------------------------------------

STORE = dimension_spec("store")


def close_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension after soft-deleting members missing from the newest export."""
    r = last_run(spark, folder, "store")
    return D.close_missing(r.before, r.snapshot, STORE, r.ts)


def insert_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows the newest run opens for new or returning members."""
    r = last_run(spark, folder, "store")
    return D.insert_new_members(r.before, r.snapshot, STORE, r.ts, r.parent)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New store keys of the newest run: new members and new versions."""
    r = last_run(spark, folder, "store")
    match = D.match_snapshot(r.before, r.snapshot, STORE, r.parent)
    return D.opened_rows(match, r.before, STORE, r.ts).select("source_id", "kind", "id_sk")


def scd1_with_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows rewritten in place, with the region's current key."""
    r = last_run(spark, folder, "store")
    rows = D.scd1_with_parent(r.before, r.snapshot, STORE, r.parent, r.ts)
    return rows.withColumn("has_parent", F.col(STORE.parent_sk).isNotNull())


def scd2_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Store versions the newest run closes because the region key changed."""
    r = last_run(spark, folder, "store")
    return D.scd2_expire(r.before, r.snapshot, STORE, r.parent, r.ts)


def scd2_insert_version(spark: SparkSession, folder: str) -> DataFrame:
    """Successor store versions opened with the new region key."""
    r = last_run(spark, folder, "store")
    return D.scd2_insert_version(r.before, r.snapshot, STORE, r.parent, r.ts)


def match_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every current or exported store with the action the newest run takes."""
    r = last_run(spark, folder, "store")
    return D.match_snapshot(r.before, r.snapshot, STORE, r.parent).select("source_id", "action")


def missing_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Active stores the newest export no longer holds."""
    r = last_run(spark, folder, "store")
    return D.missing_from_snapshot(r.before, r.snapshot).select("id_sk", "source_id")


def rows_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Full store rows picked by the keys the close step selects."""
    r = last_run(spark, folder, "store")
    keys = D.missing_from_snapshot(r.before, r.snapshot)
    return D.rows_by_key(r.before, keys).select(*STORE.columns)


def without_active_version(spark: SparkSession, folder: str) -> DataFrame:
    """Exported stores with no active row: brand-new or returning."""
    r = last_run(spark, folder, "store")
    return D.without_active_version(r.snapshot, r.before).select(*STORE.snapshot_columns)


def parent_lookup_left(spark: SparkSession, folder: str) -> DataFrame:
    """Exported stores with their region's current key, NULL for orphans."""
    r = last_run(spark, folder, "store")
    out = lookup_left(r.snapshot, r.parent, "region_id", "region_id_sk")
    return out.select(
        "id", "region_id", "store_desc", "region_id_sk",
        F.col("region_id_sk").isNotNull().alias("has_parent"),
    )


def parent_lookup_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Exported stores whose region has an active row, with its key."""
    r = last_run(spark, folder, "store")
    return lookup_inner(r.snapshot, r.parent, "region_id", "region_id_sk").select(
        "id", "region_id", "store_desc", "region_id_sk"
    )


def parent_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Matched stores: does the current region key differ from the export's?"""
    r = last_run(spark, folder, "store")
    m = D.match_snapshot(r.before, r.snapshot, STORE, r.parent)
    both = m.where(F.col("t_source_id").isNotNull() & F.col("s_id").isNotNull())
    return both.select(
        "source_id", parent_keys_differ(F.col("t_region_id_sk"), F.col("p_sk")).alias("changed")
    )


def active_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current store versions after every export."""
    store = load(spark, folder, "store")
    return current_rows(store).select("id_sk", "source_id", "store_desc", "start_date")


# ---- root dimension steps -------------------------------------------------------------


def scd1_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Country rows the newest run rewrites in place."""
    r = last_run(spark, folder, "country")
    return D.scd1_overwrite(r.before, r.snapshot, dimension_spec("country"), r.ts)


def scd1_multi_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows the newest run rewrites: all four attributes at once."""
    r = last_run(spark, folder, "customer")
    return D.scd1_multi_attribute(r.before, r.snapshot, dimension_spec("customer"), r.ts)


def attribute_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Matched customers: does any attribute differ, ignoring changes to or from NULL?"""
    spec = dimension_spec("customer")
    r = last_run(spark, folder, "customer")
    m = D.match_snapshot(r.before, r.snapshot, spec)
    both = m.where(F.col("t_source_id").isNotNull() & F.col("s_id").isNotNull())
    changed = attributes_differ(
        [F.col(f"t_{a}") for a in spec.attributes], [F.col(f"s_{a}") for a in spec.attributes]
    )
    return both.select("source_id", changed.alias("changed"))


def project_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """The first region export shaped into target rows with country keys."""
    spec = dimension_spec("region")
    first = warehouse(spark, folder, chain("region"), sales=False).runs[0]
    resolved = lookup_left(first.staged["region"], first.tables["country"], spec.parent_id, spec.parent_sk)
    return shape_target(resolved, spec, first.export_ts)


# ---- reports over the replayed dimensions ------------------------------------------


def dimension_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Members each run closes, inserts, overwrites, re-versions or keeps, per dimension."""
    replayed = warehouse(spark, folder, ALL_DIMENSIONS, sales=False)
    frames = []
    previous = None
    for run in replayed.runs:
        for name in ALL_DIMENSIONS:
            spec = dimension_spec(name)
            before = previous.tables[name] if previous else D.empty_dimension(spark, spec)
            parent = run.tables[spec.parent] if spec.parent else None
            match = D.match_snapshot(before, run.staged[name], spec, parent)
            frames.append(
                D.action_counts(match).select(
                    F.lit(name).alias("dimension"),
                    time_literal(run.export_ts).alias("run_ts"),
                    "action",
                    "members",
                )
            )
        previous = run
    return union_all(frames).where(F.col("members") > 0)


def member_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: versions, whether active now, first start and last close."""
    product = load(spark, folder, "product")
    return product.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.col("active_flag").cast("int")).cast("boolean").alias("active"),
        F.min("start_date").alias("first_start"),
        F.max("close_date").alias("last_close"),
    )


def _stale(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spec = dimension_spec(name)
    replayed = warehouse(spark, folder, chain(name), sales=False)
    newest = replayed.runs[-1]
    child = current_rows(replayed.state[name])
    export = newest.staged[name].select(F.col("id").alias("_id"), F.col(spec.parent_id).alias("_pid"))
    parent = replayed.state[spec.parent].select(
        F.col("id_sk").alias("_psk"), F.col("active_flag").alias("_pactive")
    )
    joined = child.join(export, F.col("source_id") == F.col("_id"), "inner").join(
        parent, F.col(spec.parent_sk) == F.col("_psk"), "left"
    )
    reason = F.when(F.col(spec.parent_sk).isNull() & F.col("_pid").isNotNull(), F.lit("null")).when(
        F.col(spec.parent_sk).isNotNull() & ~F.coalesce(F.col("_pactive"), F.lit(True)), F.lit("closed")
    )
    return joined.select(F.lit(name).alias("dimension"), "source_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def stale_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Active stores and products whose parent key is NULL though the export names
    a parent, or points at a closed parent version."""
    return _stale(spark, folder, "store").unionByName(_stale(spark, folder, "product"))


def dimension_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants of every dimension after loading; all counts are 0 when healthy."""
    replayed = warehouse(spark, folder, ALL_DIMENSIONS, sales=False)
    newest = replayed.runs[-1]
    frames = []
    for name in ALL_DIMENSIONS:
        dim = replayed.state[name]
        label = F.lit(name).alias("dimension")
        basic = dim.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(~F.col("active_flag").eqNullSafe(F.col("close_date").isNull()), 1)).alias(
                "flag_mismatch"
            ),
        ).select(label, "*")
        dup = (
            dim.groupBy("id_sk").count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_sk")).select(label, "*")
        )
        multi = (
            current_rows(dim).groupBy("source_id").count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("multi_active")).select(label, "*")
        )
        active_ids = current_rows(dim).select(F.col("source_id").alias("_a")).distinct()
        export_ids = newest.staged[name].select(F.col("id").alias("_e")).distinct()
        mismatch = (
            active_ids.join(export_ids, F.col("_a") == F.col("_e"), "full_outer")
            .where(F.col("_a").isNull() | F.col("_e").isNull())
            .agg(F.count(F.lit(1)).alias("active_vs_export")).select(label, "*")
        )
        frames.append(
            basic.join(dup, "dimension").join(multi, "dimension").join(mismatch, "dimension").select(
                "dimension", "rows", "duplicate_sk", "multi_active", "flag_mismatch", "active_vs_export"
            )
        )
    return union_all(frames)
