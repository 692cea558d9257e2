"""Full-refresh jobs: replay, restart after an interruption, rerun of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import active_rows
from starloom.plans.context import ALL_DIMENSIONS, landing, union_all, warehouse
from starloom.plans.erasure import erase_closed_members, without_active_row
from starloom.plans.warehouse import FACT, TARGET_TABLES, replay, rerun_export, table_sizes
from starloom.session import new_work_dir
from starloom.sources.changes import ChangeSets
from starloom.sources.landing import CatalogLanding, TransferFiles
from starloom.specs import DIMENSIONS, SALES, SOURCE_SPECS


def _sizes(runs) -> DataFrame:
    return union_all([table_sizes(run) for run in runs])


def warehouse_refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and active rows of all nine target tables after each run."""
    return _sizes(warehouse(spark, folder).runs)


class RunInterrupted(RuntimeError):
    """Raised to stop a replay part-way through a run."""


def warehouse_restart_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a replay after its first run, kill the next one half-way, restart it.

    The restarted job reads the state of the last completed run, skips the
    exports already loaded and loads the rest.  The killed run's output is
    removed, so the result equals an uninterrupted replay and leaves no trace.
    """
    land = landing(spark, folder)
    root = new_work_dir(spark, "restart")
    replay(spark, land, root, stop_after=1)

    def kill_inside(seq: int, table: str) -> None:
        if table == "store":
            raise RunInterrupted(f"run {seq} stopped after writing {table}")

    try:
        replay(spark, land, root, after_table=kill_inside)
    except RunInterrupted:
        pass
    return _sizes(replay(spark, land, root).runs)


def warehouse_rerun_same_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest export a second time: only the aggregate grows."""
    land = landing(spark, folder)
    replayed = replay(spark, land, new_work_dir(spark, "rerun"))
    again = rerun_export(land, replayed, replayed.runs[-1].export_ts)
    frames = []
    for name in TARGET_TABLES:
        before = replayed.state[name].agg(F.count(F.lit(1)).alias("rows_before"))
        after = again.tables[name].agg(F.count(F.lit(1)).alias("rows_after"))
        frames.append(
            before.select(F.lit(name).alias("table_name"), "rows_before").join(
                after.select(F.lit(name).alias("table_name"), "rows_after"), "table_name"
            )
        )
    return union_all(frames)


def late_export_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that an export changes when it arrives after a newer one.

    The newest export but one is held back until all others are loaded.  The
    result has the fact rows it added or changed, surrogate keys aside.
    """
    land = landing(spark, folder)
    root = new_work_dir(spark, "backfill")
    exports = land.export_times([*ALL_DIMENSIONS, "sales"])
    early = replay(spark, land, root, exports=exports[:-2] + exports[-1:]).state[FACT]
    whole = replay(spark, land, root).state[FACT]
    values = ["load_date", "transaction_time", "quantity", "amount", "discount"]
    before = early.select("source_id", F.struct(*values).alias("before"))
    after = whole.select("source_id", F.struct(*values).alias("after"))
    return (
        after.join(before, "source_id", "left")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            "source_id",
            F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"),
            F.col("before.load_date").alias("load_date_before"),
            "after.*",
        )
    )


def old_run_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Free the storage of superseded runs, and count what each run still holds.

    The job replays every export into a warehouse of its own and removes all runs
    but the newest, whose tables stay complete.  ``rows`` is NULL for tables that
    were removed.
    """
    replayed = replay(spark, landing(spark, folder), new_work_dir(spark, "cleanup"))
    replayed.store.clean_up()
    runs = replayed.store.recorded_runs()
    gone = [(name, run.export_ts, False, None) for run in runs if run.removed for name in TARGET_TABLES]
    return union_all(
        [spark.createDataFrame(gone, "table_name string, run_ts timestamp_ntz, kept boolean, rows bigint")]
        + [table_sizes(run).select("table_name", "run_ts", F.lit(True).alias("kept"), "rows") for run in runs if not run.removed]
    )


def change_set_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of a warehouse that is fed by change sets, with the dimension
    versions its keys name.

    The change sets between all exports are written first; the runs read nothing else
    of the sources.  Only the first one holds whole tables.
    """
    work = new_work_dir(spark, "changes")
    state = replay(spark, ChangeSets.unload(landing(spark, folder), f"{work}/sets"), f"{work}/warehouse").state
    out, columns = state[FACT], ["source_id"]
    for name in SALES.dimensions:
        versions = state[name].select(
            F.col("id_sk").alias(f"{name}_id_sk"), F.col("source_id").alias(f"{name}_id"), F.col("start_date").alias(f"{name}_start")
        )
        out = out.join(versions, f"{name}_id_sk", "left")
        columns += [f"{name}_id", f"{name}_start"]
    return out.select(*columns, *[m.name for m in SALES.measures], "load_date")


def customer_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after the texts of deleted customers were erased
    from everything the warehouse stores.

    The job replays every export into a warehouse of its own.
    """
    store = replay(spark, landing(spark, folder), new_work_dir(spark, "erasure")).store
    left = erase_closed_members(store, "customer")
    if left:
        raise RuntimeError(f"copies of customers are left in {', '.join(left)}")
    customers = store.recorded_runs()[-1].tables["customer"]
    return customers.withColumn("erased", without_active_row())


def transfer_file_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from CSV transfer files alone, and list the texts of
    every active dimension row.

    The sources are read by their catalog names and unloaded in full; the runs
    read nothing but the files.
    """
    work = new_work_dir(spark, "transfer")
    prefix = f"landing_{work.rpartition('-')[2]}_"
    entities = [*ALL_DIMENSIONS, "sales"]
    for entity in entities:
        table = SOURCE_SPECS[entity].source_table
        landing(spark, folder).table(table).createOrReplaceTempView(f"{prefix}{table}")
    files = TransferFiles.unload(CatalogLanding(spark, prefix), f"{work}/files", entities)
    state = replay(spark, files, f"{work}/warehouse").state
    frames = []
    for spec in DIMENSIONS:
        texts = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in spec.attributes])
        frames.append(
            active_rows(state[spec.name]).select(F.lit(spec.name).alias("dimension"), "source_id", F.inline(texts))
        )
    return union_all(frames)


def run_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every start, close and load time the replay wrote, with its row count."""
    s = warehouse(spark, folder).state
    frames = []
    for name in ALL_DIMENSIONS:
        for column in ("start_date", "close_date"):
            frames.append(_values(s[name], name, column))
    frames.append(_values(s[FACT], FACT, "load_date"))
    return union_all(frames)


def _values(df: DataFrame, table: str, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
    )
