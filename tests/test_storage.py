"""How runs are stored: order of exports, clean-up, growth, appended rows, merge plans."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.operators.dimensions import load_dimension
from starloom.operators.facts import fact_upsert
from starloom.operators.keys import resolve_dimensions
from starloom.plans import warehouse_jobs
from starloom.plans.context import warehouse
from starloom.plans.sales_jobs import sales_wide_extract
from starloom.plans.store import Run, WarehouseStore
from starloom.plans.warehouse import AGGREGATE, FACT, TARGET_TABLES, StagedExport, replay, rerun_export
from starloom.session import remove_made
from starloom.sources.landing import Landing
from starloom.sources.layers import stage_export
from starloom.specs import SALES, dimension_spec
from starloom.streaming.sales_stream import run_sales_stream

LOCATION = ("country", "region", "store")


def rows(df):
    return sorted(map(repr, df.collect()))


def keyless(df):
    return sorted(map(repr, df.drop(*[c for c in df.columns if c.endswith("_sk")]).collect()))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanged(df):
    """The columns that each shuffle of a plan moves."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", df._jdf.queryExecution().explainString(mode))


@pytest.fixture(scope="module")
def land(spark, data_dir):
    return Landing(spark, f"{data_dir}/sf0.001")


def test_a_late_export_after_a_rerun_drops_nothing(spark, land, work):
    first, second, third = land.export_times(["sales"])
    rerun_export(land, replay(spark, land, work, exports=[first, third]), first)
    late = replay(spark, land, work)
    assert [r.export_ts for r in late.runs] == [first, first, second, third]
    full = warehouse(spark, land.folder)
    for name in set(TARGET_TABLES) - {AGGREGATE}:
        assert keyless(late.state[name]) == keyless(full.state[name]), name
    assert rows(late.runs[-1].appended.select("month", "amount")) == rows(full.runs[-1].appended.select("month", "amount"))


def test_clean_up_keeps_the_newest_state_and_what_others_made(spark, land, tmp_path):
    root, exports = str(tmp_path / "warehouse"), land.export_times(["sales"])
    other = tmp_path / "warehouse" / "runs" / "00000-other"
    other.mkdir(parents=True)
    store = replay(spark, land, root, exports=exports[:2]).store
    full = warehouse(spark, land.folder)
    tables = spark.sql("show tables").count()
    assert store.clean_up() == [1] and store.clean_up() == []
    assert spark.sql("show tables").count() == tables - 16
    assert other.is_dir() and not remove_made(spark, str(other)) and not remove_made(spark, str(tmp_path))
    folders = {r.seq: r.folder for r in store.recorded_runs()}
    assert os.listdir(folders[1]) == [AGGREGATE]
    assert rows(store.recorded_runs()[-1].tables[AGGREGATE]) == rows(full.runs[1].tables[AGGREGATE])
    newest = replay(spark, land, root)
    for name in TARGET_TABLES:
        assert rows(newest.state[name]) == rows(full.state[name]), name


def test_a_late_export_after_a_clean_up_reads_the_landing_tables_again(spark, land, work):
    first, second, third = land.export_times(["country"])
    replay(spark, land, work, ("country",), False, exports=[first, third]).store.clean_up()
    late = replay(spark, land, work, ("country",), False)
    assert rows(late.state["country"]) == rows(replay(spark, land, f"{work}/again", ("country",), False).state["country"])


def test_clean_up_job(spark, land):
    got = warehouse_jobs.old_run_cleanup(spark, land.folder).collect()
    newest = {r.table_name: r.rows for r in warehouse_jobs.warehouse_refresh_replay(spark, land.folder).collect() if r.run_ts == max(x.run_ts for x in got)}
    assert len(got) == 27 and {r.table_name: r.rows for r in got if r.kept} == newest
    assert all(r.rows is None for r in got if not r.kept)


def test_a_failed_run_leaves_no_files(spark, land, tmp_path):
    def stop(seq, table):
        if seq == 2 and table == "region":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        replay(spark, land, str(tmp_path), LOCATION, False, after_table=stop)
    (left,) = os.listdir(tmp_path / "runs")
    assert left.startswith("00001-")


def test_buckets_double_with_the_table(spark, land, work):
    small = replay(spark, land, f"{work}/a", ("customer",), False)
    grown = replay(spark, land, f"{work}/b", ("customer",), False, stop_after=1)
    assert grown.runs[0].stored == small.runs[0].stored == {"customer": 1}
    grown = replay(spark, land, f"{work}/b", ("customer",), False, stop_after=1, rows_per_bucket=70)
    buckets = grown.runs[1].stored["customer"]
    assert buckets >= 4 and buckets & (buckets - 1) == 0 and grown.runs[1].staged_in == {"customer": 1}
    files = [f for f in os.listdir(f"{grown.runs[1].folder}/customer") if f.endswith(".parquet")]
    assert len({f.split("_")[-1] for f in files}) == len(files) == buckets
    grown = replay(spark, land, f"{work}/b", ("customer",), False)
    assert grown.runs[2].staged_in["customer"] == buckets
    assert keyless(grown.state["customer"]) == keyless(small.state["customer"])


def test_one_join_merges_and_nothing_is_shuffled(spark, land):
    runs = warehouse(spark, land.folder).runs
    before, run = runs[-2].tables, runs[-1]
    store = load_dimension(before["store"], run.staged["store"], dimension_spec("store"), run.export_ts, run.tables["region"])
    fact = fact_upsert(before[FACT], resolve_dimensions(run.staged["sales"], run.tables, SALES), run.export_ts)
    for merged in (store, fact):
        text = plan(merged)
        assert text.count("FullOuter") == 1
        assert "hashpartitioning" not in text and "Window" not in text


def test_a_run_stores_only_the_totals_it_adds(spark, land):
    runs = warehouse(spark, land.folder).runs
    for n, run in enumerate(runs):
        own = spark.read.parquet(f"{run.folder}/{AGGREGATE}")
        assert rows(own) == rows(run.appended)
        assert run.tables[AGGREGATE].count() == sum(r.appended.count() for r in runs[: n + 1])
    assert "Join" not in plan(runs[-1].appended)


def test_an_export_in_many_micro_batches_is_loaded_once(spark, land, tmp_path):
    table = pq.read_table(f"{land.folder}/src_sales.parquet")
    first = land.export_times(["sales"])[0]
    table = table.filter(pc.equal(table.column("export_ts"), first))
    sales = tmp_path / "sales"
    sales.mkdir()
    size = -(-table.num_rows // 50)
    for n in range(50):
        pq.write_table(table.slice(n * size, size), sales / f"{n:02d}.parquet")
    root = str(tmp_path / "warehouse")
    (run,) = run_sales_stream(spark, land, root, str(sales), 1).recorded_runs()
    assert len(run.parts) == 50 and len(WarehouseStore(spark, root).logged()) == 1
    assert rows(run.tables[FACT]) == rows(warehouse(spark, land.folder).runs[0].tables[FACT])


def test_an_export_is_shuffled_once_into_one_file_a_bucket(spark, work):
    rows = spark.range(5000).selectExpr("id", "cast(id as string) country_desc", "timestamp_ntz'2024-01-01' export_ts")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged = stage_export(spark, rows.union(rows), dimension_spec("country"), dt.datetime(2024, 1, 1), f"{work}/stg", 3)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert staged.count() == 5000
    assert len([f for f in os.listdir(f"{work}/stg") if f.endswith(".parquet")]) == 3


def test_a_repeated_run_splits_its_staged_buckets_without_a_shuffle(spark, work):
    country, ts = dimension_spec("country"), dt.datetime(2024, 1, 1)
    landed = spark.range(5000).selectExpr("id", "cast(id as string) country_desc", "timestamp_ntz'2024-01-01' export_ts")
    run = Run(1, ts, work, 0, staged_in={"country": 3})
    run.staged["country"] = stage_export(spark, landed, country, ts, f"{work}/first", 3)
    context = spark.sparkContext
    context.setJobGroup(work, "stage a copy again")
    try:
        again = StagedExport(spark, run).stage(country, ts, f"{work}/again", 6)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    assert len({s for job in tracker.getJobIdsForGroup(work) for s in tracker.getJobInfo(job).stageIds}) == 1
    assert rows(again) == rows(run.staged["country"])
    assert again.join(again.select("id"), "id").count() == 5000


def test_large_dimensions_are_looked_up_without_moving_the_measures(spark, land):
    run = warehouse(spark, land.folder).runs[-1]
    sales = run.staged["sales"]
    twice = sales.union(sales.withColumn("customer_id", F.col("customer_id") + 1))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = {"large": ("product", "customer"), "buckets": run.staged_in["sales"]}
        resolved = resolve_dimensions(sales, run.tables, SALES, **large)
        shuffled = exchanged(resolved)
        assert shuffled and not any("amount" in columns for columns in shuffled)
        assert rows(resolve_dimensions(twice, run.tables, SALES, **large)) == rows(resolve_dimensions(twice, run.tables, SALES))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_store_texts_are_not_shuffled_with_the_sales(spark, land):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = exchanged(sales_wide_extract(spark, land.folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled and not any("amount" in columns and "store_desc" in columns for columns in shuffled)
