"""Restartable refreshes: resume after a stop or a kill, rerun an export, and the
sales stream fed one export at a time."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starloom.plans import warehouse_jobs
from starloom.plans.context import warehouse
from starloom.plans.warehouse import replay
from starloom.sources.landing import Landing
from starloom.streaming.sales_stream import run_sales_stream


def sizes(df):
    return sorted(tuple(r) for r in df.collect())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_resume_equals_uninterrupted(spark, folder):
    assert sizes(warehouse_jobs.warehouse_restart_resume(spark, folder)) == sizes(
        warehouse_jobs.warehouse_refresh_replay(spark, folder)
    )


def test_resume_writes_the_same_tables(spark, folder, work):
    land = Landing(spark, folder)

    class Stop(Exception):
        pass

    def stop(seq, table):
        if seq == 2 and table == "sales_fact":
            raise Stop()

    with pytest.raises(Stop):
        replay(spark, land, work, after_table=stop)
    resumed = replay(spark, land, work)
    assert [r.seq for r in resumed.runs] == [1, 2, 3]
    full = warehouse(spark, folder)
    for name in ("store", "product", "sales_fact", "sales_month_store"):
        assert rows(resumed.state[name]) == rows(full.state[name]), name
    again = replay(spark, land, work)
    assert len(again.runs) == 3


def test_rerun_only_grows_the_aggregate(spark, folder):
    for r in warehouse_jobs.warehouse_rerun_same_export(spark, folder).collect():
        if r.table_name == "sales_month_store":
            assert r.rows_after > r.rows_before
        else:
            assert r.rows_after == r.rows_before, r.table_name


def test_stream_resumes_without_double_appends(spark, folder, tmp_path):
    landing_dir = tmp_path / "sales_landing"
    landing_dir.mkdir()
    table = pq.read_table(f"{folder}/src_sales.parquet")
    exports = sorted(set(table.column("export_ts").to_pylist()))

    def land(i):
        part = table.filter(pc.equal(table.column("export_ts"), exports[i]))
        pq.write_table(part, landing_dir / f"export-{i}.parquet")

    root = str(tmp_path / "warehouse")
    land(0)
    store = run_sales_stream(spark, Landing(spark, folder), root, str(landing_dir), max_files_per_trigger=1)
    assert [r.export_ts for r in store.recorded_runs()] == exports[:1]

    for i in range(1, len(exports)):
        land(i)
    store = run_sales_stream(spark, Landing(spark, folder), root, str(landing_dir), max_files_per_trigger=1)
    runs = store.recorded_runs()
    assert [r.export_ts for r in runs] == exports

    store = run_sales_stream(spark, Landing(spark, folder), root, str(landing_dir), max_files_per_trigger=1)
    assert len(store.recorded_runs()) == len(exports)

    full = warehouse(spark, folder)
    final = runs[-1].tables
    for name in ("sales_fact", "sales_month_store", "store", "customer"):
        assert rows(final[name]) == rows(full.state[name]), name
