"""Exports that arrive late or in parts, kills inside a commit, and bad landing tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starloom.plans import sales_jobs, staging_jobs, warehouse_jobs
from starloom.plans.context import warehouse
from starloom.plans.warehouse import TARGET_TABLES, replay
from starloom.sources.landing import Landing
from starloom.streaming.sales_stream import run_sales_stream


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_late_export_equals_replay_in_order(spark, folder, work):
    land = Landing(spark, folder)
    exports = land.export_times(["sales"])
    replay(spark, land, work, exports=exports[:1] + exports[2:])

    class Stop(Exception):
        pass

    def stop(seq, table):
        if seq == len(exports) + 1 and table == "sales_fact":
            raise Stop()

    with pytest.raises(Stop):  # while the newest export is repeated
        replay(spark, land, work, after_table=stop)
    late = replay(spark, land, work)
    assert [r.export_ts for r in late.runs] == exports
    full = warehouse(spark, folder)
    for name in TARGET_TABLES:
        assert rows(late.state[name]) == rows(full.state[name]), name
    assert len(replay(spark, land, work).runs) == len(exports)


def test_backfill_lists_the_changed_sales(spark, folder):
    table = pq.read_table(f"{folder}/src_sales.parquet").to_pandas()
    exports = sorted(table.export_ts.unique())
    ids = {ts: set(table[table.export_ts == ts].id) for ts in exports}
    found = warehouse_jobs.late_export_backfill(spark, folder).collect()
    assert found
    assert {r.source_id for r in found} <= ids[exports[-2]]
    assert len({r.source_id for r in found}) == len(found)
    assert all((r.change == "added") == (r.load_date_before is None) for r in found)


def test_stream_takes_an_export_in_parts_and_out_of_order(spark, folder, tmp_path):
    table = pq.read_table(f"{folder}/src_sales.parquet")
    exports = sorted(set(table.column("export_ts").to_pylist()))
    part = {ts: table.filter(pc.equal(table.column("export_ts"), ts)) for ts in exports}
    half = part[exports[0]].num_rows // 2
    files = [part[exports[0]].slice(0, half), *(part[ts] for ts in exports[:0:-1]), part[exports[0]].slice(half)]
    sales = tmp_path / "sales"
    sales.mkdir()
    for i, content in enumerate(files):
        pq.write_table(content, sales / f"{i}.parquet")
        os.utime(sales / f"{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    store = run_sales_stream(spark, Landing(spark, folder), str(tmp_path / "warehouse"), str(sales), 1)
    runs = store.recorded_runs()
    assert [r.export_ts for r in runs] == exports
    full = warehouse(spark, folder)
    for name in ("sales_fact", "sales_month_store", "store"):
        assert rows(runs[-1].tables[name]) == rows(full.state[name]), name


def test_torn_commit_does_not_block(spark, folder, work):
    land = Landing(spark, folder)
    replay(spark, land, work, ("country",), False, stop_after=1)
    os.makedirs(f"{work}/manifest/00002/_temporary")
    assert len(replay(spark, land, work, ("country",), False).runs) == len(land.export_times(["country"]))


def test_conflicting_rows_fail_the_reports(spark, folder, tmp_path):
    for name in os.listdir(folder):
        if name.startswith("src_"):
            os.symlink(f"{folder}/{name}", tmp_path / name)
    table = pq.read_table(f"{folder}/src_sales.parquet")
    first = table.slice(0, 1)
    at = table.schema.get_field_index("quantity")
    other = first.set_column(at, table.schema.field(at), pa.array([987654], table.schema.field(at).type))
    (tmp_path / "src_sales.parquet").unlink()
    pq.write_table(pa.concat_tables([table, other]), tmp_path / "src_sales.parquet")
    for job in (staging_jobs.export_diff, sales_jobs.sales_corrections):
        with pytest.raises(Exception, match="different rows share id"):
            job(spark, str(tmp_path)).collect()
