"""The Spark replay against the brute-force model, on real and odd landing data."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from model import Model, comparable_dimension, export_times, key_changes, row_key

from starloom.plans import dimension_jobs, sales_jobs, warehouse_jobs
from starloom.plans.context import warehouse
from starloom.specs import DIMENSIONS

TABLES = [s.source_table for s in DIMENSIONS] + ["src_sales"]


def read_landing(folder: str) -> dict[str, list[dict]]:
    return {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in TABLES}


def model_of(folder: str) -> Model:
    landing = read_landing(folder)
    m = Model(landing)
    for ts in export_times(landing, TABLES):
        m.run(ts)
    return m


def spark_dims(state) -> dict[str, list[dict]]:
    return {s.name: [r.asDict() for r in state[s.name].collect()] for s in DIMENSIONS}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    replayed = warehouse(spark, folder)
    return folder, replayed, model_of(folder)


def test_dimensions_match_model(case):
    _, replayed, m = case
    got = spark_dims(replayed.state)
    for spec in DIMENSIONS:
        assert comparable_dimension(got, spec.name) == comparable_dimension(m.dims, spec.name), spec.name


def test_fact_matches_model(case):
    _, replayed, m = case
    got_dims = spark_dims(replayed.state)

    def key(dims, name, sk):
        if sk is None:
            return None
        return next((r["source_id"], r["start_date"]) for r in dims[name] if r["id_sk"] == sk)

    def comparable(rows, dims):
        return {
            (
                r["source_id"],
                key(dims, "store", r["store_id_sk"]),
                key(dims, "product", r["product_id_sk"]),
                key(dims, "customer", r["customer_id_sk"]),
                r["transaction_time"],
                r["quantity"],
                r["amount"],
                r["discount"],
                r["load_date"],
            )
            for r in rows
        }

    fact = [r.asDict() for r in replayed.state["sales_fact"].collect()]
    assert len({r["id_sk"] for r in fact}) == len(fact)
    assert comparable(fact, got_dims) == comparable(list(m.fact.values()), m.dims)


def test_aggregate_matches_model(case):
    _, replayed, m = case
    got_dims = spark_dims(replayed.state)

    def comparable(rows, dims):
        out = Counter()
        for r in rows:
            store = next(x for x in dims["store"] if x["id_sk"] == r["store_id_sk"])
            out[(r["month"], store["source_id"], store["start_date"], r["amount"], r["discount"])] += 1
        return out

    agg = [r.asDict() for r in replayed.state["sales_month_store"].collect()]
    assert len({r["id_sk"] for r in agg}) == len(agg)
    assert comparable(agg, got_dims) == comparable(m.aggregate, m.dims)


def test_change_summary_matches_model(case, spark):
    folder, _, m = case
    got = {
        (r.dimension, r.run_ts, r.action): r.members
        for r in dimension_jobs.dimension_change_summary(spark, folder).collect()
    }
    want = {(h["dimension"], h["run_ts"], h["action"]): h["members"] for h in m.history}
    assert got == want


def test_keys_unique_and_never_reused(case):
    _, replayed, _ = case
    previous: dict[str, set] = {}
    for run in replayed.runs:
        for name in [s.name for s in DIMENSIONS] + ["sales_fact", "sales_month_store"]:
            rows = run.tables[name].select("id_sk").collect()
            keys = [r.id_sk for r in rows]
            assert len(keys) == len(set(keys)), name
            assert previous.get(name, set()) <= set(keys), name
            previous[name] = set(keys)


def test_active_iff_open_and_matches_export(case, spark):
    folder, _, _ = case
    for r in dimension_jobs.dimension_integrity_check(spark, folder).collect():
        assert (r.duplicate_sk, r.multi_active, r.flag_mismatch, r.active_vs_export) == (0, 0, 0, 0), r


def test_run_times_only(case, spark):
    folder, replayed, _ = case
    runs = {run.export_ts for run in replayed.runs}
    values = {r.value for r in warehouse_jobs.run_timestamp(spark, folder).collect()}
    assert values <= runs


def test_reports_consistent_with_fact(case, spark):
    folder, replayed, m = case
    loads = {r.source_id: r.load_date for r in sales_jobs.stamp_load_date(spark, folder).collect()}
    assert loads == {k: v["load_date"] for k, v in m.fact.items()}


def test_key_repoint_report_matches_model(case, spark):
    folder, replayed, m = case
    dims = spark_dims(replayed.state)
    names = ("store", "product", "customer")
    got = {
        (
            r.run_ts,
            r.source_id,
            *[
                row_key(dims, n, getattr(r, f"{p}_{n}_id_sk"))
                for n in names
                for p in ("old", "new")
            ],
        )
        for r in sales_jobs.fact_key_repoint_report(spark, folder).collect()
    }
    assert got == key_changes(m)
