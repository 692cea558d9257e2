"""Loads from change sets, erasure of personal texts, and products bought together."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from landing_rows import T1, T2, T3
from test_replay_model import model_of

from starloom.operators.baskets import bought_together
from starloom.plans import sales_jobs, warehouse_jobs
from starloom.plans.context import warehouse
from starloom.plans.erasure import erase_closed_members
from starloom.plans.warehouse import TARGET_TABLES, replay
from starloom.sources.changes import ChangeSets, change_sets
from starloom.sources.landing import Landing
from starloom.specs import dimension_spec

CUSTOMER = dimension_spec("customer")


def keyless(df):
    return sorted(map(repr, df.drop(*[c for c in df.columns if c.endswith("_sk")]).collect()))


def by_key(model, name):
    return {r["id_sk"]: r for r in model.dims[name]}


def test_change_sets_hold_what_differs(spark):
    spec = dimension_spec("region")
    exports = {
        T1: [(1, 7, "a"), (2, None, None), (3, 7, "c"), (4, 7, "d"), (4, 7, "d")],
        T2: [(1, 7, "b"), (2, None, None), (4, None, "d")],
        T3: [(1, 7, "b"), (2, None, None), (3, 7, "c"), (5, 7, "e")],
    }
    rows = spark.createDataFrame([(*r, ts) for ts, table in exports.items() for r in table], spec.landing_schema)
    got = Counter((r.export_ts, r.id, r.country_id, r.region_desc, r.gone) for r in change_sets(rows, spec, [T1, T2, T3]).collect())
    assert got == Counter(
        [(T1, *r, False) for r in sorted(set(exports[T1]), key=str)]
        + [(T2, 1, 7, "b", False), (T2, 3, None, None, True), (T2, 4, None, "d", False)]
        + [(T3, 3, 7, "c", False), (T3, 4, None, None, True), (T3, 5, 7, "e", False)]
    )


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_runs_from_change_sets_equal_runs_from_full_exports(spark, data_dir, work, name):
    folder = f"{data_dir}/{name}"
    sets = ChangeSets.unload(Landing(spark, folder), f"{work}/sets")
    changed, full = replay(spark, sets, f"{work}/warehouse").runs, warehouse(spark, folder).runs
    assert [r.export_ts for r in changed] == [r.export_ts for r in full]
    for a, b in zip(changed, full):
        for table in TARGET_TABLES:
            assert keyless(a.tables[table]) == keyless(b.tables[table]), (a.export_ts, table)


def test_change_sets_shuffle_each_row_once(spark):
    spec = dimension_spec("region")
    changes = change_sets(spark.createDataFrame([(1, 7, "a", T1)], spec.landing_schema), spec, [T1, T2])
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_fact_from_change_sets_names_the_right_versions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    m = model_of(folder)
    dims = {n: by_key(m, n) for n in ("store", "product", "customer")}
    want = set()
    for sid, f in m.fact.items():
        versions = [dims[n].get(f[f"{n}_id_sk"], {}) for n in dims]
        keys = [v.get(c) for v in versions for c in ("source_id", "start_date")]
        want.add((sid, *keys, f["transaction_time"], f["quantity"], f["amount"], f["discount"], f["load_date"]))
    got = warehouse_jobs.change_set_refresh(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_erased_customers_leave_no_texts(spark, data_dir, tmp_path):
    land = Landing(spark, f"{data_dir}/sf0.001")
    store = replay(spark, land, str(tmp_path)).store
    before = store.recorded_runs()[-1].tables
    rows = [r.asDict() for r in before["customer"].collect()]
    active = {r["source_id"] for r in rows if r["active_flag"]}
    kept = {r[a] for r in rows if r["source_id"] in active for a in CUSTOMER.attributes}
    gone = {r[a] for r in rows if r["source_id"] not in active for a in CUSTOMER.attributes} - kept
    facts = {t: keyless(before[t]) for t in ("sales_fact", "sales_month_store")}
    assert gone

    assert erase_closed_members(store, "customer") == []
    run = store.recorded_runs()[-1]
    want = [r if r["source_id"] in active else r | dict.fromkeys(CUSTOMER.attributes) for r in rows]
    assert sorted(map(repr, want)) == sorted(repr(r.asDict()) for r in run.tables["customer"].collect())
    assert facts == {t: keyless(run.tables[t]) for t in facts}
    for file in Path(tmp_path).rglob("*.parquet"):
        if file.is_file() and "customer_last_name" in pq.read_schema(file).names:
            stored = pq.read_table(file, columns=list(CUSTOMER.attributes)).to_pydict()
            assert not gone & {v for column in stored.values() for v in column}, file

    assert erase_closed_members(store, "customer") == [] and store.recorded_runs()[-1].seq == run.seq


def test_an_erased_customer_can_return(spark, data_dir, work):
    land = Landing(spark, f"{data_dir}/sf0.001")
    exports = land.export_times(["customer"])
    store = replay(spark, land, work, ("customer",), False, exports=exports[:2]).store
    erase_closed_members(store, "customer")
    erased = {r.id_sk for r in store.recorded_runs()[-1].tables["customer"].where("customer_last_name is null and not active_flag").collect()}
    after = {r.id_sk: r for r in replay(spark, land, work, ("customer",), False).state["customer"].collect()}
    full = warehouse(spark, land.folder).state["customer"].collect()
    assert erased and all(after[k][a] is None for k in erased for a in CUSTOMER.attributes)
    assert {(r.source_id, r.start_date, r.active_flag) for r in after.values()} == {(r.source_id, r.start_date, r.active_flag) for r in full}
    assert {tuple(r)[1:] for r in after.values() if r.active_flag} == {tuple(r)[1:] for r in full if r.active_flag}


def test_copies_of_another_process_are_named_and_stay(spark, data_dir, work, monkeypatch):
    land = Landing(spark, f"{data_dir}/sf0.001")
    store = replay(spark, land, work, ("customer",), False).store
    monkeypatch.setattr("starloom.session._made", set())
    left = erase_closed_members(store, "customer")
    # Both copies of two old runs, and the newest dimension as it was before its texts were erased.
    assert len(left) == 5 and all(Path(path).is_dir() for path in left)


def ranking(purchases, top):
    """Brute force: product -> its rows (rank, other, shared buyers, buyers, share)."""
    buyers = defaultdict(set)
    for customer, product in purchases:
        if customer is not None and product is not None:
            buyers[product].add(customer)
    out = set()
    for p, own in buyers.items():
        shared = sorted((-len(own & others), q) for q, others in buyers.items() if q != p and own & others)
        out |= {(p, n, q, -s, len(own), -s / len(own)) for n, (s, q) in enumerate(shared[:top], 1)}
    return out


@pytest.mark.parametrize("block", [3, 1000])
def test_products_bought_together_equal_brute_force(spark, block):
    draw = random.Random(5)
    purchases = [(draw.choice([None, *range(30)]), draw.choice([None, *range(25)])) for _ in range(300)]
    purchases += [(99, p) for p in range(40)] + [(100, 77)] + [(1, 1)] * 20
    df = spark.createDataFrame(purchases, "customer_id long, product_id long")
    got = bought_together(df, 4, block).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == ranking(purchases, 4)


def test_products_bought_together_in_a_warehouse(spark, data_dir):
    folder = f"{data_dir}/odd"
    m = model_of(folder)
    customers, products = by_key(m, "customer"), by_key(m, "product")
    bought = [
        (customers[f["customer_id_sk"]]["source_id"], products[f["product_id_sk"]]["source_id"])
        for f in m.fact.values()
        if f["customer_id_sk"] is not None and (f["quantity"] or 0) > 0
    ]
    assert {tuple(r) for r in sales_jobs.products_bought_together(spark, folder).collect()} == ranking(bought, 10)
