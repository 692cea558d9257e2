"""Reports over the replayed warehouse against brute-force answers from the model."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from model import whole
from test_replay_model import model_of, spark_dims

from starloom.plans import dimension_jobs, sales_jobs
from starloom.plans.context import warehouse


@pytest.fixture(scope="module")
def case(spark, data_dir):
    folder = f"{data_dir}/odd"
    replayed = warehouse(spark, folder)
    return folder, spark_dims(replayed.state), model_of(folder)


def by_sk(dims, name):
    return {r["id_sk"]: r for r in dims[name]}


def month(t):
    return t.strftime("%Y-%m") if t else None


def test_removed_sales(case, spark):
    folder, _, m = case
    got = {tuple(r) for r in sales_jobs.removed_sales_report(spark, folder).collect()}
    want = {(sid, f["amount"], f["load_date"]) for sid, f in m.fact.items() if sid not in m.exports["sales"]}
    assert got == want


def test_skipped_sales(case, spark):
    folder, _, m = case
    assert {tuple(r) for r in sales_jobs.skipped_sales_report(spark, folder).collect()} == m.skipped


def test_customer_spend(case, spark):
    folder, _, m = case
    customers = by_sk(m.dims, "customer")
    acc = defaultdict(lambda: [0, None, None, None])
    for f in m.fact.values():
        if f["customer_id_sk"] is None:
            continue
        a = acc[customers[f["customer_id_sk"]]["source_id"]]
        a[0] += 1
        for i, c in ((1, "amount"), (2, "discount")):
            if f[c] is not None:
                a[i] = (a[i] or Decimal(0)) + f[c]
        if f["transaction_time"] is not None and (a[3] is None or f["transaction_time"] > a[3]):
            a[3] = f["transaction_time"]
    want = {(k, *v) for k, v in acc.items()}
    assert {tuple(r) for r in sales_jobs.customer_spend_summary(spark, folder).collect()} == want


def test_monthly_sales_by_region(case, spark):
    folder, _, m = case
    stores, regions, countries = by_sk(m.dims, "store"), by_sk(m.dims, "region"), by_sk(m.dims, "country")
    acc = defaultdict(lambda: [None, 0])
    for f in m.fact.values():
        st = stores.get(f["store_id_sk"])
        rg = regions.get(st["region_id_sk"]) if st else None
        ct = countries.get(rg["country_id_sk"]) if rg else None
        key = (month(f["transaction_time"]), rg["source_id"] if rg else None, ct["source_id"] if ct else None)
        a = acc[key]
        if f["amount"] is not None:
            a[0] = (a[0] or Decimal(0)) + f["amount"]
        a[1] += 1
    want = {(*k, *v) for k, v in acc.items()}
    assert {tuple(r) for r in sales_jobs.monthly_sales_by_region(spark, folder).collect()} == want


def test_monthly_sales_by_category(case, spark):
    folder, _, m = case
    products, subs, cats = by_sk(m.dims, "product"), by_sk(m.dims, "subcategory"), by_sk(m.dims, "category")
    acc = defaultdict(lambda: [None, None, 0])
    for f in m.fact.values():
        pr = products.get(f["product_id_sk"])
        sb = subs.get(pr["subcategory_id_sk"]) if pr else None
        ct = cats.get(sb["category_id_sk"]) if sb else None
        a = acc[(month(f["transaction_time"]), ct["source_id"] if ct else None)]
        if f["amount"] is not None:
            a[0] = (a[0] or Decimal(0)) + f["amount"]
        if f["quantity"] is not None:
            a[1] = (a[1] or 0) + f["quantity"]
        a[2] += 1
    want = {(*k, *v) for k, v in acc.items()}
    assert {tuple(r) for r in sales_jobs.monthly_sales_by_category(spark, folder).collect()} == want


def test_member_version_history(case, spark):
    folder, _, m = case
    acc = defaultdict(list)
    for r in m.dims["product"]:
        acc[r["source_id"]].append(r)
    want = set()
    for sid, rows in acc.items():
        closes = [r["close_date"] for r in rows if r["close_date"] is not None]
        want.add((sid, len(rows), any(r["active_flag"] for r in rows), min(r["start_date"] for r in rows),
                  max(closes) if closes else None))
    assert {tuple(r) for r in dimension_jobs.member_version_history(spark, folder).collect()} == want


def test_aggregate_duplicates_and_latest_totals(case, spark):
    folder, dims, m = case
    stores = by_sk(m.dims, "store")
    groups = defaultdict(list)
    for a in m.aggregate:
        groups[(a["month"], a["store_id_sk"])].append(a["amount"])
    want = Counter(
        (mo, stores[sk]["source_id"], len(v), len(set(v)))
        for (mo, sk), v in groups.items()
        if len(v) >= 2
    )
    got = Counter(
        (r.month, r.store_source_id, r.copies, r.distinct_amounts)
        for r in sales_jobs.aggregate_rerun_duplicates(spark, folder).collect()
    )
    assert got == want
    last = max(a["run_ts"] for a in m.aggregate)
    latest = {
        (a["month"], stores[a["store_id_sk"]]["source_id"], a["amount"], a["discount"])
        for a in m.aggregate
        if a["run_ts"] == last
    }
    assert {tuple(r) for r in sales_jobs.latest_monthly_store_totals(spark, folder).collect()} == latest


def test_stale_parent_keys(case, spark):
    folder, _, m = case
    want = set()
    for name, parent, pid, psk in (("store", "region", "region_id", "region_id_sk"),
                                   ("product", "subcategory", "subcategory_id", "subcategory_id_sk")):
        parents = by_sk(m.dims, parent)
        for r in m.dims[name]:
            if not r["active_flag"]:
                continue
            exported = m.exports[name][r["source_id"]]
            if r[psk] is None and exported[pid] is not None:
                want.add((name, r["source_id"], "null"))
            elif r[psk] is not None and not parents[r[psk]]["active_flag"]:
                want.add((name, r["source_id"], "closed"))
    assert {tuple(r) for r in dimension_jobs.stale_parent_keys(spark, folder).collect()} == want


def test_reconciliation_rows_differ(case, spark):
    folder, _, m = case
    stores = by_sk(m.dims, "store")
    last = max(a["run_ts"] for a in m.aggregate)
    agg = defaultdict(lambda: None)
    seen_agg = set()
    for a in m.aggregate:
        if a["run_ts"] == last:
            k = (a["month"], stores[a["store_id_sk"]]["source_id"])
            seen_agg.add(k)
            agg[k] = a["amount"] if agg[k] is None else agg[k] + a["amount"]
    fact = defaultdict(lambda: None)
    seen_fact = set()
    for sid, f in m.fact.items():
        if sid not in m.exports["sales"]:
            continue
        k = (month(f["transaction_time"]), stores[f["store_id_sk"]]["source_id"])
        seen_fact.add(k)
        if f["amount"] is not None:
            fact[k] = (fact[k] or Decimal(0)) + f["amount"]
    want = set()
    for k in seen_agg | seen_fact:
        fa = whole(fact[k]) if k in seen_fact else None
        ag = agg[k] if k in seen_agg else None
        if k not in seen_agg or k not in seen_fact or fa != ag:
            want.add((*k, fa, ag))
    got = {tuple(r) for r in sales_jobs.fact_aggregate_reconciliation(spark, folder).collect()}
    assert got == want
