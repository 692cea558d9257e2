"""Jobs that follow keys, versions and names over all runs, against the row-by-row model."""

from __future__ import annotations

from collections import Counter

import pytest
from model import Model, export_times
from test_replay_model import TABLES, read_landing

from starloom.plans import dimension_jobs, sales_jobs, warehouse_jobs
from starloom.specs import DIMENSIONS


@pytest.fixture(scope="module")
def case(data_dir):
    """The folder, the model after all runs, and each run's changes of keys."""
    folder = f"{data_dir}/odd"
    landing = read_landing(folder)
    m, changes = Model(landing), []
    opened = lambda row: row and row["opened"]
    for ts in export_times(landing, TABLES):
        before = {}
        for spec in DIMENSIONS:
            for r in m.dims[spec.name]:
                before[spec.name, r["source_id"]] = dict(r)  # the newest row comes last
        m.run(ts)
        for spec in DIMENSIONS:
            active = m.active(spec.name)
            for sid in {r["source_id"] for r in m.dims[spec.name]}:
                old, new = before.get((spec.name, sid)), active.get(sid)
                if old is None:
                    change = "new"
                elif new is None:
                    change = "closed" if old["active_flag"] else "absent"
                elif not old["active_flag"]:
                    change = "returned"
                else:
                    change = "kept" if old["id_sk"] == new["id_sk"] else "versioned"
                changes.append((spec.name, ts, sid, opened(old), opened(new), change))
    return folder, m, changes


def test_version_chain(spark, case):
    folder, _, changes = case
    got = dimension_jobs.dimension_version_chain(spark, folder).collect()
    assert Counter((r.dimension, r.run_ts, r.source_id, r.change) for r in got) == Counter((*c[:3], c[5]) for c in changes)
    latest = {}
    for r in sorted(got, key=lambda r: r.run_ts):
        assert r.key_before == latest.get((r.dimension, r.source_id))
        if r.key_after is not None:
            latest[r.dimension, r.source_id] = r.key_after


def test_versions_that_the_fact_holds(spark, case):
    folder, m, _ = case
    rows = {n: {r["id_sk"]: r for r in m.dims[n]} for n in ("store", "product", "customer")}

    def version(name, sk):
        r = rows[name].get(sk)
        return (r["source_id"], r["opened"]) if r else (None, None)

    want = {
        (i, f["run_ts"], *version("store", f["store_id_sk"]), *version("product", f["product_id_sk"]), *version("customer", f["customer_id_sk"]))
        for i, f in m.fact.items()
    }
    got = sales_jobs.sales_version_at_export(spark, folder).drop("store_id_sk", "product_id_sk", "customer_id_sk").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_names_of_every_sale(spark, case):
    folder, m, _ = case
    rows = {s.name: {r["id_sk"]: r for r in m.dims[s.name]} for s in DIMENSIONS}

    def names(sk, *levels):
        out = []
        for level, up in zip(levels, (*levels[1:], None)):
            r = rows[level].get(sk) or {}
            out.append(r.get(f"{level}_desc"))
            sk = r.get(f"{up}_id_sk")
        return out

    want = set()
    for i, f in m.fact.items():
        c = rows["customer"].get(f["customer_id_sk"]) or {}
        want.add((
            i, f["transaction_time"], *names(f["store_id_sk"], "store", "region", "country"),
            *names(f["product_id_sk"], "product", "subcategory", "category"),
            *[c.get(f"customer_{x}_name") for x in ("first", "middle", "last")], f["quantity"], f["amount"], f["discount"],
        ))
    got = sales_jobs.sales_wide_extract(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_versions_as_of_the_sale(spark, case):
    folder, m, _ = case
    sales, times = {}, {}
    for r in sorted(m.landing["src_sales"], key=lambda r: r["export_ts"]):
        sales[r["id"]] = r
        if r["transaction_time"] is not None:
            times[r["id"]] = r["transaction_time"]

    members = {}
    for name in ("store", "product", "customer"):
        for r in m.dims[name]:
            members.setdefault((name, r["source_id"]), []).append(r)

    def version(name, member, t):
        for n, r in enumerate(members.get((name, member), [])):
            if t is not None and (n == 0 or r["opened"] <= t) and (r["close_date"] is None or t < r["close_date"]):
                return r["opened"]
        return None

    want = {(i, times.get(i), *[version(n, s[f"{n}_id"], times.get(i)) for n in ("store", "product", "customer")]) for i, s in sales.items()}
    got = sales_jobs.dimension_as_of_lookup(spark, folder).drop("store_id_sk", "product_id_sk", "customer_id_sk").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_home_stores(spark, case):
    folder, m, _ = case
    replayed, versions = Model(m.landing), []
    for ts in export_times(m.landing, TABLES):
        replayed.run(ts)
        counts = Counter((s["customer_id"], s["store_id"]) for s in replayed.exports["sales"].values() if s["customer_id"] is not None)
        home = {}
        for (customer, store), n in sorted(counts.items(), key=lambda x: (x[1], -x[0][1])):
            home[customer] = store
        stores = replayed.active("store")
        keys = {c: stores[s]["id_sk"] if s in stores else None for c, s in home.items()}
        current = {v["id"]: v for v in versions if v["close"] is None}
        for c in set(current) | set(keys):
            v, k = current.get(c), keys.get(c)
            if v and (c not in keys or None not in (k, v["key"]) and k != v["key"]):
                v["close"] = ts
            if c in keys and (not v or v["close"] is not None):
                versions.append({"id": c, "key": k, "start": ts, "close": None})
    source = {r["id_sk"]: r["source_id"] for r in replayed.dims["store"]}
    want = {(v["id"], source.get(v["key"]), v["start"], v["close"], v["close"] is None) for v in versions}
    got = dimension_jobs.customer_home_store_history(spark, folder).collect()
    assert len({r.id_sk for r in got}) == len(got) == len(want) and {tuple(r)[1:2] + tuple(r)[3:] for r in got} == want


def test_refresh_from_transfer_files(spark, case):
    folder, m, _ = case
    want = Counter((s.name, r["source_id"], a, r[a]) for s in DIMENSIONS for r in m.active(s.name).values() for a in s.attributes)
    assert Counter(tuple(r) for r in warehouse_jobs.transfer_file_refresh(spark, folder).collect()) == want
