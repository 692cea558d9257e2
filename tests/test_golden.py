"""A hand-worked two-run scenario covering every dimension and fact rule."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from landing_rows import T1, T2, write_landing

from starloom.plans.warehouse import empty_state, refresh_warehouse, replay
from starloom.sources.landing import Landing, snapshot_scan
from starloom.specs import DIMENSIONS, SOURCE_SPECS


def D(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    # Every member, name and sale below is made up for the test.
    regions_1 = [(10, 1, "a"), (11, 1, "b"), (12, 1, "c"), (13, 1, "d"), (14, 1, "e"), (15, 3, "f"), (16, 99, "g"), (17, 1, "h")]
    regions_2 = [(10, 1, "a"), (11, 1, "b2"), (12, 2, "c"), (13, 2, "d2"), (15, 3, "f"), (16, 1, "g"), (17, 1, None), (18, 2, "i")]
    sales_rows = [
        (1, 100, 500, 7, dt.datetime(2024, 1, 5), 1, D("10.25"), D("0.25"), (T1, T2)),
        (2, 100, 500, None, dt.datetime(2024, 1, 20), 2, D("10.25"), None, (T1,)),
        (3, 101, 999, 7, dt.datetime(2024, 1, 31, 23, 59, 59), 1, D("5.49"), None, (T1, T2)),
        (4, 999, 500, 7, dt.datetime(2024, 1, 7), 1, D("1.00"), D("0.00"), (T1, T2)),
        (5, 101, 500, None, None, 1, D("2.50"), D("0.50"), (T2,)),
    ]
    rows = {
        "country": [(1, "North", T1), (2, "South", T1), (3, "East", T1), (1, "North", T2), (2, "Southland", T2)],
        "region": [(*r, T1) for r in regions_1] + [(*r, T2) for r in regions_2],
        "store": [(100, 12, "x", t) for t in (T1, T2)] + [(101, 10, "y", t) for t in (T1, T2)],
        "category": [(5, "cat", t) for t in (T1, T2)],
        "subcategory": [(50, 5, "sub", t) for t in (T1, T2)],
        "product": [(500, 50, "prod", t) for t in (T1, T2)],
        "customer": [(7, "Ann", None, "Lee", "NATION_1", T1)],
        "sales": [(*s[:-1], t) for s in sales_rows for t in s[-1]],
    }
    write_landing(spark, folder, rows)
    replayed = replay(spark, Landing(spark, folder), f"{folder}/warehouse")
    out = {name: [r.asDict() for r in df.collect()] for name, df in replayed.state.items()}
    out["_folder"] = folder
    return out


def ident(dims, name, sk):
    if sk is None:
        return None
    r = next(x for x in dims[name] if x["id_sk"] == sk)
    return (r["source_id"], r["start_date"])


def test_country(golden):
    got = {(r["source_id"], r["country_desc"], r["start_date"], r["close_date"]) for r in golden["country"]}
    assert got == {(1, "North", T1, None), (2, "Southland", T2, None), (3, "East", T1, T2)}


def test_region(golden):
    got = {
        (r["source_id"], ident(golden, "country", r["country_id_sk"]), r["region_desc"], r["start_date"], r["close_date"])
        for r in golden["region"]
    }
    c1, c2, c3 = (1, T1), (2, T2), (3, T1)
    assert got == {
        (10, c1, "a", T1, None),
        (11, c1, "b2", T2, None),
        (12, c1, "c", T1, T2),
        (12, c2, "c", T2, None),
        (13, c2, "d2", T2, None),
        (14, c1, "e", T1, T2),
        (15, c3, "f", T1, None),
        (16, None, "g", T1, None),
        (17, c1, "h", T1, None),
        (18, c2, "i", T2, None),
    }
    for r in golden["region"]:
        assert r["active_flag"] == (r["close_date"] is None)


def test_store_cascade(golden):
    got = {
        (r["source_id"], ident(golden, "region", r["region_id_sk"]), r["start_date"], r["close_date"])
        for r in golden["store"]
    }
    assert got == {(100, (12, T1), T1, T2), (101, (10, T1), T1, None), (100, (12, T2), T2, None)}


def test_fact(golden):
    got = {
        (
            r["source_id"],
            ident(golden, "store", r["store_id_sk"]),
            ident(golden, "product", r["product_id_sk"]),
            ident(golden, "customer", r["customer_id_sk"]),
            r["load_date"],
        )
        for r in golden["sales_fact"]
    }
    assert got == {
        (1, (100, T2), (500, T1), None, T1),
        (2, (100, T1), (500, T1), None, T1),
        (5, (101, T1), (500, T1), None, T2),
    }


def test_aggregate(golden):
    got = Counter(
        (r["month"], ident(golden, "store", r["store_id_sk"]), r["amount"], r["discount"])
        for r in golden["sales_month_store"]
    )
    assert got == Counter(
        {
            ("2024-01", (100, T1), Decimal(21), Decimal(0)): 1,
            ("2024-01", (101, T1), Decimal(5), None): 2,
            ("2024-01", (100, T2), Decimal(10), Decimal(0)): 1,
            (None, (101, T1), Decimal(3), Decimal(1)): 1,
        }
    )


def test_in_memory_refresh_equals_persisted_replay(spark, golden):
    """Two runs of the pure composition, without any writes, give the same tables."""
    land = Landing(spark, golden["_folder"])
    state = empty_state(spark)
    for ts in (T1, T2):
        snapshots = {
            name: snapshot_scan(land.source(name), ts, spec.snapshot_columns)
            for name, spec in SOURCE_SPECS.items()
        }
        state = refresh_warehouse(state, snapshots, ts)

    def free(dims, name):
        return {
            (r["source_id"], r["start_date"], r["close_date"], r["active_flag"])
            for r in dims[name]
        }

    got = {name: [r.asDict() for r in df.collect()] for name, df in state.items()}
    for name in ("country", "region", "store", "customer"):
        assert free(got, name) == free(golden, name), name
    fact = {(r["source_id"], ident(got, "store", r["store_id_sk"]), r["load_date"]) for r in got["sales_fact"]}
    assert fact == {(r["source_id"], ident(golden, "store", r["store_id_sk"]), r["load_date"]) for r in golden["sales_fact"]}
