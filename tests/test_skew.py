"""A hot store and a heavily copied row give the same results as the model."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from landing_rows import T1, T2, write_landing
from model import Model, export_times

from starloom.operators.keys import resolve_dimensions
from starloom.plans.warehouse import replay
from starloom.sources.landing import Landing
from starloom.specs import DIMENSIONS, SALES, FactSpec


def landing_rows():
    # Made-up members and sales: store 1 carries well over a third of all sale
    # rows, and sale 1 is landed 150 times in the first export.
    dims = {
        "country": [(1, "C", t) for t in (T1, T2)],
        "region": [(1, 1, "R", t) for t in (T1, T2)],
        "store": [(s, 1, f"S{s}", t) for s in (1, 2, 3) for t in (T1, T2)],
        "category": [(1, "K", t) for t in (T1, T2)],
        "subcategory": [(1, 1, "SK", t) for t in (T1, T2)],
        "product": [(p, 1, f"P{p}", t) for p in (1, 2) for t in (T1, T2)],
        "customer": [(c, "F", None, "L", "A", t) for c in range(1, 6) for t in (T1, T2)],
    }
    sales = []
    for i in range(1, 301):
        store = 1 if i % 3 else (2 if i % 2 else 3)
        row = (i, store, 1 + i % 2, (i % 6) or None, dt.datetime(2024, 1, 1 + i % 28), 1,
               Decimal(i) / 4, None if i % 5 else Decimal("0.50"))
        sales.append((*row, T1))
        if i % 7:
            sales.append((*row[:6], row[6] + 1, row[7], T2))
    sales += [sales[0]] * 149
    dims["sales"] = sales
    return dims


def test_hot_store_and_copies_match_model(spark, tmp_path):
    rows = landing_rows()
    folder = write_landing(spark, str(tmp_path / "landing"), rows)
    replayed = replay(spark, Landing(spark, folder), str(tmp_path / "warehouse"))

    specs = {s.name: s for s in DIMENSIONS}
    landing = {
        specs[n].source_table if n in specs else "src_sales": [
            dict(zip(specs[n].landing_schema.fieldNames() if n in specs else
                     ["id", "store_id", "product_id", "customer_id", "transaction_time", "quantity",
                      "amount", "discount", "export_ts"], r, strict=True))
            for r in v
        ]
        for n, v in rows.items()
    }
    m = Model(landing)
    for ts in export_times(landing, list(landing)):
        m.run(ts)

    dims = {n: [r.asDict() for r in replayed.state[n].collect()] for n in ("store", "customer", "product")}

    def ident(ds, name, sk):
        return None if sk is None else next((r["source_id"], r["start_date"]) for r in ds[name] if r["id_sk"] == sk)

    fact = {
        (r["source_id"], ident(dims, "store", r["store_id_sk"]), ident(dims, "customer", r["customer_id_sk"]),
         r["amount"], r["load_date"])
        for r in [x.asDict() for x in replayed.state["sales_fact"].collect()]
    }
    want = {
        (f["source_id"], ident(m.dims, "store", f["store_id_sk"]), ident(m.dims, "customer", f["customer_id_sk"]),
         f["amount"], f["load_date"])
        for f in m.fact.values()
    }
    assert fact == want and len(fact) == 300

    agg = Counter(
        (r.month, ident(dims, "store", r.store_id_sk), r.amount, r.discount)
        for r in replayed.state["sales_month_store"].collect()
    )
    assert agg == Counter(
        (a["month"], ident(m.dims, "store", a["store_id_sk"]), a["amount"], a["discount"]) for a in m.aggregate
    )


def test_frequent_members_and_missing_ones_are_spread(spark):
    """With broadcasting off, a large dimension's join has no task with the events of one store or of NULL."""
    events = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 5000) store_id", "id % 4 product_id", "if(id % 2 = 0, null, id % 900) customer_id",
        "timestamp_ntz'2024-01-01' transaction_time", "id quantity", "cast(1 as decimal(20, 2)) amount", "cast(null as decimal(20, 2)) discount",
    )
    dims = {n: spark.range(k).selectExpr("id source_id", "id + 100 id_sk", "id % 11 <> 0 active_flag") for n, k in (("store", 4000), ("product", 4), ("customer", 800))}
    expected = sorted(map(tuple, resolve_dimensions(events, dims, SALES).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = resolve_dimensions(events, dims, SALES, large=("store", "customer"))
        assert sorted(map(tuple, spread.collect()), key=str) == expected
        for large in (("store",), ("customer",)):
            one = FactSpec("sales", "f", SALES.measures, optional=large)
            sizes = [r["count"] for r in resolve_dimensions(events, dims, one, large).groupBy(F.spark_partition_id()).count().collect()]
            assert len(sizes) == 8 and max(sizes) < 2 * 60_000 / 8
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
