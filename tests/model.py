"""A brute-force, row-by-row model of the warehouse rules in plain Python.

It replays landing rows export by export with dictionaries and loops, so it
is slow but obviously faithful to the rules; the tests compare Spark's
results with it.  Surrogate keys here are the model's own counters: compare
results through ``row_key`` identities, never through raw key values.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from starloom.specs import DIMENSIONS, SALES, dimension_spec


def distinct_export(rows: list[dict], ts: dt.datetime, columns: list[str]) -> dict:
    """id -> row of one export; exact repeats once, conflicting rows an error."""
    out: dict = {}
    for r in rows:
        if r["export_ts"] != ts:
            continue
        row = {c: r[c] for c in columns}
        if row["id"] in out and out[row["id"]] != row:
            raise ValueError(f"conflicting rows for id {row['id']}")
        out[row["id"]] = row
    return out


class Model:
    def __init__(self, landing: dict[str, list[dict]]):
        self.landing = landing
        self.dims: dict[str, list[dict]] = {s.name: [] for s in DIMENSIONS}
        self.fact: dict = {}
        self.aggregate: list[dict] = []
        self.next_sk: dict[str, int] = {}
        self.history: list[dict] = []
        self.fact_keys: list[tuple] = []
        self.skipped: set[tuple] = set()
        self.exports: dict[str, dict] = {}

    def _sk(self, table: str) -> int:
        self.next_sk[table] = self.next_sk.get(table, 0) + 1
        return self.next_sk[table]

    def active(self, name: str) -> dict:
        return {r["source_id"]: r for r in self.dims[name] if r["active_flag"]}

    def load_dimension(self, name: str, ts: dt.datetime) -> dict[str, int]:
        spec = dimension_spec(name)
        export = distinct_export(self.landing[spec.source_table], ts, spec.snapshot_columns)
        self.exports[name] = export
        current = self.active(name)
        parents = self.active(spec.parent) if spec.parent else {}
        counts: dict[str, int] = {}
        inserts, versions = [], []
        for sid in sorted(set(current) | set(export)):
            t, s = current.get(sid), export.get(sid)
            p = None
            if s is not None and spec.parent:
                parent_row = parents.get(s[spec.parent_id])
                p = parent_row["id_sk"] if parent_row else None
            if s is None:
                action = "close"
                t["close_date"], t["active_flag"] = ts, False
            elif t is None:
                action = "insert"
                inserts.append((s, p))
            elif any(t[a] is not None and s[a] is not None and t[a] != s[a] for a in spec.attributes):
                action = "overwrite"
                for a in spec.attributes:
                    t[a] = s[a]
                if spec.parent:
                    t[spec.parent_sk] = p
                t["start_date"] = ts
            elif spec.parent and t[spec.parent_sk] is not None and p is not None and t[spec.parent_sk] != p:
                action = "version"
                t["close_date"], t["active_flag"] = ts, False
                versions.append((s, p))
            else:
                action = "keep"
            counts[action] = counts.get(action, 0) + 1
        for s, p in inserts + versions:
            row = {"id_sk": self._sk(name), "source_id": s["id"]}
            if spec.parent:
                row[spec.parent_sk] = p
            for a in spec.attributes:
                row[a] = s[a]
            row.update(start_date=ts, close_date=None, active_flag=True, opened=ts)
            self.dims[name].append(row)
        return counts

    def load_sales(self, ts: dt.datetime) -> None:
        export = distinct_export(self.landing["src_sales"], ts, SALES.snapshot_columns)
        self.exports["sales"] = export
        stores, products, customers = self.active("store"), self.active("product"), self.active("customer")
        for sid in sorted(export):
            s = export[sid]
            st, pr = stores.get(s["store_id"]), products.get(s["product_id"])
            if st is None or pr is None:
                self.skipped.add((ts, sid, st is None, pr is None))
                continue
            cu = customers.get(s["customer_id"]) if s["customer_id"] is not None else None
            values = {
                "store_id_sk": st["id_sk"],
                "product_id_sk": pr["id_sk"],
                "customer_id_sk": cu["id_sk"] if cu else None,
                "transaction_time": s["transaction_time"],
                "quantity": s["quantity"],
                "amount": s["amount"],
                "discount": s["discount"],
                "run_ts": ts,
            }
            if sid in self.fact:
                self.fact[sid].update(values)
            else:
                self.fact[sid] = {"id_sk": self._sk("fact"), "source_id": sid, **values, "load_date": ts}
        groups: dict = {}
        for s in export.values():
            st = stores.get(s["store_id"])
            if st is None:
                continue
            month = s["transaction_time"].strftime("%Y-%m") if s["transaction_time"] else None
            g = groups.setdefault((month, st["id_sk"]), {"amount": None, "discount": None})
            for m in ("amount", "discount"):
                if s[m] is not None:
                    g[m] = (g[m] or Decimal(0)) + s[m]
        for (month, store_sk), g in sorted(groups.items(), key=lambda kv: (kv[0][0] is None, kv[0])):
            self.aggregate.append(
                {
                    "id_sk": self._sk("aggregate"),
                    "run_ts": ts,
                    "month": month,
                    "store_id_sk": store_sk,
                    "amount": whole(g["amount"]),
                    "discount": whole(g["discount"]),
                }
            )

    def run(self, ts: dt.datetime, dimensions=None, sales: bool = True) -> None:
        for spec in DIMENSIONS:
            if dimensions is None or spec.name in dimensions:
                counts = self.load_dimension(spec.name, ts)
                for action, n in counts.items():
                    self.history.append({"dimension": spec.name, "run_ts": ts, "action": action, "members": n})
        if sales:
            self.load_sales(ts)
            keys = {
                sid: (r["store_id_sk"], r["product_id_sk"], r["customer_id_sk"]) for sid, r in self.fact.items()
            }
            self.fact_keys.append((ts, keys))


def key_changes(m: Model) -> set:
    """(run_ts, source_id, old and new key identities) for every re-pointed fact row."""
    names = ("store", "product", "customer")
    out = set()
    for (_, before), (ts, after) in zip(m.fact_keys, m.fact_keys[1:]):
        for sid, new in after.items():
            old = before.get(sid)
            if old is not None and old != new:
                out.add(
                    (ts, sid, *[row_key(m.dims, n, k) for n, pair in zip(names, zip(old, new)) for k in pair])
                )
    return out


def whole(x: Decimal | None) -> Decimal | None:
    return None if x is None else x.quantize(Decimal(1), rounding=ROUND_HALF_UP)


def export_times(landing: dict[str, list[dict]], tables) -> list[dt.datetime]:
    return sorted({r["export_ts"] for t in tables for r in landing[t]})


def row_key(dims: dict[str, list[dict]], name: str, sk) -> tuple | None:
    """A key-free identity of a dimension row: (source_id, start_date)."""
    if sk is None:
        return None
    for r in dims[name]:
        if r["id_sk"] == sk:
            return (r["source_id"], r["start_date"])
    raise KeyError(f"{name} key {sk} not found")


def comparable_dimension(dims: dict[str, list[dict]], name: str) -> set:
    """Dimension rows with surrogate keys replaced by row identities."""
    spec = dimension_spec(name)
    out = set()
    for r in dims[name]:
        parent = row_key(dims, spec.parent, r[spec.parent_sk]) if spec.parent else None
        out.add(
            (r["source_id"], parent, *[r[a] for a in spec.attributes], r["start_date"], r["close_date"], r["active_flag"])
        )
    return out
