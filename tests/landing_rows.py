"""Build small landing folders from Python rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starloom.specs import DIMENSIONS, SOURCE_SPECS

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)
T3 = dt.datetime(2024, 3, 1)


def write_landing(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every source table (empty when not given) as ``<folder>/src_<x>.parquet``.

    Rows are tuples in landing column order, ``export_ts`` last.
    """
    for name, spec in SOURCE_SPECS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, spec.landing_schema).write.parquet(f"{folder}/{spec.source_table}.parquet")
    return folder


def dimension_names() -> list[str]:
    return [s.name for s in DIMENSIONS]


def key_free(rows, dims, parent: str | None, parent_col: str | None, attrs: list[str]) -> set:
    """Dimension rows with keys replaced by (source_id, start_date) identities."""

    def ident(name, sk):
        if sk is None:
            return None
        r = next(x for x in dims[name] if x["id_sk"] == sk)
        return (r["source_id"], r["start_date"])

    return {
        (
            r["source_id"],
            ident(parent, r[parent_col]) if parent else None,
            *[r[a] for a in attrs],
            r["start_date"],
            r["close_date"],
            r["active_flag"],
        )
        for r in rows
    }
