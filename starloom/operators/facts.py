"""The sales transaction fact and its month-by-store aggregate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import month_label, round_to_whole, run_timestamp
from starloom.operators.keys import active_rows, assign_surrogate_keys, merged_key
from starloom.specs import SALES

UPDATE, INSERT, UNTOUCHED = "update", "insert", "untouched"


def empty_fact(spark: SparkSession, spec=SALES) -> DataFrame:
    return spark.createDataFrame([], spec.fact_schema)


def empty_aggregate(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SALES.aggregate_schema)


def fact_upsert(fact: DataFrame, resolved: DataFrame, ts: dt.datetime, spec=SALES) -> DataFrame:
    """Merge one run's resolved sales into the fact by ``source_id``.

    Known sales get their dimension keys and measures replaced (their key and
    ``load_date`` stay); unknown ones are inserted with a new key and
    ``load_date = ts``; fact rows absent from the run are kept.  Presence is
    told by a marker column, never by ``coalesce``, so a closed customer's key
    correctly becomes NULL.

    One full outer join does it all, and every row stays in the task that
    merged it, new ones included.  A fact and an export that are stored in the
    same buckets are merged without a shuffle.

    Returns the whole next fact plus ``outcome`` (update, insert, untouched).
    """
    replaced = [c for c in spec.fact_columns if c not in ("id_sk", "source_id", "load_date")]
    incoming = resolved.select(
        F.col("source_id").alias("r_source_id"),
        *[F.col(c).alias(f"r_{c}") for c in replaced],
        F.lit(True).alias("_incoming"),
    )
    m = fact.join(incoming, F.col("source_id") == F.col("r_source_id"), "full_outer")
    arrived = F.coalesce(F.col("_incoming"), F.lit(False))
    new = F.col("id_sk").isNull()
    rows = {
        "id_sk": merged_key(fact),
        "source_id": F.coalesce("source_id", "r_source_id"),
        "load_date": F.when(new, stamp_load_date(ts)).otherwise(F.col("load_date")),
        "outcome": F.when(new, F.lit(INSERT)).when(arrived, F.lit(UPDATE)).otherwise(F.lit(UNTOUCHED)),
    }
    rows |= {c: F.when(arrived, F.col(f"r_{c}")).otherwise(F.col(c)) for c in replaced}
    return m.select(*[rows[c].alias(c) for c in [*spec.fact_columns, "outcome"]])


def stamp_load_date(ts: dt.datetime):
    """Load time of a sale: the run that first inserts it; updates keep it."""
    return run_timestamp(ts)


def monthly_store_sales(sales: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Clean month-by-store totals of one run's sales export.

    Sales count when their store has a current version (products and
    customers play no part, so sales the fact skips still count).  Sums are
    exact and rounded to whole units afterwards; a NULL time forms a NULL
    month and an all-NULL measure sums to NULL.

    Sales are aggregated to (month, store id) before the join: a store id has
    at most one current version, so the result is the same, the join sees
    one row per month and store, and a hot store is collapsed map-side.

    Columns: month, store_source_id, store_id_sk, amount, discount.
    """
    stores = active_rows(store_dim).select(
        F.col("source_id").alias("store_source_id"), F.col("id_sk").alias("store_id_sk")
    )
    per_store = sales.groupBy(month_label("transaction_time").alias("month"), "store_id").agg(
        F.sum("amount").alias("_amount"), F.sum("discount").alias("_discount")
    )
    joined = per_store.join(stores, F.col("store_id") == F.col("store_source_id"), "inner")
    return joined.select(
        "month",
        "store_source_id",
        "store_id_sk",
        round_to_whole("_amount").alias("amount"),
        round_to_whole("_discount").alias("discount"),
    )


def append_aggregate(
    aggregate: DataFrame, totals: DataFrame, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append one run's totals under new keys, keeping every earlier row.

    Returns ``(next aggregate, appended rows)``.
    """
    rows = totals.select("month", "store_id_sk", "amount", "discount")
    keyed = assign_surrogate_keys(
        rows,
        aggregate,
        order=[F.col("month").asc_nulls_last(), "store_id_sk"],
        bucket_by=["month", "store_id_sk"],
        buckets=buckets,
    ).select(*SALES.aggregate_columns)
    return aggregate.select(*SALES.aggregate_columns).unionByName(keyed), keyed
