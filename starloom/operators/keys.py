"""Surrogate keys and key lookups against current dimension versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import run_timestamp
from starloom.specs import SALES


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def assign_surrogate_keys(
    new_rows: DataFrame,
    existing: DataFrame,
    order: Sequence[str | Column],
    bucket_by: Sequence[str],
    key: str = "id_sk",
    buckets: int | None = None,
) -> DataFrame:
    """Give every new row a key that is unique and never reused.

    New rows are spread over ``B`` hash buckets of ``bucket_by`` (a unique
    column set of the new rows, so buckets are even) and numbered inside each
    bucket by ``order``; the ``n``-th row of bucket ``b`` gets
    ``max(existing key) + (n - 1) * B + b + 1``.  Keys from different buckets
    interleave and never collide, every key is above all existing ones, and
    the numbering is deterministic, so a retried task writes the same keys.
    One window sort per bucket is the whole cost: no row passes through a
    single task and nothing is collected or broadcast.
    """
    n = _bucket_count(new_rows, buckets)
    base = existing.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    bucket = F.pmod(F.xxhash64(*bucket_by), F.lit(n))
    tagged = new_rows.withColumn("_bucket", bucket)
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return tagged.withColumn(
        key, (base + (rank.cast("bigint") - 1) * F.lit(n) + F.col("_bucket") + 1).cast("bigint")
    ).drop("_bucket")


#: More than the tasks that one merge can have.
KEY_STEP = 1 << 20


def merged_key(existing: DataFrame, key: str = "id_sk") -> Column:
    """The key of each row of a merge: its own, or a new one for a row without.

    New rows are numbered where the merge leaves them, so they are neither moved nor
    sorted again. The ``n``-th row of task ``t`` gets ``max(existing key) + (n - 1) *
    KEY_STEP + t + 1``: keys of different tasks never collide and all are above the
    existing ones. A merge by natural key has the rows in a fixed order, so a retried
    task writes the same keys.
    """
    base = existing.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    place = F.monotonically_increasing_id()
    number = place.bitwiseAND((1 << 33) - 1) * KEY_STEP + F.shiftright(place, 33) + 1
    return F.coalesce(F.col(key), base + number)


def active_rows(dim: DataFrame) -> DataFrame:
    """Current versions: the rows every lookup and match uses."""
    return dim.where(F.col("active_flag"))


def parent_keys(parent_dim: DataFrame) -> DataFrame:
    """(source_id, id_sk) of the parent's current versions."""
    return active_rows(parent_dim).select(
        F.col("source_id").alias("_parent_source_id"), F.col("id_sk").alias("_parent_sk")
    )


def parent_lookup_left(snapshot: DataFrame, parent_dim: DataFrame, parent_id: str, out: str) -> DataFrame:
    """Attach the parent's current surrogate key as ``out``; orphans get NULL.

    The parent is filtered to active rows before the join, so a closed parent
    version never matches.
    """
    keys = parent_keys(parent_dim)
    return (
        snapshot.join(keys, F.col(parent_id) == F.col("_parent_source_id"), "left")
        .withColumnRenamed("_parent_sk", out)
        .drop("_parent_source_id")
    )


def parent_lookup_inner(snapshot: DataFrame, parent_dim: DataFrame, parent_id: str, out: str) -> DataFrame:
    """The same lookup, dropping rows whose parent has no active version."""
    keys = parent_keys(parent_dim)
    return (
        snapshot.join(keys, F.col(parent_id) == F.col("_parent_source_id"), "inner")
        .withColumnRenamed("_parent_sk", out)
        .drop("_parent_source_id")
    )


def project_to_target(
    resolved: DataFrame, spec, ts: dt.datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Shape resolved snapshot rows into new target rows without keys yet.

    The natural key becomes ``source_id``, the parent id is replaced by the
    looked-up surrogate key (already in ``spec.parent_sk``), and the row opens
    at the run time.  Columns named in ``keep`` pass through.
    """
    cols = [F.col("id").alias("source_id")]
    if spec.parent:
        cols.append(F.col(spec.parent_sk))
    cols += [F.col(a) for a in spec.attributes]
    cols += [
        run_timestamp(ts).alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("close_date"),
        F.lit(True).alias("active_flag"),
    ]
    return resolved.select(*cols, *keep)


#: A member with more than one of so many events is frequent, so there are fewer than this.
FREQUENT = 1000


def frequent_members(events: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that more than one in ``FREQUENT`` events have.

    Counting sums each task's events first, so a member of most events makes few rows.
    """
    counts = events.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_frequent")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") * FREQUENT > events.select(F.count(F.lit(1))).scalar()).select("_frequent")


def _lookup_large(events: DataFrame, keys: DataFrame, name: str, column: str, buckets: int | None) -> DataFrame:
    """Attach ``<name>_id_sk`` from a dimension that is too large to broadcast.

    Events stay where they are.  Only their ids and members travel to the dimension, and
    the keys found travel back, so the measures are never shuffled.  Frequent members,
    fewer than ``FREQUENT``, are broadcast, and events without a member don't travel, so
    no task gets the events of one value.
    """
    member, key = f"_{name}_id", f"{name}_id_sk"
    frequent = frequent_members(events, column)
    current = keys.join(F.broadcast(frequent), F.col(member) == F.col("_frequent")).select(member, F.col(key).alias("_frequent_sk"))
    frequent = frequent.join(F.broadcast(current), F.col("_frequent") == F.col(member), "left").drop(member)
    marked = events.join(F.broadcast(frequent), F.col(column) == F.col("_frequent"), "left")
    rest = marked.where(F.col(column).isNotNull() & F.col("_frequent").isNull())
    wanted = rest.select(F.col("id").alias("_event"), F.col(column).alias("_member")).distinct()
    found = wanted.join(keys, F.col("_member") == F.col(member)).select("_event", "_member", key)
    if buckets:
        found = found.repartition(buckets, "_event")
    # Not an equality of two columns, which would ask for rows placed by both.
    same_member = F.col(column).bitwiseXOR(F.col("_member")) == 0
    out = marked.join(found, (F.col("id") == F.col("_event")) & same_member, "left")
    return out.withColumn(key, F.coalesce("_frequent_sk", key)).drop("_frequent", "_frequent_sk", "_event", "_member")


def resolve_dimensions(
    events: DataFrame, dims: Mapping[str, DataFrame], spec, large: Collection[str] | None = None, buckets: int | None = None
) -> DataFrame:
    """Resolve each event of a fact to the current versions of its dimensions.

    An event without a current member of a required dimension is left out; an
    optional dimension leaves a NULL key.  Output: source_id, one key per
    dimension and the measures.

    ``large`` names the dimensions with too many members to broadcast; all others are
    broadcast.  Without it Spark decides.  Large ones are joined without moving the events,
    which need an id each.  ``buckets`` is the number of buckets by id that the events are stored in.
    """
    out = events
    for name in spec.dimensions:
        column = f"{name}_id"
        keys = active_rows(dims[name]).select(F.col("source_id").alias(f"_{name}_id"), F.col("id_sk").alias(f"{name}_id_sk"))
        if large is not None and name in large:
            out = _lookup_large(out, keys, name, column, buckets)
            if name in spec.required:
                out = out.where(F.col(f"{name}_id_sk").isNotNull())
        else:
            keys = keys if large is None else F.broadcast(keys)
            out = out.join(keys, F.col(column) == F.col(f"_{name}_id"), "inner" if name in spec.required else "left")
    return out.select(F.col("id").alias("source_id"), *[f"{d}_id_sk" for d in spec.dimensions], *[m.name for m in spec.measures])


def star_lookup(
    sales: DataFrame,
    store: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    large: Collection[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Resolve each sale to current store, product and customer versions.

    Store and product are required; the customer is optional (NULL for walk-in
    buyers and closed customers).  ``large`` and ``buckets`` are those of
    ``resolve_dimensions``.
    """
    return resolve_dimensions(sales, {"store": store, "product": product, "customer": customer}, SALES, large, buckets)
