"""Slowly changing dimension maintenance.

A run pairs every current version ``T`` with the export row ``S`` of the same
natural key in **one full outer join** and labels the pair; the first rule
that matches wins:

=========  ==========================================  ====================
action     condition                                   effect
=========  ==========================================  ====================
close      ``T`` only                                  close ``T``
insert     ``S`` only                                  new row with ``P``
overwrite  an attribute differs, both sides non-NULL   rewrite ``T`` in place,
                                                       parent ``P``, start ts
version    ``T``'s parent key and ``P`` both known      close ``T`` and open a
           and different (child dimensions only)        successor with ``P``
keep       otherwise                                   unchanged
=========  ==========================================  ====================

``P`` is the surrogate key of the parent's current version after the
parent's own run (NULL for orphans).  Because an overwrite also sets the
parent, a changed description together with a moved parent makes no new
version.  A change to or from NULL alone is not a change.  Closed rows are
never touched.

The step operators (``close_missing`` ... ``scd2_insert_version``) return what
each individual step of a run writes; ``load_dimension`` applies all of them
at once and returns the next state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import attribute_changed, parent_changed, run_timestamp
from starloom.operators.keys import (
    active_rows,
    assign_surrogate_keys,
    merged_key,
    parent_lookup_left,
    project_to_target,
)

CLOSE, INSERT, OVERWRITE, VERSION, KEEP = "close", "insert", "overwrite", "version", "keep"
ACTIONS = (CLOSE, INSERT, OVERWRITE, VERSION, KEEP)

# Order in which new rows of one run receive keys: new members, then successors.
KIND_ORDER = {INSERT: 0, VERSION: 1}


def empty_dimension(spark: SparkSession, spec) -> DataFrame:
    """A target dimension that does not exist yet: no rows, declared schema."""
    return spark.createDataFrame([], spec.schema)


def _t(c: str) -> str:
    return f"t_{c}"


def _s(c: str) -> str:
    return f"s_{c}"


def resolve_parent(snapshot: DataFrame, spec, parent_dim: DataFrame | None) -> DataFrame:
    """Snapshot rows with the parent's current key in ``spec.parent_sk``."""
    if not spec.parent:
        return snapshot
    if parent_dim is None:
        raise ValueError(f"{spec.name} needs the {spec.parent} dimension")
    return parent_lookup_left(snapshot, parent_dim, spec.parent_id, spec.parent_sk)


def match_snapshot(
    dim: DataFrame, snapshot: DataFrame, spec, parent_dim: DataFrame | None = None, history: bool = False
) -> DataFrame:
    """Pair current rows with export rows by natural key and label the action.

    Columns: ``source_id``, ``action``, every current-row column as ``t_*``,
    every export column as ``s_*`` and, for child dimensions, ``p_sk``.  With
    ``history``, closed rows come along unpaired, labelled ``keep``.
    """
    current = (dim if history else active_rows(dim)).select(*[F.col(c).alias(_t(c)) for c in spec.columns])
    resolved = resolve_parent(snapshot, spec, parent_dim)
    export_cols = [F.col(c).alias(_s(c)) for c in spec.snapshot_columns]
    if spec.parent:
        export_cols.append(F.col(spec.parent_sk).alias("p_sk"))
    export = resolved.select(*export_cols)

    same = F.col(_t("source_id")) == F.col(_s("id"))
    m = current.join(export, same & F.col(_t("active_flag")) if history else same, "full_outer")
    changed = attribute_changed(
        [F.col(_t(a)) for a in spec.attributes], [F.col(_s(a)) for a in spec.attributes]
    )
    action = (
        F.when(~F.col(_t("active_flag")), F.lit(KEEP))
        .when(F.col(_s("id")).isNull(), F.lit(CLOSE))
        .when(F.col(_t("source_id")).isNull(), F.lit(INSERT))
        .when(changed, F.lit(OVERWRITE))
    )
    if spec.parent:
        moved = F.coalesce(parent_changed(F.col(_t(spec.parent_sk)), F.col("p_sk")), F.lit(False))
        action = action.when(moved, F.lit(VERSION))
    action = action.otherwise(F.lit(KEEP))
    return m.select(
        F.coalesce(F.col(_t("source_id")), F.col(_s("id"))).alias("source_id"),
        action.alias("action"),
        *[c for c in m.columns],
    )


def _current_columns(spec, ts: dt.datetime) -> list[Column]:
    """A paired row's current version after the run: closed, overwritten or kept."""
    a = F.col("action")
    run_ts = run_timestamp(ts)
    overwrite = a == OVERWRITE
    closing = a.isin(CLOSE, VERSION)
    cols: list[Column] = [F.col(_t("id_sk")).alias("id_sk"), F.col(_t("source_id")).alias("source_id")]
    if spec.parent:
        cols.append(
            F.when(overwrite, F.col("p_sk")).otherwise(F.col(_t(spec.parent_sk))).alias(spec.parent_sk)
        )
    cols += [F.when(overwrite, F.col(_s(c))).otherwise(F.col(_t(c))).alias(c) for c in spec.attributes]
    return cols + [
        F.when(overwrite, run_ts).otherwise(F.col(_t("start_date"))).alias("start_date"),
        F.when(closing, run_ts).otherwise(F.col(_t("close_date"))).alias("close_date"),
        F.when(closing, F.lit(False)).otherwise(F.col(_t("active_flag"))).alias("active_flag"),
    ]


def _opened_columns(spec, ts: dt.datetime) -> list[Column]:
    """The new row that a paired row opens, without a key yet."""
    cols = [F.lit(None).cast("bigint").alias("id_sk"), F.col(_s("id")).alias("source_id")]
    if spec.parent:
        cols.append(F.col("p_sk").alias(spec.parent_sk))
    cols += [F.col(_s(c)).alias(c) for c in spec.attributes]
    return cols + [
        run_timestamp(ts).alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("close_date"),
        F.lit(True).alias("active_flag"),
    ]


def _updated_current(match: DataFrame, spec, ts: dt.datetime) -> DataFrame:
    return match.where(F.col("action") != INSERT).select(*_current_columns(spec, ts))


def _opened_rows(match: DataFrame, spec, ts: dt.datetime, actions=(INSERT, VERSION)) -> DataFrame:
    """New rows without keys: new members and Type 2 successors.

    ``_kind`` orders them for key assignment.
    """
    kind = F.when(F.col("action") == INSERT, F.lit(KIND_ORDER[INSERT])).otherwise(
        F.lit(KIND_ORDER[VERSION])
    )
    cols = [F.col(_s(c)).alias(c) for c in spec.snapshot_columns]
    if spec.parent:
        cols.append(F.col("p_sk").alias(spec.parent_sk))
    rows = match.where(F.col("action").isin(*actions)).select(*cols, kind.alias("_kind"))
    return project_to_target(rows, spec, ts, keep=("_kind",))


def _with_keys(rows: DataFrame, dim: DataFrame, spec, buckets: int | None, keep=()) -> DataFrame:
    keyed = assign_surrogate_keys(
        rows, dim, order=["_kind", "source_id"], bucket_by=["source_id"], buckets=buckets
    )
    return keyed.select(*spec.columns, *keep)


def opened_rows(
    match: DataFrame, dim: DataFrame, spec, ts: dt.datetime, buckets: int | None = None
) -> DataFrame:
    """The rows a run adds, with their new keys and ``kind``: 'member' for a
    new or returning member, 'version' for a Type 2 successor."""
    keyed = _with_keys(_opened_rows(match, spec, ts), dim, spec, buckets, keep=("_kind",))
    kind = F.when(F.col("_kind") == KIND_ORDER[INSERT], F.lit("member")).otherwise(F.lit("version"))
    return keyed.withColumn("kind", kind).drop("_kind")


def load_dimension(
    dim: DataFrame, snapshot: DataFrame, spec, ts: dt.datetime, parent_dim: DataFrame | None = None
) -> DataFrame:
    """One run of a dimension: the whole next state, one row per version.

    ``snapshot`` is the deduplicated, validated export; ``parent_dim`` the
    parent dimension after its run at the same time.  Closed rows take part in
    the one join, so the dimension is read once.  Every pair leaves its current
    row, its new row or both, in the task that paired it.
    """
    match = match_snapshot(dim, snapshot, spec, parent_dim, history=True)
    current, opened = F.struct(*_current_columns(spec, ts)), F.struct(*_opened_columns(spec, ts))
    action = F.col("action")
    rows = F.when(action == INSERT, F.array(opened)).when(action == VERSION, F.array(current, opened)).otherwise(F.array(current))
    return match.select(F.inline(rows)).withColumn("id_sk", merged_key(dim)).select(*spec.columns)


def action_counts(match: DataFrame) -> DataFrame:
    """Members per action of one run (a dry run of ``load_dimension``)."""
    return match.groupBy("action").agg(F.count(F.lit(1)).alias("members"))


# ---- the individual steps of a run -------------------------------------------------


def missing_from_snapshot(dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Active rows whose member the export no longer holds (soft-delete candidates).

    An anti-join is equivalent to ``NOT IN`` here because export ids are never NULL.
    """
    return active_rows(dim).join(
        snapshot.select(F.col("id").alias("_id")), F.col("source_id") == F.col("_id"), "left_anti"
    )


def rows_by_key(dim: DataFrame, keys: DataFrame) -> DataFrame:
    """The full dimension rows whose ``id_sk`` is in ``keys``."""
    return dim.join(keys.select("id_sk"), "id_sk", "left_semi")


def close_missing(dim: DataFrame, snapshot: DataFrame, spec, ts: dt.datetime) -> DataFrame:
    """The whole state after closing members missing from the export."""
    to_close = rows_by_key(dim, missing_from_snapshot(dim, snapshot)).select(
        "id_sk", F.lit(True).alias("_close")
    )
    run_ts = run_timestamp(ts)
    flagged = dim.join(to_close, "id_sk", "left")
    closing = F.coalesce(F.col("_close"), F.lit(False))
    return flagged.select(
        *[
            (
                F.when(closing, run_ts).otherwise(F.col("close_date")).alias("close_date")
                if c == "close_date"
                else F.when(closing, F.lit(False)).otherwise(F.col("active_flag")).alias("active_flag")
                if c == "active_flag"
                else F.col(c)
            )
            for c in spec.columns
        ]
    )


def without_active_version(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    """Export rows with no active dimension row: new or returning members."""
    current = active_rows(dim).select(F.col("source_id").alias("_sid"))
    return snapshot.join(current, F.col("id") == F.col("_sid"), "left_anti")


def insert_new_members(
    dim: DataFrame,
    snapshot: DataFrame,
    spec,
    ts: dt.datetime,
    parent_dim: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The rows that open a new member, with new keys and the parent's key."""
    fresh = resolve_parent(without_active_version(snapshot, dim), spec, parent_dim)
    rows = project_to_target(fresh, spec, ts).withColumn("_kind", F.lit(KIND_ORDER[INSERT]))
    return _with_keys(rows, dim, spec, buckets)


def _rewritten(match: DataFrame, spec, ts: dt.datetime) -> DataFrame:
    return _updated_current(match.where(F.col("action") == OVERWRITE), spec, ts)


def scd1_overwrite(dim: DataFrame, snapshot: DataFrame, spec, ts: dt.datetime) -> DataFrame:
    """Current rows of a root dimension rewritten in place (same key, new start)."""
    return _rewritten(match_snapshot(dim, snapshot, spec), spec, ts)


def scd1_multi_attribute(dim: DataFrame, snapshot: DataFrame, spec, ts: dt.datetime) -> DataFrame:
    """Like ``scd1_overwrite`` over several attributes: one differing attribute
    rewrites all of them, NULLs included."""
    return _rewritten(match_snapshot(dim, snapshot, spec), spec, ts)


def scd1_with_parent(
    dim: DataFrame, snapshot: DataFrame, spec, parent_dim: DataFrame, ts: dt.datetime
) -> DataFrame:
    """Child rows rewritten in place: new description and the parent's current
    key (NULL when the parent has no active row)."""
    return _rewritten(match_snapshot(dim, snapshot, spec, parent_dim), spec, ts)


def scd2_expire(dim: DataFrame, snapshot: DataFrame, spec, parent_dim: DataFrame, ts: dt.datetime) -> DataFrame:
    """Current versions closed because their parent key changed."""
    match = match_snapshot(dim, snapshot, spec, parent_dim)
    return _updated_current(match.where(F.col("action") == VERSION), spec, ts)


def scd2_insert_version(
    dim: DataFrame,
    snapshot: DataFrame,
    spec,
    parent_dim: DataFrame,
    ts: dt.datetime,
    buckets: int | None = None,
) -> DataFrame:
    """Successor versions for the members ``scd2_expire`` closes."""
    match = match_snapshot(dim, snapshot, spec, parent_dim)
    return _with_keys(_opened_rows(match, spec, ts, actions=(VERSION,)), dim, spec, buckets)
