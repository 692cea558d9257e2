"""Staging layers: the typed copy of an export that a run loads.

A run stages each export once.  One aggregation by id collapses exact
repeat rows and fails on two different rows with one id; the declared types,
required columns and length limits are checked inline in the same job.  The
staged copy is written bucketed by id, so the run's merges join it without
another shuffle.  Loads read only the staged copy.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import run_timestamp as time_literal
from starloom.operators.quality import conform_schema


def truncate_reload(df: DataFrame, path: str) -> DataFrame:
    """Replace a layer's whole contents with ``df`` and return the new contents.

    ``df`` must not read ``path`` itself: overwriting a path the plan reads
    would delete its input.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def layer_copy(staged: DataFrame, names: list[str]) -> DataFrame:
    """The transform step: a positional copy into the next layer, changing nothing."""
    return staged.toDF(*names)


def bucketed_table_name(path: str) -> str:
    """Catalog name of the bucketed table stored at ``path``."""
    return "starloom_" + hashlib.sha1(path.encode()).hexdigest()[:24]


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` at ``path`` as a Parquet table bucketed and sorted by ``key``."""
    (
        df.write.bucketBy(buckets, key)
        .sortBy(key)
        .mode("errorifexists")
        .option("compression", "zstd")
        .option("path", path)
        .saveAsTable(bucketed_table_name(path))
    )


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """Read a bucketed table, registering it in the catalog if this session
    does not know it yet (after a restart, for example)."""
    table = bucketed_table_name(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(buckets)} BUCKETS "
        f"LOCATION '{location}'"
    )
    return spark.table(table)


def deduplicate_by_id(rows: DataFrame, spec, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per id: exact repeats collapse, two different rows for one id fail.

    With ``within``, one row per id and value of those columns.

    Rows are told apart by a 64-bit digest: an id whose smallest and largest digest
    differ holds different rows.  The copies of one row agree in every column, so the
    smallest value of each column is that row, and numbers need no sorting.
    """
    keys = ["id", *within]
    others = [c for c in rows.columns if c not in keys]
    # A hash passes over NULLs, so it also takes in which values are NULL.
    digest = F.xxhash64("id", *others, *[F.col(c).isNull() for c in others])
    grouped = rows.select(*rows.columns, digest.alias("_digest")).groupBy(*keys).agg(
        F.min("_digest").alias("_lo"), F.max("_digest").alias("_hi"), *[F.min(c).alias(c) for c in others]
    )
    message = F.concat(
        F.lit(f"{spec.source_table}: different rows share id "), F.col("id").cast("string")
    )
    checked = F.when(F.col("_lo") != F.col("_hi"), F.raise_error(message).cast("boolean")).otherwise(True)
    return grouped.where(checked).select(*keys, *others)


def stage_export(
    spark: SparkSession,
    landing: DataFrame,
    spec,
    export_ts: dt.datetime,
    path: str,
    buckets: int | None = None,
    placed: bool = False,
) -> DataFrame:
    """Stage one export of ``spec``'s source table at ``path`` and return it.

    Fails on NULL required values, over-long text and two different rows with
    one id, all inline in the one job that writes the staged copy.  With
    ``buckets`` the copy is a table bucketed by id; otherwise a plain Parquet
    folder replaced in place.

    Rows go straight to the task that writes their bucket, before anything is sorted
    or grouped.  So a task's memory depends on the size of a bucket, not of the export
    or its files, and each bucket is one file.  With ``placed``, ``landing`` is itself a
    table bucketed by id whose buckets each feed whole new ones, so no row moves.
    """
    rows = landing.where(F.col("export_ts") == time_literal(export_ts)).select(
        *spec.snapshot_columns
    )
    if buckets and not placed:
        rows = rows.repartition(buckets, "id")
    snapshot = conform_schema(deduplicate_by_id(rows, spec), spec)
    if buckets:
        write_bucketed(snapshot, path, "id", buckets)
        return read_bucketed(spark, path, spec.snapshot_schema, "id", buckets)
    return truncate_reload(snapshot, path)
