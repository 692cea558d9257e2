"""Headerless, gzip-compressed CSV transfer files.

The export side unloads a snapshot into several CSV parts; the load side
parses every part by position into the declared types and aborts on any
malformed row.  The options below are set identically on both sides so that
NULL and the empty string stay distinct, surrounding spaces, quotes, commas
and non-ASCII text survive, and timestamps keep their microseconds.

Backslashes and line breaks in text are written as ``\\s``, ``\\r`` and ``\\n``.
So every row is one line, all kinds of line break come back unchanged, and no
text equals the NULL marker ``\\N``.

Gzip files are not splittable, so one task reads one part. By default there are
as many parts as the data has partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by writer and reader.  The empty string keeps Spark's
# defaults: written as "" and read back as an empty string, never as NULL.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# The backslash is the first to be escaped and the last to be restored.
ESCAPES = (("\\", "\\s"), ("\r", "\\r"), ("\n", "\\n"))


def _escaped(text: Column) -> Column:
    for plain, escape in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def _restored(text: Column) -> Column:
    for plain, escape in reversed(ESCAPES):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Every text column changed, all others as they are."""
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


def csv_export(df: DataFrame, path: str, parts: int | None = None, partition_by: Sequence[str] = ()) -> None:
    """Unload ``df`` as gzip CSV at ``path``; ``parts`` spreads it over that many files.

    With ``partition_by``, each value of those columns has a folder of its own.
    """
    out = _on_text(df.repartition(parts) if parts else df, _escaped)
    writer = out.write.options(**CSV_OPTIONS).option("compression", "gzip").mode("errorifexists")
    writer.partitionBy(*partition_by).csv(path)


def csv_stage_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse every CSV part under ``path`` by position into ``schema``.

    ``FAILFAST`` aborts the job on a bad number, a missing or an extra field.
    The check runs on the columns a query parses, so stage the result (which
    reads every column) before relying on it.
    """
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return _on_text(rows, _restored)
