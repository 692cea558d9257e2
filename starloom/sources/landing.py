"""Landing tables: every full export of each operational source table.

Each landing table holds several full exports told apart by ``export_ts``.
One export is the whole source table at that moment, so a run loads one
export as its snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import run_timestamp as time_literal
from starloom.sources.csv import csv_export, csv_stage_load
from starloom.sources.layers import stage_export
from starloom.specs import SOURCE_SPECS


class Landing:
    """The landing tables found in one folder, ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """A landing table read with its declared schema."""
        spec = SOURCE_SPECS.get(table.removeprefix("src_"))
        reader = self.spark.read
        if spec is not None and table.startswith("src_"):
            reader = reader.schema(spec.landing_schema)
        return reader.parquet(self.path(table))

    def source(self, entity: str) -> DataFrame:
        return self.table(SOURCE_SPECS[entity].source_table)

    def export_times(self, entities: Iterable[str]) -> list[dt.datetime]:
        """All export times present in the given entities' tables, ascending.

        The result has one value per export, so collecting it is bounded by
        the number of exports, not by the data.
        """
        frames = [self.source(e).select("export_ts") for e in entities]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        rows = union.where(F.col("export_ts").isNotNull()).distinct().collect()
        return sorted(r.export_ts for r in rows)

    def stage(
        self, spec, export_ts: dt.datetime, path: str, buckets: int, before: DataFrame | None = None, before_buckets: int = 0
    ) -> DataFrame:
        """Stage one export of ``spec``'s table at ``path``.

        ``before`` is the staged copy of the run before and ``before_buckets`` its
        buckets; a full export needs neither.
        """
        return stage_export(self.spark, self.source(spec.name), spec, export_ts, path, buckets)


class ExportFrames(Landing):
    """Exports given as DataFrames, one per entity, told apart by ``export_ts``."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark, "")
        self._frames = frames

    def source(self, entity: str) -> DataFrame:
        return self._frames[entity]


class CatalogLanding(Landing):
    """Landing tables read by name from the session's catalog, ``<prefix><table>``."""

    def __init__(self, spark: SparkSession, prefix: str = ""):
        super().__init__(spark, "")
        self.prefix = prefix

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}{table}")


class TransferFiles(Landing):
    """Landing tables unloaded to CSV transfer files, one folder per table and export."""

    @classmethod
    def unload(cls, source: Landing, folder: str, entities: Iterable[str]) -> TransferFiles:
        """Write every export of the entities below ``folder``."""
        files = cls(source.spark, folder)
        for entity in entities:
            spec = SOURCE_SPECS[entity]
            rows = source.source(entity).where(F.col("export_ts").isNotNull())
            csv_export(rows.select(*spec.landing_schema.names), files.path(spec.source_table), partition_by=["export_ts"])
        return files

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.csv"

    def table(self, table: str) -> DataFrame:
        """All files of a table, parsed by position; a malformed row fails the job."""
        return csv_stage_load(self.spark, self.path(table), SOURCE_SPECS[table.removeprefix("src_")].landing_schema)


def snapshot_scan(landing: DataFrame, export_ts: dt.datetime, columns: list[str]) -> DataFrame:
    """One full export as a snapshot: every column, exact repeat rows once.

    The export filter and the column list reach the Parquet scan.
    """
    return (
        landing.where(F.col("export_ts") == time_literal(export_ts))
        .select(*columns)
        .distinct()
    )
