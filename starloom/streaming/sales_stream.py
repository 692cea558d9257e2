"""Keep the warehouse current from the sales landing stream.

The sales landing table is read with Structured Streaming.  An export may arrive in
any number of micro-batches, and after a newer one.  Each micro-batch is only set down
as a part of its exports.  Once the stream has caught up, every export with parts that
no run has loaded is loaded once, in ascending order: the dimensions for that export
time (from their landing tables), then the fact upsert and the aggregate append,
exactly as a batch refresh does.  So a sale is merged once, however many micro-batches
its export took.

A stop at any point loses and repeats nothing.  Parts that were set down but not loaded
are found by the next start.  A micro-batch delivered again after a crash only makes
copies of rows, which collapse when its export is staged.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import run_timestamp as time_literal
from starloom.plans.store import WarehouseStore
from starloom.plans.warehouse import AGGREGATE, FACT, load_exports
from starloom.sources.landing import Landing
from starloom.specs import DIMENSIONS, SALES


class _Parts:
    """The parts of exports that a stream has delivered, below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        """Set down a micro-batch (the ``foreachBatch`` function)."""
        rows = batch.where("export_ts is not null")
        rows.write.partitionBy("export_ts").parquet(f"{self.folder}/part={epoch_id:08d}-{uuid.uuid4().hex[:8]}")

    def rows(self) -> DataFrame:
        schema = T.StructType([*SALES.landing_schema.fields, T.StructField("part", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.folder)

    def by_export(self) -> dict:
        """The names of each export's parts: one short row per export and micro-batch."""
        out: dict = {}
        for r in self.rows().select("export_ts", "part").distinct().collect():
            out.setdefault(r.export_ts, []).append(r.part)
        return out


class _StreamedSales(Landing):
    """The landing folder, with sales taken from the delivered parts."""

    def __init__(self, landing: Landing, sales_rows: DataFrame):
        super().__init__(landing.spark, landing.folder)
        self._sales = sales_rows

    def source(self, entity: str) -> DataFrame:
        if entity == "sales":
            return self._sales
        return super().source(entity)


def load_parts(store: WarehouseStore, landing: Landing, parts: _Parts) -> None:
    """Load every export that has parts which none of the warehouse's runs loaded."""
    runs = store.recorded_runs()
    loaded = {r.export_ts: set(r.parts) for r in runs}
    waiting = {ts: names for ts, names in parts.by_export().items() if set(names) - loaded.get(ts, set())}
    arrived = {ts: _StreamedSales(landing, parts.rows().where(F.col("export_ts") == time_literal(ts)).drop("part")) for ts in waiting}
    load_exports(store, runs, landing, arrived, parts=waiting)


def sales_stream(spark: SparkSession, sales_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales landing files as a stream, read with the declared schema.

    ``sales_path`` is the folder new sales files land in.  A single local
    file is streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(SALES.landing_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in sales_path and os.path.isfile(sales_path):
        folder, name = os.path.split(os.path.abspath(sales_path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(sales_path)


def run_sales_stream(
    spark: SparkSession,
    landing: Landing,
    root: str,
    sales_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> WarehouseStore:
    """Process every sales export available now, then stop; restartable.

    ``root`` holds the warehouse, the delivered parts and the stream checkpoint;
    starting again with the same root resumes where the last run left off.
    """
    stream = sales_stream(spark, sales_path or landing.path("src_sales"), max_files_per_trigger)
    parts = _Parts(spark, f"{root}/arrived")
    query = (
        stream.writeStream.foreachBatch(parts)
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    store = WarehouseStore(spark, root)
    load_parts(store, landing, parts)
    return store


def _final_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    from starloom.plans.context import warehouse_root

    landing = Landing(spark, folder)
    root = warehouse_root(spark, folder, [s.name for s in DIMENSIONS], True) + "-stream"
    store = run_sales_stream(spark, landing, root)
    return store.recorded_runs()[-1].tables


def sales_fact_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact kept current from the sales landing stream."""
    return _final_tables(spark, folder)[FACT].select(*SALES.fact_columns)


def monthly_aggregate_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate appended batch by batch from the sales landing stream."""
    return _final_tables(spark, folder)[AGGREGATE].select(*SALES.aggregate_columns)
