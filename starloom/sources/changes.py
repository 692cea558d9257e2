"""Change sets: what differs between one export of a source table and the next.

Sources too large to export in full for every run hand over change sets instead.
A run turns each one into the full staged copy it needs, from the staged copy of
the run before, so dimensions, fact and totals load as they do from full exports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import run_timestamp as time_literal
from starloom.operators.quality import conform_schema
from starloom.sources.landing import Landing
from starloom.sources.layers import deduplicate_by_id, read_bucketed, stage_export, write_bucketed
from starloom.specs import RETAIL, Star

#: Rows of full exports that one task compares on average.
ROWS_PER_TASK = 500_000


def change_sets(rows: DataFrame, spec, exports: Sequence[dt.datetime]) -> DataFrame:
    """The changes of one source table from each of its exports to the next.

    ``rows`` holds full exports, told apart by ``export_ts``, and ``exports`` all
    export times, those without a row of this table included.  An id that is new or
    has another value in any column (NULL equals NULL) gives its new row.  An id that
    left gives a row with ``gone`` set and no values.  Everything in the oldest export
    is new.  Copies of a row count once; different rows of one id and export fail.

    All exports of an id meet in one task, so each row is shuffled once.  The number of
    tasks grows with the table.
    """
    times = F.array(*[time_literal(t) for t in exports])
    values = [c for c in spec.snapshot_columns if c != "id"]
    landed = rows.where(F.col("export_ts").isNotNull()).select(*spec.snapshot_columns, "export_ts")
    landed = landed.repartition(landed.count() // ROWS_PER_TASK + 1, "id")
    row = F.struct(*values)
    by_id = Window.partitionBy("id").orderBy("_n")
    seen = deduplicate_by_id(landed, spec, ("export_ts",)).withColumn("_n", F.array_position(times, F.col("export_ts")))
    seen = seen.withColumns(
        {
            "_old": F.when(F.lag("_n").over(by_id) == F.col("_n") - 1, F.lag(row).over(by_id)),
            "_next": F.lead("_n", 1, len(exports) + 1).over(by_id),
        }
    )
    left = (F.col("_next") > F.col("_n") + 1) & (F.col("_n") < len(exports))
    none = F.struct(*[F.lit(None).cast(spec.snapshot_schema[c].dataType).alias(c) for c in values])
    now = F.struct(row.alias("row"), F.lit(False).alias("gone"), F.col("export_ts").alias("at"))
    after = F.struct(none.alias("row"), F.lit(True).alias("gone"), F.get(times, F.col("_n").cast("int")).alias("at"))
    changes = F.array_compact(F.array(F.when(~F.col("_old").eqNullSafe(row), now), F.when(left, after)))
    return seen.select("id", F.explode(changes).alias("c")).select("id", "c.row.*", "c.gone", F.col("c.at").alias("export_ts"))


class ChangeSets(Landing):
    """Change sets in one folder, ``<folder>/<table>.parquet``, instead of full exports.

    Each belongs on top of the export before it, so they are loaded in order; the first
    one holds its whole table.  ``exports.parquet`` lists all export times, because an
    export in which nothing changed has no rows but is still a run.
    """

    def __init__(self, spark: SparkSession, folder: str, star: Star = RETAIL):
        super().__init__(spark, folder)
        self.star = star

    @classmethod
    def unload(cls, source: Landing, folder: str, star: Star = RETAIL) -> ChangeSets:
        """Write the change sets between all full exports of a star's sources."""
        sets = cls(source.spark, folder, star)
        exports = source.export_times([spec.name for spec in star.entities()])
        for spec in star.entities():
            changes = change_sets(source.source(spec.name), spec, exports)
            changes.write.partitionBy("export_ts").parquet(sets.path(spec.source_table))
        source.spark.createDataFrame([(t,) for t in exports], "export_ts timestamp_ntz").write.parquet(sets.path("exports"))
        return sets

    def source(self, entity: str) -> DataFrame:
        spec = self.star.spec(entity)
        fields = [*spec.snapshot_schema.fields, T.StructField("gone", T.BooleanType()), spec.landing_schema["export_ts"]]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path(spec.source_table))

    def export_times(self, entities=()) -> list[dt.datetime]:
        return sorted(r.export_ts for r in self.spark.read.parquet(self.path("exports")).collect())

    def stage(self, spec, export_ts, path, buckets, before=None, before_buckets=0) -> DataFrame:
        """Stage a table as it is after a change set.

        Only the changes are shuffled, into the buckets of the copy before; each task
        merges one bucket and writes it.
        """
        changes = self.source(spec.name)
        if before is None:
            return stage_export(self.spark, changes.where(~F.col("gone")), spec, export_ts, path, buckets)
        columns = spec.snapshot_columns
        changes = changes.where(F.col("export_ts") == time_literal(export_ts)).select(*columns, "gone")
        changes = deduplicate_by_id(changes.repartition(before_buckets, "id"), spec)
        changes = changes.select(F.col("id").alias("_id"), F.struct(*columns).alias("_new"), "gone")
        merged = before.join(changes, F.col("id") == F.col("_id"), "full_outer").where(~F.coalesce("gone", F.lit(False)))
        row = F.when(F.col("_id").isNull(), F.struct(*columns)).otherwise(F.col("_new"))
        write_bucketed(conform_schema(merged.select(row.alias("_row")).select("_row.*"), spec), path, "id", buckets)
        return read_bucketed(self.spark, path, spec.snapshot_schema, "id", buckets)
