"""Schema enforcement and key audits for source exports.

``conform_schema`` fails the job on a violation; the audits only report.
Parquet tables enforce neither ``NOT NULL`` nor key constraints, so the
checks are explicit column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import too_long


def conform_schema(df: DataFrame, spec) -> DataFrame:
    """Apply declared types, required columns and length limits.

    Every check is an inline ``raise_error``, so the job that reads the result
    fails on the first violation without a separate validation pass.
    """
    cols = []
    for field in spec.snapshot_schema.fields:
        c = F.col(field.name).cast(field.dataType)
        checks = []
        if field.name in spec.filled:
            checks.append((c.isNull(), f"{spec.name}: NULL in required column {field.name}"))
        if field.name in spec.text_columns:
            limit = spec.limit(field.name)
            checks.append(
                (too_long(c, limit), f"{spec.name}: {field.name} longer than {limit} characters")
            )
        for bad, message in checks:
            c = F.when(bad, F.raise_error(F.lit(message))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _text_too_long(spec) -> F.Column:
    flags = [too_long(F.col(c), spec.limit(c)) for c in spec.text_columns]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def _required_missing(spec) -> F.Column:
    out = F.col(spec.filled[0]).isNull()
    for c in spec.filled[1:]:
        out = out | F.col(c).isNull()
    return out


def _row_copies(landing: DataFrame, spec) -> DataFrame:
    """Distinct rows per export with their number of copies (pre-aggregated)."""
    cols = spec.snapshot_columns + ["export_ts"]
    return landing.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def primary_key_audit(landing: DataFrame, spec) -> DataFrame:
    """NULL ids and ids occurring more than once within one export.

    Columns: export_ts, id, occurrences (rows), distinct_contents (distinct rows).
    Two aggregation steps replace a count-distinct: rows are first collapsed
    to distinct contents, then grouped by id.
    """
    per_id = _row_copies(landing, spec).groupBy("export_ts", "id").agg(
        F.sum("copies").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_contents"),
    )
    return per_id.where((F.col("occurrences") > 1) | F.col("id").isNull())


def export_validation(landing: DataFrame, spec) -> DataFrame:
    """Per export: rows, distinct rows, NULL required values, over-long text and
    ids with conflicting rows, plus ``ok`` when no problem was found."""
    copies = _row_copies(landing, spec).select(
        "export_ts",
        "id",
        "copies",
        _required_missing(spec).alias("missing"),
        _text_too_long(spec).alias("long"),
    )
    per_id = copies.groupBy("export_ts", "id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("missing"), F.col("copies")).otherwise(0)).alias("null_required"),
        F.sum(F.when(F.col("long"), F.col("copies")).otherwise(0)).alias("too_long"),
    )
    per_export = per_id.groupBy("export_ts").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.sum("null_required").cast("bigint").alias("null_required"),
        F.sum("too_long").cast("bigint").alias("too_long"),
        F.count(
            F.when(F.col("id").isNotNull() & (F.col("distinct_rows") > 1), F.lit(1))
        ).alias("conflicting_ids"),
    )
    return per_export.withColumn(
        "ok",
        (F.col("null_required") == 0) & (F.col("too_long") == 0) & (F.col("conflicting_ids") == 0),
    )


# Declared references between source tables: child entity, column, parent entity.
RELATIONS = (
    ("region", "country_id", "country"),
    ("store", "region_id", "region"),
    ("subcategory", "category_id", "category"),
    ("product", "subcategory_id", "subcategory"),
    ("sales", "store_id", "store"),
    ("sales", "product_id", "product"),
    ("sales", "customer_id", "customer"),
)


def foreign_key_audit(child: DataFrame, child_spec, column: str, parent: DataFrame) -> DataFrame:
    """Non-NULL references with no member of the same export of the parent table.

    Columns: export_ts, orphan_id, child_rows (distinct child rows holding it).
    Child rows are collapsed to one row per referenced value before the
    anti-join, so a hot reference (such as a popular store) is aggregated
    map-side and never lands in one join task as raw rows.
    """
    refs = (
        child.select(*child_spec.snapshot_columns, "export_ts")
        .distinct()
        .where(F.col(column).isNotNull())
        .groupBy("export_ts", F.col(column).alias("orphan_id"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parent_ids = parent.select("export_ts", F.col("id").alias("orphan_id")).distinct()
    return refs.join(parent_ids, ["export_ts", "orphan_id"], "left_anti")
