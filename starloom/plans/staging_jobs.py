"""Staging, transfer and source-audit jobs over a landing folder.

Each function takes ``(spark, folder)``.  The ``*_SQL`` constants state the
same results in plain SQL over the landing tables (views named after them);
the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import null_safe_differs
from starloom.operators import quality as Q
from starloom.plans.context import landing, union_all
from starloom.session import new_work_dir
from starloom.sources.csv import csv_export, csv_stage_load
from starloom.sources.landing import snapshot_scan as scan_export
from starloom.sources.layers import layer_copy as positional_copy
from starloom.sources.layers import deduplicate_by_id, stage_export, truncate_reload as replace_layer
from starloom.specs import DIMENSIONS, SALES, SOURCE_SPECS, dimension_spec

SOURCES = [s.name for s in DIMENSIONS] + ["sales"]


def _export(spark: SparkSession, folder: str, entity: str, position: int) -> DataFrame:
    land = landing(spark, folder)
    spec = SOURCE_SPECS[entity]
    ts = land.export_times([entity])[position]
    return scan_export(land.source(entity), ts, spec.snapshot_columns)


def _stage(spark: SparkSession, folder: str, entity: str, position: int, path: str) -> DataFrame:
    land = landing(spark, folder)
    ts = land.export_times([entity])[position]
    return stage_export(spark, land.source(entity), SOURCE_SPECS[entity], ts, path)


SNAPSHOT_SCAN_SQL = """
SELECT DISTINCT id, subcategory_id, product_desc
FROM src_product
WHERE export_ts = (SELECT DISTINCT export_ts FROM src_product ORDER BY 1 LIMIT 1 OFFSET 1)
"""


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The second product export as a snapshot: every member once, every column."""
    return _export(spark, folder, "product", 1)


CONFORM_SCHEMA_SQL = """
SELECT DISTINCT id, subcategory_id, product_desc
FROM src_product
WHERE export_ts = (SELECT max(export_ts) FROM src_product)
"""


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The newest product export with the declared types; fails on a NULL id or
    a description over 256 characters."""
    checked = Q.conform_schema(_export(spark, folder, "product", -1), dimension_spec("product"))
    # Written in full, so the checks run whichever columns the caller reads.
    return replace_layer(checked, new_work_dir(spark, "conform"))


CUSTOMER_EXPORT_STAGING_SQL = """
SELECT DISTINCT id, customer_first_name, customer_middle_name, customer_last_name, customer_address
FROM src_customer
WHERE export_ts = (SELECT max(export_ts) FROM src_customer)
"""


def customer_export_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The newest customer export staged and validated."""
    return _stage(spark, folder, "customer", -1, f"{new_work_dir(spark, 'stage')}/stg_customer")


SALES_EXPORT_STAGING_SQL = """
SELECT DISTINCT id, store_id, product_id, customer_id, transaction_time, quantity, amount, discount
FROM src_sales
WHERE export_ts = (SELECT max(export_ts) FROM src_sales)
"""


def sales_export_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The newest sales export staged and validated; orphan references are kept."""
    return _stage(spark, folder, "sales", -1, f"{new_work_dir(spark, 'stage')}/stg_sales")


TRUNCATE_RELOAD_SQL = """
SELECT DISTINCT id, region_id, store_desc
FROM src_store
WHERE export_ts = (SELECT max(export_ts) FROM src_store)
"""


def truncate_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the first store export, then replace it with the newest one."""
    path = f"{new_work_dir(spark, 'stage')}/stg_store"
    _stage(spark, folder, "store", 0, path)
    return _stage(spark, folder, "store", -1, path)


LAYER_COPY_SQL = """
SELECT DISTINCT id, country_id, region_desc
FROM src_region
WHERE export_ts = (SELECT DISTINCT export_ts FROM src_region ORDER BY 1 LIMIT 1 OFFSET 1)
"""


def layer_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The staged second region export copied by position into the next layer."""
    staged = _stage(spark, folder, "region", 1, f"{new_work_dir(spark, 'stage')}/stg_region")
    return positional_copy(staged, ["id", "country_id", "region_desc"])


CSV_EXPORT_ROUND_TRIP_SQL = SALES_EXPORT_STAGING_SQL


class RoundTripError(RuntimeError):
    """Rows read back from a transfer file differ from the rows written."""


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def csv_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Unload the newest customer and sales exports to gzip CSV parts and read them back.

    Fails when the rows read back differ from those written; returns the sales
    rows read back.
    """
    work = new_work_dir(spark, "csv")
    out = {}
    for entity in ("customer", "sales"):
        spec = SOURCE_SPECS[entity]
        rows = _export(spark, folder, entity, -1)
        csv_export(rows, f"{work}/{entity}")
        out[entity] = (rows, csv_stage_load(spark, f"{work}/{entity}", spec.snapshot_schema))
    for entity, (written, read_back) in out.items():
        if not _same_rows(written, read_back):
            raise RoundTripError(f"{entity} rows changed in the CSV round trip")
    return out["sales"][1]


def csv_stage_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Export the newest sales to CSV and stage it back strictly by position.

    Staging parses every column, so a bad number, a missing or an extra field
    anywhere aborts the load.
    """
    work = new_work_dir(spark, "csv")
    csv_export(_export(spark, folder, "sales", -1), f"{work}/sales")
    parsed = csv_stage_load(spark, f"{work}/sales", SALES.snapshot_schema)
    return replace_layer(Q.conform_schema(parsed, SALES), f"{work}/stg_sales")


STAGED_EXPORT_VALIDATION_SQL = """
WITH t AS (
  SELECT 'src_country' AS table_name, export_ts, id,
         CAST(id AS VARCHAR) || '|' || coalesce(country_desc, '\\N') AS content,
         id IS NULL AS missing, coalesce(length(country_desc) > 256, false) AS long
  FROM src_country
  UNION ALL
  SELECT 'src_region', export_ts, id,
         concat_ws('|', id, coalesce(CAST(country_id AS VARCHAR), '\\N'), coalesce(region_desc, '\\N')),
         id IS NULL, coalesce(length(region_desc) > 256, false)
  FROM src_region
  UNION ALL
  SELECT 'src_store', export_ts, id,
         concat_ws('|', id, coalesce(CAST(region_id AS VARCHAR), '\\N'), coalesce(store_desc, '\\N')),
         id IS NULL, coalesce(length(store_desc) > 256, false)
  FROM src_store
  UNION ALL
  SELECT 'src_category', export_ts, id,
         concat_ws('|', id, coalesce(category_desc, '\\N')),
         id IS NULL, coalesce(length(category_desc) > 1024, false)
  FROM src_category
  UNION ALL
  SELECT 'src_subcategory', export_ts, id,
         concat_ws('|', id, coalesce(CAST(category_id AS VARCHAR), '\\N'), coalesce(subcategory_desc, '\\N')),
         id IS NULL, coalesce(length(subcategory_desc) > 256, false)
  FROM src_subcategory
  UNION ALL
  SELECT 'src_product', export_ts, id,
         concat_ws('|', id, coalesce(CAST(subcategory_id AS VARCHAR), '\\N'), coalesce(product_desc, '\\N')),
         id IS NULL, coalesce(length(product_desc) > 256, false)
  FROM src_product
  UNION ALL
  SELECT 'src_customer', export_ts, id,
         concat_ws('|', id, coalesce(customer_first_name, '\\N'), coalesce(customer_middle_name, '\\N'),
                   coalesce(customer_last_name, '\\N'), coalesce(customer_address, '\\N')),
         id IS NULL,
         coalesce(length(customer_first_name) > 256, false) OR coalesce(length(customer_middle_name) > 256, false)
           OR coalesce(length(customer_last_name) > 256, false) OR coalesce(length(customer_address) > 256, false)
  FROM src_customer
  UNION ALL
  SELECT 'src_sales', export_ts, id,
         concat_ws('|', id, store_id, product_id, coalesce(CAST(customer_id AS VARCHAR), '\\N'),
                   coalesce(CAST(transaction_time AS VARCHAR), '\\N'), coalesce(CAST(quantity AS VARCHAR), '\\N'),
                   coalesce(CAST(amount AS VARCHAR), '\\N'), coalesce(CAST(discount AS VARCHAR), '\\N')),
         id IS NULL OR store_id IS NULL OR product_id IS NULL, false
  FROM src_sales
),
per_id AS (
  SELECT table_name, export_ts, id, count(DISTINCT content) AS contents
  FROM t GROUP BY ALL
)
SELECT t.table_name, t.export_ts,
       count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT content FROM t t2
                              WHERE t2.table_name = t.table_name AND t2.export_ts = t.export_ts)) AS distinct_rows,
       count(*) FILTER (WHERE missing) AS null_required,
       count(*) FILTER (WHERE long) AS too_long,
       (SELECT count(*) FROM per_id p
        WHERE p.table_name = t.table_name AND p.export_ts = t.export_ts
          AND p.id IS NOT NULL AND p.contents > 1) AS conflicting_ids,
       count(*) FILTER (WHERE missing) = 0 AND count(*) FILTER (WHERE long) = 0
         AND (SELECT count(*) FROM per_id p
              WHERE p.table_name = t.table_name AND p.export_ts = t.export_ts
                AND p.id IS NOT NULL AND p.contents > 1) = 0 AS ok
FROM t
GROUP BY t.table_name, t.export_ts
"""


def staged_export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table and export: rows, distinct rows and each kind of problem."""
    land = landing(spark, folder)
    frames = []
    for entity in SOURCES:
        spec = SOURCE_SPECS[entity]
        frames.append(
            Q.export_validation(land.source(entity), spec).select(
                F.lit(spec.source_table).alias("table_name"),
                "export_ts", "rows", "distinct_rows", "null_required", "too_long", "conflicting_ids", "ok",
            )
        )
    return union_all(frames)


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL ids and ids repeated within one export, per source table."""
    land = landing(spark, folder)
    frames = []
    for entity in SOURCES:
        spec = SOURCE_SPECS[entity]
        frames.append(
            Q.primary_key_audit(land.source(entity), spec).select(
                F.lit(spec.source_table).alias("table_name"),
                "export_ts", "id",
                F.col("occurrences").cast("bigint").alias("occurrences"),
                F.col("distinct_contents").cast("bigint").alias("distinct_contents"),
            )
        )
    return union_all(frames)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """References with no member in the same export of the parent table."""
    land = landing(spark, folder)
    frames = []
    for child, column, parent in Q.RELATIONS:
        spec = SOURCE_SPECS[child]
        frames.append(
            Q.foreign_key_audit(land.source(child), spec, column, land.source(parent)).select(
                F.lit(f"{child}.{column}").alias("relation"), "export_ts", "orphan_id", "child_rows"
            )
        )
    return union_all(frames)


def export_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids added, removed or changed between consecutive exports of each table."""
    land = landing(spark, folder)
    frames = []
    for entity in SOURCES:
        spec = SOURCE_SPECS[entity]
        exports = land.export_times([entity])
        if len(exports) < 2:
            continue
        pairs = spark.createDataFrame(
            list(zip(exports[:-1], exports[1:], strict=True)), "export_ts timestamp_ntz, next_ts timestamp_ntz"
        )
        values = [c for c in spec.snapshot_columns if c != "id"]
        rows = deduplicate_by_id(land.source(entity).select(*spec.snapshot_columns, "export_ts"), spec, ("export_ts",))
        earlier = rows.join(F.broadcast(pairs), "export_ts").select(
            F.col("id").alias("e_id"), F.col("next_ts").alias("e_ts"),
            *[F.col(c).alias(f"e_{c}") for c in values],
        )
        later = rows.join(F.broadcast(pairs.select(F.col("next_ts").alias("export_ts"))), "export_ts").select(
            F.col("id").alias("l_id"), F.col("export_ts").alias("l_ts"),
            *[F.col(c).alias(f"l_{c}") for c in values],
        )
        joined = later.join(
            earlier, (F.col("l_id") == F.col("e_id")) & (F.col("l_ts") == F.col("e_ts")), "full_outer"
        )
        content = F.lit(False)
        for c in values:
            content = content | null_safe_differs(F.col(f"e_{c}"), F.col(f"l_{c}"))
        change = (
            F.when(F.col("e_id").isNull(), F.lit("added"))
            .when(F.col("l_id").isNull(), F.lit("removed"))
            .when(content, F.lit("changed"))
        )
        frames.append(
            joined.select(
                F.lit(spec.source_table).alias("table_name"),
                F.coalesce("l_ts", "e_ts").alias("export_ts"),
                F.coalesce("l_id", "e_id").alias("id"),
                change.alias("change"),
            ).where(F.col("change").isNotNull())
        )
    return union_all(frames)


def _per_source_sql(template: str) -> str:
    """One statement per source table from ``template``, joined by UNION ALL.

    Placeholders: {table}, {cols} (snapshot columns), {values} (non-key columns).
    """
    parts = []
    for entity in SOURCES:
        spec = SOURCE_SPECS[entity]
        cols = spec.snapshot_columns
        parts.append(
            template.format(
                table=spec.source_table,
                cols=", ".join(cols),
                values=" OR ".join(f"o.{c} IS DISTINCT FROM l.{c}" for c in cols if c != "id"),
            )
        )
    return "\nUNION ALL\n".join(parts)


PRIMARY_KEY_AUDIT_SQL = _per_source_sql(
    """SELECT '{table}' AS table_name, export_ts, id, count(*) AS occurrences,
       count(DISTINCT ROW({cols})) AS distinct_contents
FROM {table} GROUP BY export_ts, id HAVING count(*) > 1 OR id IS NULL"""
)

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{column}' AS relation, c.export_ts, c.{column} AS orphan_id, count(*) AS child_rows
FROM (SELECT DISTINCT * FROM src_{child}) c
WHERE c.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_{parent} p WHERE p.export_ts = c.export_ts AND p.id = c.{column})
GROUP BY 1, 2, 3"""
    for child, column, parent in Q.RELATIONS
)

EXPORT_DIFF_SQL = _per_source_sql(
    """SELECT * FROM (
  WITH pairs AS (
    SELECT export_ts, lead(export_ts) OVER (ORDER BY export_ts) AS next_ts
    FROM (SELECT DISTINCT export_ts FROM {table})
  ),
  r AS (SELECT DISTINCT {cols}, export_ts FROM {table})
  SELECT '{table}' AS table_name, p.next_ts AS export_ts, l.id, 'added' AS change
  FROM pairs p JOIN r l ON l.export_ts = p.next_ts
  WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.export_ts = p.export_ts AND o.id = l.id)
  UNION ALL
  SELECT '{table}', p.next_ts, o.id, 'removed'
  FROM pairs p JOIN r o ON o.export_ts = p.export_ts
  WHERE p.next_ts IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r l WHERE l.export_ts = p.next_ts AND l.id = o.id)
  UNION ALL
  SELECT '{table}', p.next_ts, l.id, 'changed'
  FROM pairs p JOIN r o ON o.export_ts = p.export_ts JOIN r l ON l.export_ts = p.next_ts AND l.id = o.id
  WHERE {values}
)"""
)
