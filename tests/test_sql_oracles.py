"""Jobs whose result plain SQL can state, compared with that SQL on DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from starloom.plans import sales_jobs, staging_jobs
from starloom.specs import DIMENSIONS

TABLES = [s.source_table for s in DIMENSIONS] + ["src_sales"]

CASES = {
    "snapshot_scan": (staging_jobs.snapshot_scan, staging_jobs.SNAPSHOT_SCAN_SQL),
    "conform_schema": (staging_jobs.conform_schema, staging_jobs.CONFORM_SCHEMA_SQL),
    "customer_export_staging": (staging_jobs.customer_export_staging, staging_jobs.CUSTOMER_EXPORT_STAGING_SQL),
    "sales_export_staging": (staging_jobs.sales_export_staging, staging_jobs.SALES_EXPORT_STAGING_SQL),
    "truncate_reload": (staging_jobs.truncate_reload, staging_jobs.TRUNCATE_RELOAD_SQL),
    "layer_copy": (staging_jobs.layer_copy, staging_jobs.LAYER_COPY_SQL),
    "csv_export_round_trip": (staging_jobs.csv_export_round_trip, staging_jobs.CSV_EXPORT_ROUND_TRIP_SQL),
    "csv_stage_load_strict": (staging_jobs.csv_stage_load_strict, staging_jobs.SALES_EXPORT_STAGING_SQL),
    "staged_export_validation": (staging_jobs.staged_export_validation, staging_jobs.STAGED_EXPORT_VALIDATION_SQL),
    "primary_key_audit": (staging_jobs.primary_key_audit, staging_jobs.PRIMARY_KEY_AUDIT_SQL),
    "foreign_key_audit": (staging_jobs.foreign_key_audit, staging_jobs.FOREIGN_KEY_AUDIT_SQL),
    "export_diff": (staging_jobs.export_diff, staging_jobs.EXPORT_DIFF_SQL),
    "month_label": (sales_jobs.month_label, sales_jobs.MONTH_LABEL_SQL),
    "round_to_whole": (sales_jobs.round_to_whole, sales_jobs.ROUND_TO_WHOLE_SQL),
    "late_sales_report": (sales_jobs.late_sales_report, sales_jobs.LATE_SALES_REPORT_SQL),
    "monthly_restatement_bridge": (sales_jobs.monthly_restatement_bridge, sales_jobs.MONTHLY_RESTATEMENT_BRIDGE_SQL),
    "sales_corrections": (sales_jobs.sales_corrections, sales_jobs.SALES_CORRECTIONS_SQL),
}


def duckdb_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_dir, folder_name, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/{folder_name}"
    got = Counter(tuple(r) for r in job(spark, folder).collect())
    want = duckdb_rows(folder, sql)
    assert got == want
