"""CSV transfer files: exact round trips of awkward values and strict parsing."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starloom.sources.csv import csv_export, csv_stage_load
from starloom.specs import SALES, dimension_spec

JOB_FAILED = (PySparkException, Py4JJavaError)

CUSTOMER = dimension_spec("customer")

# Made-up names and addresses with the characters a transfer file must survive.
AWKWARD_CUSTOMERS = [
    (1, None, "", "  padded  ", "a,b"),
    (2, 'say "hi"', "line\nbreak", "back\\slash", "Zoë Ærø 東京"),
    (3, "\ttab", " ", ",", '"'),
    (4, "x" * 256, None, None, "trailing "),
    (5, "\\N", "a\rb", "a\r\nb\n", "\\s\\\\n\\"),
]

SALES_ROWS = [
    (1, 100, 5, None, dt.datetime(2024, 1, 31, 23, 59, 59, 999999), -2, Decimal("-12.50"), None),
    (2, 101, 6, 7, dt.datetime(2024, 2, 1, 0, 0, 0, 1), None, None, Decimal("0.00")),
    (3, 102, 7, 8, None, 3, Decimal("99999999999999999.99"), Decimal("1.25")),
]


def test_customer_round_trip_is_exact(spark, work):
    df = spark.createDataFrame(AWKWARD_CUSTOMERS, CUSTOMER.snapshot_schema)
    csv_export(df, f"{work}/c", parts=3)
    back = csv_stage_load(spark, f"{work}/c", CUSTOMER.snapshot_schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_sales_round_trip_keeps_microseconds_and_decimals(spark, work):
    df = spark.createDataFrame(SALES_ROWS, SALES.snapshot_schema)
    csv_export(df, f"{work}/s", parts=2)
    back = csv_stage_load(spark, f"{work}/s", SALES.snapshot_schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_is_gzip_in_several_parts_and_all_parts_load(spark, work):
    df = spark.range(1000).selectExpr("id", "id % 7 AS store_id", "id % 11 AS product_id",
                                      "CAST(NULL AS BIGINT) AS customer_id",
                                      "CAST(NULL AS TIMESTAMP_NTZ) AS transaction_time", "id AS quantity",
                                      "CAST(id AS DECIMAL(20,2)) AS amount", "CAST(NULL AS DECIMAL(20,2)) AS discount")
    csv_export(df, f"{work}/s", parts=4)
    parts = [f for f in os.listdir(f"{work}/s") if f.endswith(".csv.gz")]
    assert len(parts) >= 2
    with gzip.open(os.path.join(f"{work}/s", parts[0]), "rt") as fh:
        assert not fh.readline().startswith("id,")
    assert csv_stage_load(spark, f"{work}/s", SALES.snapshot_schema).count() == 1000


@pytest.mark.parametrize(
    "line",
    [
        "1,100,5,,2024-01-01 00:00:00.000000,x,1.00,0.00",  # made-up row with a bad number
        "1,100,5,,2024-01-01 00:00:00.000000,1,1.00,0.00,extra",  # made-up row with an extra field
        "1,100,5",  # made-up row with missing fields
    ],
)
def test_malformed_row_aborts_the_load(spark, work, line):
    folder = f"{work}/bad"
    os.makedirs(folder)
    with gzip.open(f"{folder}/part-0.csv.gz", "wt") as fh:
        fh.write("2,100,5,\\N,2024-01-01 00:00:00.000000,1,1.00,0.00\n")
        fh.write(line + "\n")
    with pytest.raises(JOB_FAILED):
        csv_stage_load(spark, folder, SALES.snapshot_schema).collect()
