"""Exports are found by their wall-clock time, whatever the session's time zone."""

from __future__ import annotations

import pytest

from starloom.plans import staging_jobs


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_snapshot_does_not_depend_on_the_time_zone(spark, data_dir, zone):
    folder = f"{data_dir}/sf0.001"
    expected = sorted(map(str, staging_jobs.snapshot_scan(spark, folder).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(map(str, staging_jobs.snapshot_scan(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected and got
