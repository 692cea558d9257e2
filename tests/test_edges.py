"""Edge inputs: bad snapshots, NULL logic corners and the step-by-step loader."""

from __future__ import annotations

import pytest
from landing_rows import T1, T2, key_free
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starloom.operators import dimensions as D
from starloom.plans.context import last_run
from starloom.sources.layers import deduplicate_by_id, stage_export
from starloom.specs import dimension_spec

JOB_FAILED = (PySparkException, Py4JJavaError)

REGION = dimension_spec("region")
COUNTRY = dimension_spec("country")
CUSTOMER = dimension_spec("customer")
CATEGORY = dimension_spec("category")


def region_state(spark, rows):
    return spark.createDataFrame(rows, REGION.schema)


def country_dim(spark):
    return spark.createDataFrame([(1, 1, "North", T1, None, True), (2, 2, "South", T1, None, True)], COUNTRY.schema)


def snap(spark, spec, rows):
    return spark.createDataFrame(rows, spec.snapshot_schema)


def test_empty_snapshot_closes_every_member(spark):
    dim = spark.createDataFrame([(1, 1, "North", T1, None, True), (2, 2, "South", T1, T2, False)], COUNTRY.schema)
    out = D.load_dimension(dim, snap(spark, COUNTRY, []), COUNTRY, T2).collect()
    assert {(r.source_id, r.close_date, r.active_flag) for r in out} == {(1, T2, False), (2, T2, False)}


def test_null_middle_name_with_address_change_overwrites_all(spark):
    # A made-up customer and addresses.
    dim = spark.createDataFrame([(1, 7, "Ann", "B", "Lee", "Road 1", T1, None, True)], CUSTOMER.schema)
    s = snap(spark, CUSTOMER, [(7, "Ann", None, "Lee", "Road 2")])
    (row,) = D.load_dimension(dim, s, CUSTOMER, T2).collect()
    assert (row.id_sk, row.customer_middle_name, row.customer_address, row.start_date) == (1, None, "Road 2", T2)


def test_null_description_with_moved_parent_makes_version(spark):
    dim = region_state(spark, [(1, 10, 1, "a", T1, None, True)])
    s = snap(spark, REGION, [(10, 2, None)])
    out = D.load_dimension(dim, s, REGION, T2, country_dim(spark)).collect()
    rows = {(r.id_sk == 1, r.country_id_sk, r.region_desc, r.active_flag) for r in out}
    assert rows == {(True, 1, "a", False), (False, 2, None, True)}


def test_changed_description_with_unknown_parent_overwrites_with_null(spark):
    dim = region_state(spark, [(1, 10, 1, "a", T1, None, True)])
    s = snap(spark, REGION, [(10, 99, "a2")])
    (row,) = D.load_dimension(dim, s, REGION, T2, country_dim(spark)).collect()
    assert (row.id_sk, row.country_id_sk, row.region_desc, row.start_date) == (1, None, "a2", T2)


def test_closed_rows_never_change_and_returning_member_gets_new_key(spark):
    dim = spark.createDataFrame([(5, 1, "North", T1, T2, False)], COUNTRY.schema)
    out = D.load_dimension(dim, snap(spark, COUNTRY, [(1, "North")]), COUNTRY, T2).collect()
    closed = [r for r in out if not r.active_flag]
    opened = [r for r in out if r.active_flag]
    assert [(r.id_sk, r.close_date) for r in closed] == [(5, T2)]
    assert len(opened) == 1 and opened[0].id_sk > 5 and opened[0].start_date == T2


def landing_df(spark, spec, rows):
    return spark.createDataFrame([(*r, T1) for r in rows], spec.landing_schema)


def test_null_id_fails_the_stage(spark, work):
    with pytest.raises(JOB_FAILED):
        stage_export(spark, landing_df(spark, COUNTRY, [(None, "x")]), COUNTRY, T1, f"{work}/stg")


def test_conflicting_rows_fail_and_exact_repeats_pass(spark, work):
    ok = stage_export(spark, landing_df(spark, COUNTRY, [(1, "x"), (1, "x")]), COUNTRY, T1, f"{work}/a")
    assert ok.count() == 1
    with pytest.raises(JOB_FAILED):
        stage_export(spark, landing_df(spark, COUNTRY, [(1, "x"), (1, "y")]), COUNTRY, T1, f"{work}/b")
    null_vs_value = landing_df(spark, COUNTRY, [(1, "x"), (1, None)])
    with pytest.raises(JOB_FAILED):
        stage_export(spark, null_vs_value, COUNTRY, T1, f"{work}/c")


def test_rows_that_differ_only_in_where_a_null_stands_conflict(spark):
    spec = CUSTOMER
    names = [c for c in spec.snapshot_columns if c != "id"]
    kind = ", ".join(["id long", *[f"{c} string" for c in names]])
    one, other = ["x", None, *["y"] * (len(names) - 2)], [None, "x", *["y"] * (len(names) - 2)]
    assert deduplicate_by_id(spark.createDataFrame([(1, *one), (1, *one), (2, *other)], kind), spec).count() == 2
    with pytest.raises(Exception, match="different rows share id 1"):
        deduplicate_by_id(spark.createDataFrame([(1, *one), (1, *other)], kind), spec).collect()


def test_length_limits_count_characters(spark, work):
    fits = "é" * 256
    assert stage_export(spark, landing_df(spark, COUNTRY, [(1, fits)]), COUNTRY, T1, f"{work}/a").count() == 1
    with pytest.raises(JOB_FAILED):
        stage_export(spark, landing_df(spark, COUNTRY, [(1, "x" * 257)]), COUNTRY, T1, f"{work}/b").count()
    wide = stage_export(spark, landing_df(spark, CATEGORY, [(1, "x" * 1024)]), CATEGORY, T1, f"{work}/c")
    assert wide.count() == 1
    with pytest.raises(JOB_FAILED):
        stage_export(spark, landing_df(spark, CATEGORY, [(1, "x" * 1025)]), CATEGORY, T1, f"{work}/d")


def _replace(state, rows):
    return state.join(rows.select("id_sk"), "id_sk", "left_anti").unionByName(rows)


def test_step_by_step_equals_one_join(spark, data_dir):
    """Close, overwrite, insert, expire and successor steps applied one at a
    time give the same dimension as the single-join loader."""
    spec = dimension_spec("store")
    r = last_run(spark, f"{data_dir}/odd", "store")
    one_join = D.load_dimension(r.before, r.snapshot, spec, r.ts, r.parent)

    state = D.close_missing(r.before, r.snapshot, spec, r.ts)
    state = _replace(state, D.scd1_with_parent(state, r.snapshot, spec, r.parent, r.ts))
    state = state.unionByName(D.insert_new_members(state, r.snapshot, spec, r.ts, r.parent))
    successors = D.scd2_insert_version(state, r.snapshot, spec, r.parent, r.ts)
    state = _replace(state, D.scd2_expire(state, r.snapshot, spec, r.parent, r.ts)).unionByName(successors)

    def rows(df):
        return [x.asDict() for x in df.collect()]

    parents = {"region": rows(r.parent)}
    a = key_free(rows(one_join), parents, "region", "region_id_sk", ["store_desc"])
    b = key_free(rows(state), parents, "region", "region_id_sk", ["store_desc"])
    assert a == b
    keys = [x.id_sk for x in state.select("id_sk").collect()]
    assert len(keys) == len(set(keys))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    spec = dimension_spec("store")
    r = last_run(spark, f"{data_dir}/odd", "store")
    a = D.load_dimension(r.before, r.snapshot, spec, r.ts, r.parent).drop("id_sk")
    b = D.load_dimension(
        r.before.repartition(3), r.snapshot.repartition(5), spec, r.ts, r.parent.coalesce(1)
    ).drop("id_sk")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
