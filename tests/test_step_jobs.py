"""Single steps, hierarchy loads and corrections against the row-by-row model."""

from __future__ import annotations

from collections import Counter

import pytest
from landing_rows import T1, T2
from model import Model, export_times
from test_replay_model import TABLES, read_landing

from starloom.operators.keys import parent_lookup_inner, parent_lookup_left
from starloom.plans import dimension_jobs
from starloom.plans.context import warehouse
from starloom.plans.warehouse import TARGET_TABLES, changed_exports, replay
from starloom.sources.landing import ExportFrames, Landing
from starloom.specs import DIMENSIONS, LOCATION_HIERARCHY, PRODUCT_HIERARCHY, RETAIL, SOURCE_SPECS, dimension_spec


@pytest.fixture(scope="module")
def case(spark, data_dir):
    """The folder, the model after all runs, and what each dimension held after each run."""
    folder = f"{data_dir}/sf0.001"
    landing = read_landing(folder)
    m, sizes = Model(landing), {}
    for ts in export_times(landing, TABLES):
        m.run(ts, sales=False)
        for s in DIMENSIONS:
            rows = m.dims[s.name]
            sizes[s.name, ts] = (
                len(rows), len(m.active(s.name)), sum(r["close_date"] == ts for r in rows), sum(r["start_date"] == ts for r in rows),
                sum(r.get(s.parent_sk) is not None for r in rows) if s.parent else 0,
            )
    return folder, m, sizes


@pytest.mark.parametrize(("job", "name"), [(dimension_jobs.scd1_overwrite, "country"), (dimension_jobs.scd1_multi_attribute, "customer")])
def test_rows_rewritten_in_place(spark, case, job, name):
    folder, m, sizes = case
    spec, ts = dimension_spec(name), max(t for _, t in sizes)
    expected = Counter(
        (r["source_id"], *[r[a] for a in spec.attributes], ts, None, True) for r in m.dims[name] if r["start_date"] == ts and r["opened"] < ts
    )
    assert Counter(tuple(r)[1:] for r in job(spark, folder).collect()) == expected and expected


@pytest.mark.parametrize(
    ("job", "levels"), [(dimension_jobs.location_hierarchy_load, LOCATION_HIERARCHY), (dimension_jobs.product_hierarchy_load, PRODUCT_HIERARCHY)]
)
def test_hierarchy_sizes_after_every_run(spark, case, job, levels):
    folder, _, sizes = case
    got = {(r.level, r.run_ts): tuple(r)[2:] for r in job(spark, folder).collect()}
    assert got == {k: v[:4] for k, v in sizes.items() if k[0] in levels}


def test_first_load(spark, case):
    folder, _, sizes = case
    first = min(ts for _, ts in sizes)
    got = {r.dimension: (r.rows, r.rows_with_parent, r.distinct_sk) for r in dimension_jobs.dimension_first_load(spark, folder).collect()}
    assert got == {s.name: (sizes[s.name, first][0], sizes[s.name, first][4], sizes[s.name, first][0]) for s in DIMENSIONS}


def test_parent_lookups(spark):
    parents = spark.createDataFrame([(1, 10, "a", T1, T2, False), (2, 10, "a", T2, None, True), (3, 11, "b", T1, T2, False)], dimension_spec("country").schema)
    children = spark.createDataFrame([(5, 10), (6, 11), (7, None), (8, 99)], "id long, country_id long")
    both = {how: {(r.id, r.key) for r in how(children, parents, "country_id", "key").collect()} for how in (parent_lookup_left, parent_lookup_inner)}
    assert both[parent_lookup_inner] == {(5, 2)}
    assert both[parent_lookup_left] == {(5, 2), (6, None), (7, None), (8, None)}


def test_a_corrected_export_is_noticed_and_takes_its_old_place(spark, case, work):
    folder, _, _ = case
    land = Landing(spark, folder)
    times = land.export_times(["sales"])
    names = [s.name for s in RETAIL.entities()]
    # Made-up mistakes: a store and some sales are missing from the middle export.
    wrong = {n: land.source(n) for n in names}
    middle = f"export_ts = timestamp_ntz'{times[1]}'"
    wrong["store"] = wrong["store"].where(f"not ({middle} and id = 100)")
    wrong["sales"] = wrong["sales"].where(f"not ({middle} and id % 3 = 0)")
    runs = replay(spark, ExportFrames(spark, wrong), work).runs
    assert changed_exports(land, runs, RETAIL) == times[1:2]
    corrected = replay(spark, land, work, reload_changed=True)
    assert [r.export_ts for r in corrected.runs] == times and corrected.runs[0].seq == 1
    full = warehouse(spark, folder)
    for name in TARGET_TABLES:
        assert sorted(map(repr, corrected.state[name].collect())) == sorted(map(repr, full.state[name].collect())), name
    assert changed_exports(land, corrected.runs, RETAIL) == []


def test_a_value_that_moved_to_an_empty_column_is_a_correction(spark, work):
    # Made-up customers; the second one's only name first stood in the wrong column.
    star = RETAIL.part(["customer"], False)
    schema = SOURCE_SPECS["customer"].landing_schema

    def exports(*second):
        return ExportFrames(spark, {"customer": spark.createDataFrame([(1, "Ann", None, "Lee", "1 Elm", T1), (2, *second, "2 Elm", T1)] * 2, schema)})

    runs = replay(spark, exports("Kim", None, None), work, star=star).runs
    assert changed_exports(exports("Kim", None, None), runs, star) == []
    assert changed_exports(exports(None, None, "Kim"), runs, star) == [T1]
