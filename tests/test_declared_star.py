"""A star of other source tables, declared by the caller, follows the same rules."""

from __future__ import annotations

from landing_rows import T1, T2
from pyspark.sql import types as T

from starloom.plans.warehouse import replay
from starloom.sources.landing import ExportFrames
from starloom.specs import DimensionSpec, FactSpec, Star

CLINIC = Star(
    (DimensionSpec("ward", ("ward_name",), parent="house"), DimensionSpec("house", ("house_name",))),
    FactSpec("visit", "visit_fact", measures=(T.StructField("days", T.LongType()),), optional=("ward",)),
)


def test_children_declared_first_follow_their_parents(spark, work):
    # Made-up houses, wards and visits.
    rows = {
        "house": [(1, "North", T1), (2, "South", T1), (2, "South", T2)],
        "ward": [(5, 1, "a", T1), (6, 2, "b", T1), (5, 2, "a", T2), (6, 2, "b2", T2)],
        "visit": [(100, 5, 3, T1), (101, None, 1, T1), (100, 5, 4, T2), (102, 9, 2, T2)],
    }
    frames = {name: spark.createDataFrame(data, CLINIC.spec(name).landing_schema) for name, data in rows.items()}
    state = replay(spark, ExportFrames(spark, frames), work, star=CLINIC).state
    assert set(state) == {"house", "ward", "visit_fact"}
    houses = {r.id_sk: (r.source_id, r.active_flag) for r in state["house"].collect()}
    assert sorted(houses.values()) == [(1, False), (2, True)]
    wards = {r.id_sk: r for r in state["ward"].collect()}
    seen = {(r.source_id, houses[r.house_id_sk][0], r.ward_name, r.start_date, r.close_date) for r in wards.values()}
    assert seen == {(5, 1, "a", T1, T2), (5, 2, "a", T2, None), (6, 2, "b2", T2, None)}
    visits = {r.source_id: r for r in state["visit_fact"].collect()}
    assert wards[visits[100].ward_id_sk].start_date == T2 and visits[100].days == 4
    assert visits[101].ward_id_sk is None and (visits[102].ward_id_sk, visits[102].load_date) == (None, T2)
