"""Surrogate keys, bucket sizing and hierarchy splitting."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.operators.keys import assign_surrogate_keys, merged_key
from starloom.plans.store import bucket_count, grown
from starloom.specs import DIMENSIONS, RETAIL, DimensionSpec, Star


@settings(max_examples=8, deadline=None)
@given(
    new_ids=st.sets(st.integers(min_value=-(2**40), max_value=2**40), max_size=60),
    existing=st.lists(st.integers(min_value=1, max_value=10**6), max_size=20),
    buckets=st.integers(min_value=1, max_value=7),
)
def test_keys_unique_above_existing_and_deterministic(spark, new_ids, existing, buckets):
    rows = spark.createDataFrame([(i,) for i in sorted(new_ids)], "source_id bigint")
    old = spark.createDataFrame([(k,) for k in existing], "id_sk bigint")

    def keys(df):
        out = assign_surrogate_keys(df, old, order=["source_id"], bucket_by=["source_id"], buckets=buckets)
        return {r.source_id: r.id_sk for r in out.collect()}

    first = keys(rows)
    assert set(first) == new_ids
    assert len(set(first.values())) == len(first)
    assert all(k > max(existing, default=0) for k in first.values())
    assert keys(rows.repartition(3)) == first


def test_merged_keys_are_unique_and_above_existing(spark):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, id + 1, null) id_sk", "id").repartition(7)
    got = rows.withColumn("id_sk", merged_key(rows)).collect()
    assert all(r.id_sk == r.id + 1 for r in got if r.id % 3 == 0)
    assert len({r.id_sk for r in got}) == 1000 and all(r.id_sk > 1000 for r in got if r.id % 3)


def test_load_order_follows_the_declared_parents():
    chains = [["category", "subcategory", "product"], ["country", "region", "store"], ["customer"]]
    assert sorted(RETAIL.chains()) == sorted(Star(DIMENSIONS[::-1]).chains()) == chains
    assert Star(DIMENSIONS[::-1]).ancestors("store") == ["country", "region"]
    ring = (DimensionSpec("a", (), parent="b"), DimensionSpec("b", (), parent="a"))
    for bad in (ring, ring[:1], DIMENSIONS[:1] * 2):
        with pytest.raises(ValueError):
            Star(bad)


def test_bucket_counts_follow_the_rows():
    assert [bucket_count(n) for n in (0, 9_999, 35_000, 900_000, 50_000_000)] == [1, 1, 3, 8, 50]
    assert [grown(3, n, 100) for n in (0, 300, 301, 5000)] == [3, 3, 6, 96]
