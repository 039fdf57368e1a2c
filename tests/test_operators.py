"""Operator properties: NOT IN against a brute-force SQL rule, remaps, duplicates."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keymend.operators import (
    change_counts,
    delete_matching,
    find_duplicates,
    not_in,
    remap_column,
    split_collisions,
)

VALUE = st.one_of(st.none(), st.integers(min_value=0, max_value=2))


def sql_not_in(left_row, right_rows):
    """TRUE, FALSE or None (unknown) for ``left_row NOT IN right_rows``."""
    if not right_rows:
        return True
    result = True
    for r in right_rows:
        diff = False
        unknown = False
        for a, b in zip(left_row, r):
            if a is None or b is None:
                unknown = True
            elif a != b:
                diff = True
        if not diff:
            if unknown:
                result = None if result is not False else False
            else:
                return False
    return result


def frame(spark, rows, k, prefix):
    schema = ", ".join(f"{prefix}{i} bigint" for i in range(k))
    return spark.createDataFrame(rows, f"rid bigint, {schema}" if prefix == "l" else schema)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    k=st.integers(min_value=1, max_value=3),
    data=st.data(),
)
def test_not_in_matches_sql(spark, k, data):
    row = st.tuples(*[VALUE] * k)
    left = data.draw(st.lists(row, min_size=0, max_size=6))
    right = data.draw(st.lists(row, min_size=0, max_size=5))
    ldf = frame(spark, [(i, *r) for i, r in enumerate(left)], k, "l")
    rdf = frame(spark, right, k, "r")
    lcols = [f"l{i}" for i in range(k)]
    rcols = [f"r{i}" for i in range(k)]
    expected = {i: sql_not_in(r, right) for i, r in enumerate(left)}
    kept = sorted(r["rid"] for r in not_in(ldf, rdf, lcols, rcols).collect())
    assert kept == sorted(i for i, v in expected.items() if v is True)
    flagged = {r["rid"]: r["ok"] for r in not_in(ldf, rdf, lcols, rcols, flag="ok").collect()}
    assert flagged == {i: v is True for i, v in expected.items()}


def test_not_in_every_pattern(spark):
    values = [None, 1, 2]
    left = [(i, *r) for i, r in enumerate(itertools.product(values, repeat=2))]
    right = [(1, None), (None, 2), (2, 2)]
    ldf = frame(spark, left, 2, "l")
    rdf = frame(spark, right, 2, "r")
    got = sorted(r["rid"] for r in not_in(ldf, rdf, ["l0", "l1"], ["r0", "r1"]).collect())
    want = sorted(r[0] for r in left if sql_not_in(r[1:], right) is True)
    assert got == want


def test_remap_keeps_rows_and_sets_null(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, 11, "b"), (3, None, "c"), (4, 12, "d")],
                               "id bigint, ref bigint, note string")
    mapping = spark.createDataFrame([(10, 100), (12, None)], "after_id bigint, before_id bigint")
    out = sorted(tuple(r) for r in remap_column(df, "ref", mapping).collect())
    assert out == [(1, 100, "a"), (2, 11, "b"), (3, None, "c"), (4, None, "d")]
    assert remap_column(df, "ref", mapping).columns == df.columns


def test_find_duplicates_null_keys(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "x"), (4, "x"), (5, "x"), (6, "y")],
                               "id bigint, k string")
    grouped = sorted(find_duplicates(df, ["k"], null_keys=True).collect(), key=lambda r: str(r["k"]))
    assert [tuple(r) for r in grouped] == [(None, 1, 2), ("x", 3, 5)]
    assert [tuple(r) for r in find_duplicates(df, ["k"], null_keys=False).collect()] == [("x", 3, 5)]


def test_delete_keeps_null_ids(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "id bigint")
    ids = spark.createDataFrame([(1,)], "x bigint")
    out = sorted((r["id"] is None, r["id"] or 0) for r in delete_matching(df, "id", ids, "x").collect())
    assert out == [(False, 3), (True, 0)]


@pytest.mark.parametrize(
    "before,after,changed",
    [
        ([(1, "a"), (1, "a"), (2, None)], [(1, "a"), (1, "b"), (2, None)], 1),
        ([(1, "a")], [(1, "a"), (1, "a")], 1),
        ([(1, None)], [(1, None)], 0),
    ],
)
def test_change_counts_multiset(spark, before, after, changed):
    b = spark.createDataFrame(before, "id bigint, v string")
    a = spark.createDataFrame(after, "id bigint, v string")
    row = change_counts(b, a, "t").first()
    assert row["rows_changed"] == changed
    assert row["rows_deleted"] == len(before) - len(after)


def test_utc_month_ignores_session_zone(spark):
    from keymend.functions import utc_month

    df = spark.createDataFrame([("2024-02-29 23:30:00",)], "t string").select(
        F.to_timestamp("t").alias("ts")
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = df.select(F.to_utc_timestamp("ts", "America/New_York").alias("ts"))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        expected = ts.select(F.trunc(F.to_date("ts"), "month")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert ts.select(utc_month("ts")).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("nulls", [[], [(7, 10, None)], [(8, None, 5)], [(9, None, None)], [(7, 10, None), (8, None, 5)]])
def test_new_keys_are_taken_or_free_by_sql_rules(spark, nulls):
    held = [(1, 10, 1), (2, 10, 2), (3, 10, 2), (4, 11, 3), (5, 12, 1)]
    due = [(20, 30, 1), (21, 30, 2), (22, 30, 3), (23, 31, 3), (24, 31, None), (25, 32, 5), (26, 32, 1)]
    table = held + nulls + due
    originals = {30: 10, 31: 11, 32: 13}
    df = spark.createDataFrame(table, "id bigint, kind bigint, number bigint")
    mapping = spark.createDataFrame(list(originals.items()), "after_id bigint, before_id bigint")
    found = {r["id"]: (r["mapped"], r["holder_id"], r["n_holders"], r["free"])
             for r in split_collisions(df, "id", "kind", mapping, ["number"]).collect()}
    expected = {}
    for i, kind, number in due:
        holders = [r[0] for r in table if r[1:] == (originals[kind], number) and number is not None]
        free = sql_not_in((originals[kind], number), [r[1:] for r in table]) is True
        expected[i] = (originals[kind], min(holders, default=None), len(holders), free)
    assert found == expected
