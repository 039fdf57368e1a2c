"""The repair on a small hand-traced store, and its edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keymend.plans.checks import ambiguous_originals, check_references
from keymend.plans.jobs import repair_to_fixpoint
from keymend.plans.repair import RepairFailed, RepairPlan, repair, unique_key_violations
from tests.fixtures import SCHEMAS, frames, small_store_rows


def _order(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=_order)


@pytest.fixture()
def store(spark):
    return frames(spark, small_store_rows())


def test_class_and_string_duplicates(store):
    plan = RepairPlan(store)
    assert rows(plan.step("class_duplicates")) == [("java.lang.String", 4, 31)]
    assert rows(plan.step("string_duplicates")) == [("Blue Folder", 12, 40, 7001)]


def test_value_pairs_and_moves(store):
    plan = RepairPlan(store)
    pairs = rows(plan.step("value_duplicates"), "after_problem_id", "before_problem_id")
    assert pairs == [(201, 101), (202, 102), (203, 103), (204, 104)]
    assert rows(plan.step("value_duplicates").where("after_problem_id = 202")) == [(202, 102, 31, 4, 13)]
    assert rows(plan.step("value_movable")) == [(205, 31, 4, 41)]


def test_context_lookup_and_collisions(store):
    plan = RepairPlan(store)
    look = {r[0]: r for r in rows(plan.step("context_lookup"))}
    assert look[501] == (501, 101, 102, 103, None, None, None, 900)
    assert look[502] == (502, 201, 202, 203, 101, 102, 103, 901)
    assert rows(plan.step("context_collisions")) == [(502, 501, 201, 202, 203, 101, 102, 103, 901)]


def test_app_mapping(store):
    plan = RepairPlan(store)
    assert rows(plan.step("audit_app_duplicates")) == [(71, 61), (72, 62)]
    assert rows(plan.step("audit_app_duplicate_count")) == [(2,)]


def test_final_tables(store):
    final = repair(store).tables
    assert rows(final["prop_class"], "id") == [(4,), (6,)]
    strings = dict(rows(final["prop_string_value"], "id", "string_end_lower"))
    assert len(strings) == 7
    assert strings[41] == "draft" and strings[40] == "Blue Folder"
    values = rows(final["prop_value"])
    assert len(values) == 7
    assert (106, 6, 1, 40) in values and (205, 4, 3, 41) in values
    assert rows(final["prop_unique_ctx"], "id", "value1_prop_id", "value2_prop_id", "value3_prop_id") == [
        (501, 101, 102, 103), (502, 101, 102, 203), (503, 101, 104, 103), (504, 101, 205, 103), (505, 201, 202, 204),
    ]
    assert rows(final["prop_link"]) == [(1, 101, 102), (2, 105, 205), (3, 106, 104)]
    assert rows(final["audit_app"], "id") == [(61,), (62,)]
    assert rows(final["audit_entry"]) == [(1, 61, 102), (2, 61, 102), (3, 62, 205), (4, 62, None)]


def test_checks_on_output(store):
    final = repair(store).tables
    assert unique_key_violations(final["prop_value"], final["prop_unique_ctx"]).count() == 0
    dangling = rows(check_references(final, link_key=["id"]), "row_key", "column_name", "missing_id")
    assert dangling == [
        ("502", "value3_prop_id", 203),
        ("505", "value1_prop_id", 201),
        ("505", "value2_prop_id", 202),
        ("505", "value3_prop_id", 204),
    ]


def with_rows(spark, **extra):
    data = small_store_rows()
    for name, added in extra.items():
        data[name] = data[name] + added
    return frames(spark, data)


def test_middle_copy_survives(spark):
    plan = RepairPlan(with_rows(spark, prop_class=[(19, "java.lang.String", "java.lang.String", 5001)]))
    assert rows(plan.step("class_duplicates")) == [("java.lang.String", 4, 31)]
    assert (19,) in rows(plan.step("class_delete"), "id")


def test_partly_mapped_context_breaks_key(spark):
    store = with_rows(spark, prop_unique_ctx=[(506, 0, 101, 205, 103, 904)])
    with pytest.raises(RepairFailed):
        repair(store)


def test_shared_prop1_gives_same_slots(spark):
    data = small_store_rows()
    data["prop_unique_ctx"] = [r if r[0] != 504 else (504, 0, 201, 205, 203, 902) for r in data["prop_unique_ctx"]]
    final = repair(frames(spark, data)).tables
    assert rows(final["prop_unique_ctx"], "id", "value1_prop_id", "value2_prop_id", "value3_prop_id") == [
        (501, 101, 102, 103), (502, 101, 102, 203), (503, 101, 104, 103), (504, 101, 205, 103), (505, 201, 202, 204),
    ]


def test_copied_app_without_original(spark):
    store = with_rows(spark, audit_app=[(73, 0, 202, 1, 805)], audit_entry=[(5, 73, 102)])
    result = repair(store)
    assert (73, None) in rows(result.plan.step("audit_app_duplicates"))
    assert (5, None, 102) in rows(result.tables["audit_entry"])
    assert (73,) not in rows(result.tables["audit_app"], "id")


def test_null_text_duplicates_stop_lowercasing(spark):
    store = with_rows(spark, prop_string_value=[(930, None, "X", 1), (931, None, "X", 1)])
    plan = RepairPlan(store)
    assert (None, 930, 931, 1) in rows(plan.step("string_duplicates"))
    before = rows(store["prop_string_value"])
    assert rows(plan.step("string_lowercase")) == before


def test_null_number_is_neither_merged_nor_moved(spark):
    store = with_rows(spark, prop_value=[(921, 31, 3, None)])
    result = repair(store)
    assert 921 not in [r[0] for r in rows(result.plan.step("value_duplicates"), "after_problem_id")]
    assert 921 not in [r[0] for r in rows(result.plan.step("value_movable"), "after_problem_id")]
    assert (921, 31, 3, None) in rows(result.tables["prop_value"])
    dangling = rows(check_references(result.tables, link_key=["id"]), "row_key", "column_name")
    assert ("921", "actual_type_id") in dangling


def test_null_slot_blocks_remap(spark):
    result = repair(with_rows(spark, prop_unique_ctx=[(507, 0, 201, None, 103, 905)]))
    assert (507, 201, None, 103) in rows(
        result.tables["prop_unique_ctx"], "id", "value1_prop_id", "value2_prop_id", "value3_prop_id"
    )


def test_null_class_names_never_pair(spark):
    plan = RepairPlan(with_rows(spark, prop_class=[(30, None, None, 5), (31, None, None, 5)]))
    assert rows(plan.step("class_duplicates")) == [("java.lang.String", 4, 31)]


def test_two_originals_fail(spark):
    plan = RepairPlan(with_rows(spark, prop_value=[(107, 4, 3, 13)]))
    with pytest.raises(Exception, match="ambiguous original"):
        plan.step("value_duplicates").collect()


def test_case_differs_is_no_duplicate(spark):
    plan = RepairPlan(with_rows(spark, prop_string_value=[(932, "draft", "draft", 7002)]))
    assert rows(plan.step("string_duplicates")) == [("Blue Folder", 12, 40, 7001)]


def test_second_run_changes_nothing(spark):
    first = repair(frames(spark, small_store_rows())).tables
    second = repair(first)
    summary = rows(second.summary(), "table_name", "rows_changed", "rows_deleted")
    assert all(changed == 0 and deleted == 0 for _, changed, deleted in summary)


def test_empty_store(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    final = repair(empty).tables
    for name, df in final.items():
        assert df.count() == 0
        assert df.schema == empty[name].schema


def test_extra_columns_pass_through(spark):
    store = {
        name: df.withColumns({"seen_at": F.to_timestamp(F.lit("2024-05-01 10:00:00")), "src.file": F.lit("x"), "nb": F.lit(1)})
        for name, df in frames(spark, small_store_rows()).items()
    }
    result = repair(store)
    final = result.tables
    assert result.summary().count() == len(store)
    for name, df in final.items():
        assert df.columns == store[name].columns
        assert df.where(F.col("seen_at") != F.to_timestamp(F.lit("2024-05-01 10:00:00"))).count() == 0


def test_failed_repair_publishes_nothing(spark, scratch):
    from keymend.plans.repair import repair_store
    from keymend.sources.snapshot import latest_snapshot

    store = with_rows(spark, prop_unique_ctx=[(506, 0, 101, 205, 103, 904)])
    with pytest.raises(RepairFailed):
        repair_store(store, f"{scratch}/out")
    assert latest_snapshot(spark, f"{scratch}/out") is None


def test_missing_column_stops_repair(spark):
    store = frames(spark, small_store_rows())
    store["prop_value"] = store["prop_value"].drop("long_value")
    with pytest.raises(ValueError, match="long_value"):
        RepairPlan(store)


def test_shuffle_joins_give_the_same_repair(spark):
    """With no broadcasting at all, every join takes its shuffle path; results must not change."""
    expected = {name: rows(df) for name, df in repair(frames(spark, small_store_rows())).tables.items()}
    old_rows = spark.conf.get("keymend.broadcast.maxBytes", None)
    old_auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    try:
        spark.conf.set("keymend.broadcast.maxBytes", "0")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        result = repair(frames(spark, small_store_rows()))
        got = {name: rows(df) for name, df in result.tables.items()}
        summary = rows(result.summary())
    finally:
        if old_rows is None:
            spark.conf.unset("keymend.broadcast.maxBytes")
        else:
            spark.conf.set("keymend.broadcast.maxBytes", old_rows)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_auto)
        if old_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_aqe)
    assert got == expected
    assert ("audit_entry", 4, 4, 3, 0) in summary


def test_null_text_against_no_duplicates_follows_sql(spark):
    """NULL NOT IN (empty set) is TRUE in SQL, so with no duplicated strings a NULL text
    does not block lower-casing its end column."""
    strings = spark.createDataFrame(
        [(1, None, "ABC", 7), (2, "x", "X", 8)], SCHEMAS["prop_string_value"]
    )
    plan = RepairPlan({**frames(spark, small_store_rows()), "prop_string_value": strings})
    assert rows(plan.step("string_duplicates")) == []
    assert rows(plan.step("string_lowercase")) == [(1, None, "abc", 7), (2, "x", "x", 8)]


def test_ambiguous_apps_are_counted_per_original(spark):
    """Two originals with one app each are no ambiguous app; two apps of one original are."""
    store = with_rows(spark, prop_value=[(107, 4, 3, 14)], audit_app=[(63, 0, 107, 1, 806), (64, 0, 104, 1, 807)])
    found = rows(ambiguous_originals(RepairPlan(store)))
    assert found == [("audit_app", 72, 2), ("value", 203, 2)]


def test_fixpoint_takes_a_round_for_each_copy(spark, scratch):
    copies = [(i, "org.example.Tag", "org.example.tag", 5003) for i in range(301, 306)]
    _, summary = repair_to_fixpoint(with_rows(spark, prop_class=copies), f"{scratch}/out")
    classes = rows(summary.where("table_name = 'prop_class'"), "round", "rows_before", "rows_deleted")
    assert classes == [(1, 8, 2), (2, 6, 1), (3, 5, 1), (4, 4, 1), (5, 3, 0)]
