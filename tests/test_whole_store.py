"""Merging all copies, and what the whole-store jobs promise, on small hand-worked stores."""

from __future__ import annotations

import os

import pytest

from keymend.plans import checks, content, dry_run, jobs, merge, queries, repair
from keymend.plans.publish import remembered
from keymend.sources.snapshot import latest_snapshot, read_snapshot
from keymend.sources.store import STORE_TABLES
from tests.fixtures import SCHEMAS, frames, small_store_rows

LINK = "root_prop_id bigint, contained_in bigint, prop_index bigint, key_prop_id bigint, value_prop_id bigint"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark):
    """Made up for the test: a class stored five times, a text three times, and all that hangs on them."""
    made = {
        "prop_class": [(i, "java.lang.String", "s", 1) for i in (1, 11, 12, 13, 14)] + [(2, "java.lang.Long", "l", 2), (3, None, None, 3), (4, None, None, 3)],
        "prop_string_value": [
            (20, "Ann", "ANN", 7), (21, "Ann", "ann", 7), (22, "Ann", "Ann", 7), (23, "Ann", "Ann", 8), (24, None, "X", 9), (25, None, None, 9), (26, "ann", "Ann", 7)],
        "prop_value": [
            (30, 1, 3, 20), (31, 11, 3, 21), (32, 14, 3, 22), (33, 12, 3, 23), (34, 2, 1, 21), (35, 13, 3, None), (36, 1, 3, None), (37, 12, 3, 25), (38, 1, 3, 24)],
        "prop_unique_ctx": [(40, 0, 30, 34, 33, 900), (41, 0, 31, 34, 33, 901), (42, 0, 32, 34, 33, None), (43, 0, 35, 34, 33, 902), (44, 0, None, 34, 33, 903), (45, 0, None, 34, 33, 904)],
        "audit_app": [(50, 0, 31, 1, 801), (51, 0, 32, 1, 802), (52, 0, 33, 1, 803), (53, 0, None, 1, 804), (54, 0, None, 1, 805)],
        "audit_entry": [(60, 51, 32), (60, 51, 32), (61, 50, 37), (62, None, None), (63, 52, 34)],
    }
    tables = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in made.items()}
    return tables | {"prop_link": spark.createDataFrame([(900, 0, 0, 32, 31), (900, 0, 1, 33, 37), (900, 0, 1, 33, 37)], LINK)}


def test_all_copies_merge_in_one_run(spark, store, scratch):
    _, summary = merge.merge_all_copies(store, scratch)
    merged = read_snapshot(spark, scratch, STORE_TABLES)
    assert rows(merged["prop_class"].select("id")) == [(1,), (2,), (3,), (4,)]
    assert rows(merged["prop_string_value"].select("id", "string_end_lower")) == [(20, "ann"), (23, "ann"), (24, "x"), (26, "ann")]
    assert rows(merged["prop_value"]) == [(30, 1, 3, 20), (33, 1, 3, 23), (34, 2, 1, 21), (35, 1, 3, None), (36, 1, 3, None), (37, 1, 3, 24)]
    assert rows(merged["prop_unique_ctx"].select("id", "value1_prop_id")) == [(40, 30), (43, 35), (44, None), (45, None)]
    assert rows(merged["prop_link"]) == [(900, 0, 0, 30, 30), (900, 0, 1, 33, 37), (900, 0, 1, 33, 37)]
    assert rows(merged["audit_app"].select("id", "app_name_id")) == [(50, 30), (52, 33), (53, None), (54, None)]
    assert rows(merged["audit_entry"]) == [(60, 50, 30), (60, 50, 30), (61, 50, 37), (62, None, None), (63, 52, 34)]
    assert rows(summary) == rows(spark.createDataFrame([
        ("prop_class", 8, 4, 0, 4), ("prop_string_value", 7, 4, 4, 3), ("prop_value", 9, 6, 3, 3), ("prop_unique_ctx", 6, 4, 0, 2),
        ("prop_link", 3, 3, 1, 0), ("audit_app", 5, 4, 1, 1), ("audit_entry", 5, 5, 2, 0)], summary.schema))
    assert checks.check_references(merged).isEmpty()
    _, again = merge.merge_all_copies(merged, scratch)
    assert again.where("rows_changed > 0 or rows_deleted > 0").isEmpty()


def test_runs_leave_no_intermediate_files(spark, scratch):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    tables = frames(spark, small_store_rows())
    repair.repair_store(tables, f"{scratch}/a")
    merge.merge_all_copies(tables, f"{scratch}/b")
    assert set(os.listdir(folder)) == before


def test_repair_reads_the_audit_log_twice(spark, scratch):
    tables = frames(spark, small_store_rows())
    log = tables["audit_entry"].union(tables["audit_entry"].where("id > 100"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tables["audit_entry"] = log.mapInArrow(counted, log.schema)
    repair.repair_store(tables, scratch)
    assert 0 < read.value <= 2 * 4


def test_repeated_repair_publishes_no_broken_store(spark, scratch):
    broken = small_store_rows()
    broken["prop_class"] = broken["prop_class"][:2]  # nothing is stored twice, so nothing changes
    broken["prop_string_value"] = [(12, "blue", "blue", 1)]
    broken["prop_value"] = [(101, 4, 3, 12), (102, 4, 3, 12)]
    with pytest.raises(repair.RepairFailed):
        jobs.repair_to_fixpoint(frames(spark, broken), scratch)
    assert latest_snapshot(spark, scratch) is None


def test_steps_need_only_their_tables(spark, scratch):
    tables = frames(spark, small_store_rows())
    for name in ("prop_class", "prop_string_value"):
        tables[name].write.parquet(f"{scratch}/{name}.parquet")
    assert queries.class_duplicates(spark, scratch).count() == 1
    assert rows(queries.residual_duplicates(spark, scratch).select("key_text", "n_rows")) == [("Blue Folder", 2)]
    with pytest.raises(Exception, match="prop_value"):
        queries.value_duplicates(spark, scratch)


def test_monthly_entries_ignore_broken_contexts(spark, scratch):
    made = frames(spark, small_store_rows())
    made["prop_unique_ctx"] = made["prop_unique_ctx"].union(made["prop_unique_ctx"])
    made["audit_entry"] = made["audit_entry"].selectExpr("*", "timestamp '2024-03-05 10:00:00' as audit_time")
    for name, df in made.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    got = queries.audit_app_monthly_entries(spark, scratch).select("audit_app_id", "n_entries")
    assert rows(got) == [(61, 2), (62, 2)]


@pytest.fixture()
def keyed(spark):
    """The small store with property-map entries that have their own key."""
    tables = frames(spark, small_store_rows())
    return tables | {"prop_link": spark.createDataFrame([(1, 0, 0, 201, 202), (1, 0, 0, 201, 202), (2, 0, 0, 106, 999)], LINK)}


def test_content_is_kept_or_lost(spark, keyed):
    got = {r["column_name"]: tuple(r)[2:] for r in content.content_check(keyed).collect()}
    assert got == {
        "value1_prop_id": (5, 4, 1, 0),  # context 505 keeps pointing at deleted copies
        "value2_prop_id": (5, 4, 1, 0), "value3_prop_id": (5, 3, 2, 0),  # and 502 in its last slot
        "key_prop_id": (2, 2, 0, 0), "value_prop_id": (2, 2, 0, 0),  # 999 never said anything
        "audit_app_id": (4, 4, 0, 0), "audit_user_id": (4, 4, 0, 0)}


def test_changed_content_is_noticed(spark, keyed):
    after = repair.repair(remembered(keyed)).tables
    after["prop_string_value"] = after["prop_string_value"].replace("text 13", "Text 13", ["string_value"])
    got = {r["column_name"]: r["n_changed"] for r in content.compare_content(keyed, after).collect()}
    assert got["audit_user_id"] == 2 and got["value1_prop_id"] == 0 and got["value2_prop_id"] == 2


def test_dry_run_counts_every_step(spark, keyed, scratch):
    plan = {r["step"]: r for r in dry_run.dry_run(keyed).collect()}
    assert {s: r["n_rows"] for s, r in plan.items()} == {
        "class_duplicates": 1, "string_duplicates": 1, "value_duplicates": 4, "value_movable": 1, "context_lookup": 5, "context_collisions": 1,
        "audit_app_duplicates": 2, "string_lowercase": 1, "value_string_remap": 1, "value_class_remap": 1, "context_remap_slot1": 3,
        "context_remap_slot2": 2, "context_remap_slot3": 2, "link_key_remap": 2, "link_value_remap": 2, "audit_entry_app_remap": 3,
        "audit_entry_user_remap": 1, "class_delete": 1, "audit_app_delete": 2, "value_delete": 4}
    assert {s for s, r in plan.items() if r["join_strategy"] is None} == {"class_duplicates", "string_duplicates"}
    assert "Join" in plan["value_delete"]["join_strategy"]
