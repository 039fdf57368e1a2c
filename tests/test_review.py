"""Views for planning a repair, on small rows made up for the tests, and the change set's law."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from keymend.plans import queries as q
from keymend.plans import review
from keymend.plans.jobs import ROW_KEYS
from keymend.sources.store import STORE_TABLES, read_store
from tests.conftest import data_dir


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_fanout_counts_a_row_once_and_repeated_rows_each_time(spark):
    tables = {
        "prop_unique_ctx": spark.createDataFrame([(7, 7, 8), (9, 7, None)], "value1_prop_id long, value2_prop_id long, value3_prop_id long"),
        "prop_link": spark.createDataFrame([(7, 8), (7, 8), (5, 5)], "key_prop_id long, value_prop_id long"),
        "audit_app": spark.createDataFrame([(8,)], "app_name_id long"),
        "audit_entry": spark.createDataFrame([(7,), (None,), (7,)], "audit_user_id long"),
    }
    assert rows(review.reference_fanout(tables)) == Counter([(7, 2, 2, 0, 2), (8, 1, 2, 1, 0), (9, 1, 0, 0, 0), (5, 0, 1, 0, 0)])


def test_generations_are_numbered_by_id(spark):
    classes = spark.createDataFrame(
        [(4, "a"), (-9, "a"), (2**62, "a"), (30, "a"), (1, "b"), (2, "b"), (5, None), (6, None), (7, None)], "id long, java_class_name string")
    strings = spark.createDataFrame(
        [*[(i, None, 1) for i in range(3)], *[(i, "A", 2) for i in range(10, 1010)], (5, "a", 2), (6, "A", 3)],
        "id long, string_value string, string_crc long")
    found = {(r["table_name"], r["id"]): (r["key_text"], r["key_crc"], r["generation"], r["merged_in_round"])
             for r in review.copy_generations(classes, strings).collect()}
    want = {("prop_class", i): ("a", None, g, m) for i, g, m in [(-9, 1, None), (4, 2, 3), (30, 3, 2), (2**62, 4, 1)]}
    want |= {("prop_string_value", i): (None, 1, i + 1, 1 if i == 2 else None) for i in range(3)}
    want |= {("prop_string_value", i): ("A", 2, i - 9, 1 if i == 1009 else None) for i in range(10, 1010)}
    assert found == want


def test_timeline_counts_entries_and_new_copies(spark):
    def at(day, hour):
        return datetime(2024, 5, day, hour, tzinfo=UTC)

    entries = spark.createDataFrame(
        [(1, 50, 20, at(1, 23)), (1, 50, 20, at(1, 23)), (2, 60, 20, at(2, 0)), (3, 50, 21, at(2, 5)), (4, 60, None, at(3, 1)), (5, 60, 50, at(3, 2))],
        "id long, audit_app_id long, audit_user_id long, audit_time timestamp")
    values = spark.createDataFrame([(21, 20), (50, 49), (99, 98)], "after_problem_id long, before_problem_id long")
    apps = spark.createDataFrame([(50, None)], "after_problem_aa_id long, before_problem_aa_id long")
    assert rows(review.fault_timeline(entries, values, apps)) == Counter(
        [(date(2024, 5, 1), 1, 1, 1), (date(2024, 5, 2), 2, 1, 1), (date(2024, 5, 3), 2, 1, 1)])


def test_entries_of_colliding_contexts(spark):
    contexts = spark.createDataFrame([(1, 100), (2, 200), (3, None), (4, 400), (5, None)], "id long, prop1_id long")
    collisions = spark.createDataFrame([(2, 1), (2, 4), (3, 1), (4, 5)], "after_problem_id long, before_problem_id long")
    links = spark.createDataFrame(
        [(200, 9, 0, 11, 12), (200, 9, 0, 11, 12), (200, 9, 1, 11, 13), (100, 8, 5, 11, 12), (400, 7, 0, 11, 13)],
        "root_prop_id long, contained_in long, prop_index long, key_prop_id long, value_prop_id long")
    assert rows(review.colliding_context_entries(contexts, collisions, links)) == Counter([
        (2, 9, 0, 200, 11, 12, 1, True), (2, 9, 1, 200, 11, 13, 1, False), (4, 7, 0, 400, 11, 13, 5, False)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_applying_the_change_set_repairs_the_store(spark, scratch, folder):
    source = f"{data_dir()}/{folder}"
    changes = q.repair_change_set(spark, source, scratch).cache()
    assert changes.count() == changes.select("table_name", *dict.fromkeys(k for keys in ROW_KEYS.values() for k in keys)).distinct().count() > 0
    final = q.repaired(spark, source).tables
    for name, table in read_store(spark, source).items():
        keys, cells = ROW_KEYS[name], review.REPAIRED_COLUMNS.get(name, ())
        own = changes.where(F.col("table_name") == name).select(*keys, "action", *[F.col(c).alias(f"new_{c}") for c in cells])
        applied = table.join(own, keys, "left").where("action is null or action = 'update'").select(
            *[F.when(F.col("action").isNull(), F.col(c)).otherwise(F.col(f"new_{c}")).alias(c) if c in cells else F.col(c) for c in table.columns])
        assert applied.exceptAll(final[name]).isEmpty() and final[name].exceptAll(applied).isEmpty(), name
    assert set(STORE_TABLES) >= {r["table_name"] for r in changes.select("table_name").distinct().collect()}
