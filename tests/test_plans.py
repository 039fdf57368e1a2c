"""Physical plans: no Cartesian products, nested loops or Python, and pruned scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from keymend.operators import split_collisions
from keymend.plans import queries as q
from keymend.plans import steps
from keymend.plans.jobs import change_log
from keymend.plans.repair import RepairPlan, plan_summary
from keymend.plans.review import change_set
from keymend.sources.store import read_store
from tests.conftest import data_dir

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "string_lowercase",
        "value_movable",
        "value_delete",
        "context_remap_slot3",
        "link_value_remap",
        "audit_entry_user_remap",
        "check_references",
        "audit_user_resolution",
        "repair_change_log",
        "duplicate_impact",
        "null_key_hazards",
    ],
)
def test_no_banned_operators(spark, name):
    text = plan_text(getattr(q, name)(spark, f"{data_dir()}/sf0.001"))
    for op in BANNED:
        assert op not in text, f"{name} plans {op}"


def _class_step(spark):
    classes = read_store(spark, f"{data_dir()}/sf0.001", ("prop_class",))["prop_class"]
    return steps.class_duplicates(classes)


def test_scans_are_pruned(spark):
    assert "ReadSchema: struct<id:bigint,java_class_name:string>" in plan_text(_class_step(spark))


def test_filter_reaches_scan(spark):
    assert "PushedFilters: [IsNotNull(java_class_name)]" in plan_text(_class_step(spark))


def test_entry_scan_reads_only_used_columns(spark):
    text = plan_text(q.audit_user_resolution(spark, f"{data_dir()}/sf0.001"))
    assert "audit_values_id" not in text


def test_audit_log_is_not_shuffled(spark):
    """The largest table is remapped against broadcast mappings, so it never crosses a shuffle."""
    text = plan_text(q.audit_entry_user_remap(spark, f"{data_dir()}/sf0.001"))
    physical = text.split("\n\n")[0]
    assert "Exchange hashpartitioning" not in physical
    assert physical.count("BroadcastHashJoin") >= 2


def test_changes_are_found_without_comparing_whole_rows(spark):
    """Each rewritten row carries its former values, so columns that never change aren't even read."""
    tables = read_store(spark, f"{data_dir()}/sf0.001")
    plan = RepairPlan(tables)
    for df in (plan_summary(plan, plan.final_tables()), change_log(plan), change_set(plan)):
        text = plan_text(df)
        assert "audit_time" not in text and "audit_values_id" not in text


def test_references_of_a_table_are_fetched_in_one_pass(spark):
    """Two columns of the audit log point at other tables; their broken references take one scan."""
    text = plan_text(q.check_references(spark, f"{data_dir()}/sf0.001"))
    assert text.count("audit_entry.parquet") == 1


def test_new_keys_without_nulls_take_one_outer_join(spark):
    values = spark.createDataFrame([(1, 10, 1), (2, 30, 1), (3, 30, 2)], "id long, kind long, number long")
    mapping = spark.createDataFrame([(30, 10)], "after_id long, before_id long")
    physical = plan_text(split_collisions(values, "id", "kind", mapping, ["number"])).split("\n\n")[0]
    assert physical.count("LeftOuter") == 1 and "LeftAnti" not in physical
