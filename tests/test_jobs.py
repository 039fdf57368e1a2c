"""Whole-store jobs: publishing, rerun and fixpoint laws, change log, mappings."""

from __future__ import annotations

from keymend.plans import queries as q
from keymend.plans.jobs import repair_to_fixpoint
from keymend.sources.snapshot import latest_snapshot, read_snapshot, stopped_attempts
from keymend.sources.store import STORE_TABLES, read_store
from tests.conftest import data_dir


def by_table(df, key="table_name"):
    return {r[key]: r for r in df.collect()}


def test_publish_then_read_back(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    summary = by_table(q.repair_store(spark, folder, target=f"{scratch}/store"))
    run = latest_snapshot(spark, f"{scratch}/store")
    tables = read_snapshot(spark, f"{scratch}/store", STORE_TABLES, run)
    for name in STORE_TABLES:
        assert tables[name].count() == summary[name]["rows_after"]
    assert stopped_attempts(spark, f"{scratch}/store") == []
    source = read_store(spark, folder)
    for name in STORE_TABLES:
        assert tables[name].columns == source[name].columns


def test_rerun_starts_from_first_output(spark, scratch):
    folder = f"{data_dir()}/odd"
    first = by_table(q.repair_store(spark, folder, target=f"{scratch}/a"))
    second = by_table(q.repair_rerun(spark, folder, target=f"{scratch}/b"))
    for name in STORE_TABLES:
        assert second[name]["rows_before"] == first[name]["rows_after"]


def test_fixpoint_laws(spark, scratch):
    tables = read_store(spark, f"{data_dir()}/odd")
    _, rounds = repair_to_fixpoint(tables, f"{scratch}/fix")
    rows = rounds.collect()
    n = max(r["round"] for r in rows)
    per = {(r["round"], r["table_name"]): r for r in rows}
    assert len(rows) == n * len(STORE_TABLES)
    for k in range(1, n):
        for t in STORE_TABLES:
            assert per[(k + 1, t)]["rows_before"] == per[(k, t)]["rows_after"]
    for t in STORE_TABLES:
        assert per[(n, t)]["rows_changed"] == 0 and per[(n, t)]["rows_deleted"] == 0
    published = read_snapshot(spark, f"{scratch}/fix", STORE_TABLES)
    for t in STORE_TABLES:
        assert published[t].count() == per[(n, t)]["rows_after"]


def test_change_log_agrees_with_summary(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    log = q.repair_change_log(spark, folder)
    deletes = by_table(log.where("change = 'delete'").groupBy("table_name").count())
    summary = by_table(q.repair_store(spark, folder, target=f"{scratch}/s"))
    for name in STORE_TABLES:
        n = deletes[name]["count"] if name in deletes else 0
        assert n == summary[name]["rows_deleted"]


def test_mappings_replace_earlier_run(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    first = by_table(q.repair_mappings(spark, folder, database="km_review", location=f"{scratch}/m"), "mapping_name")
    again = by_table(q.repair_mappings(spark, folder, database="km_review", location=f"{scratch}/m"), "mapping_name")
    assert {k: v["n_rows"] for k, v in first.items()} == {k: v["n_rows"] for k, v in again.items()}
    assert spark.table("km_review.value_duplicates").count() == first["value_duplicates"]["n_rows"]


def test_touched_summary_equals_whole_table_summary(spark):
    from keymend.plans.repair import RepairPlan, plan_summary, summary

    for dataset in ("sf0.001", "odd"):
        tables = read_store(spark, f"{data_dir()}/{dataset}")
        plan = RepairPlan(tables)
        final = plan.final_tables()
        fast = sorted(tuple(r) for r in plan_summary(plan, final).collect())
        whole = sorted(tuple(r) for r in summary(tables, final).collect())
        assert fast == whole


def test_command_line_log_and_check(spark, scratch):
    from keymend.__main__ import main
    from keymend.plans.jobs import change_log
    from keymend.plans.repair import RepairPlan

    folder = f"{data_dir()}/sf0.001"
    assert main(["log", folder, f"{scratch}/log"]) == 0
    written = spark.read.parquet(f"{scratch}/log").count()
    assert written == change_log(RepairPlan(read_store(spark, folder))).count()
    assert main(["check", folder]) == 0
