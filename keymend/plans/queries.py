"""Ready-to-run queries over a store folder: ``fn(spark, source) -> DataFrame``.

``source`` is a folder holding the seven tables as ``<name>.parquet``.  Queries that
publish something (snapshots, review tables) write under ``target`` when given, else
under a ``keymend`` folder inside the session's ``spark.checkpoint.dir``, the shared
scratch folder of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keymend.plans import checks, content, dry_run, jobs, merge, reports, review
from keymend.plans.repair import RepairPlan, RepairResult, repair
from keymend.plans.repair import repair_store as repair_store_job
from keymend.sources.extract import extract_store, spark_database
from keymend.sources.snapshot import checkpoint_dir, new_run_id
from keymend.sources.store import StoreOnDemand, load_report, read_store


def scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/keymend/{name}"


def plan_for(spark: SparkSession, source: str) -> RepairPlan:
    """The repair's steps, unchecked; each opens only the tables it needs."""
    return RepairPlan(StoreOnDemand(spark, source))


def repaired(spark: SparkSession, source: str) -> RepairResult:
    """The repaired store, checked for broken unique keys (not published)."""
    return repair(read_store(spark, source), check=True)


def _step(name: str):
    def run(spark: SparkSession, source: str) -> DataFrame:
        return plan_for(spark, source).step(name)

    run.__name__ = name
    run.__doc__ = f"The ``{name}`` step of a repair of the store in ``source``."
    return run


# The repair steps, in order.
class_duplicates = _step("class_duplicates")
string_duplicates = _step("string_duplicates")
string_lowercase = _step("string_lowercase")
value_string_remap = _step("value_string_remap")
value_duplicates = _step("value_duplicates")
value_movable = _step("value_movable")
value_class_remap = _step("value_class_remap")
context_lookup = _step("context_lookup")
context_collisions = _step("context_collisions")
context_remap_slot1 = _step("context_remap_slot1")
context_remap_slot2 = _step("context_remap_slot2")
context_remap_slot3 = _step("context_remap_slot3")
link_key_remap = _step("link_key_remap")
link_value_remap = _step("link_value_remap")
audit_app_duplicates = _step("audit_app_duplicates")
audit_app_duplicate_count = _step("audit_app_duplicate_count")
audit_entry_app_remap = _step("audit_entry_app_remap")
audit_entry_user_remap = _step("audit_entry_user_remap")
class_delete = _step("class_delete")
audit_app_delete = _step("audit_app_delete")
value_delete = _step("value_delete")


# --- whole-store jobs -----------------------------------------------------------------

def repair_store(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Repair and publish a new snapshot; per-table kept, changed and deleted counts."""
    _, summ = repair_store_job(read_store(spark, source), target or scratch(spark, "snapshots"))
    return summ


def merge_all_copies(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge every copy into its original in one run and publish it; per-table counts as for the repair."""
    return merge.merge_all_copies(read_store(spark, source), target or scratch(spark, "snapshots"))[1]


def repair_rerun(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Summary of a second repair run over the first run's published output."""
    return jobs.rerun_summary(read_store(spark, source), target or scratch(spark, "snapshots"))


def repair_to_fixpoint(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Per round and table: what each repeated repair round changed, until none does."""
    _, rounds = jobs.repair_to_fixpoint(read_store(spark, source), target or scratch(spark, "fixpoint"))
    return rounds


def repair_resume(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Repair after an interrupted attempt under ``target``; the same summary as one run."""
    _, summ, _ = jobs.resume_repair(read_store(spark, source), target or scratch(spark, "snapshots"))
    return summ


def repair_mappings(
    spark: SparkSession, source: str, database: str = "keymend_review", location: str | None = None
) -> DataFrame:
    """Publish the seven mappings as catalog tables; their row counts."""
    return jobs.publish_mappings(plan_for(spark, source), database, location or scratch(spark, "mappings"))


def repair_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Every changed cell and deleted row the repair would make."""
    return jobs.change_log(plan_for(spark, source))


def repair_change_set(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the repair as typed updates and deletes, ready to load into the database."""
    path = f"{target or scratch(spark, 'change_sets')}/{new_run_id()}"
    review.change_set(plan_for(spark, source)).write.parquet(path)
    return spark.read.parquet(path)


def repair_dry_run_plan(spark: SparkSession, source: str) -> DataFrame:
    """Per repair step, the rows it would touch and how it would join them; nothing is published."""
    return dry_run.dry_run(read_store(spark, source))


def repair_content_check(spark: SparkSession, source: str) -> DataFrame:
    """How many contexts, links and audit entries still say the same after the repair."""
    return content.content_check(read_store(spark, source))


def store_load_check(spark: SparkSession, source: str) -> DataFrame:
    """Per table: rows, and required columns that are missing or mistyped."""
    return load_report(read_store(spark, source))


def store_extract(
    spark: SparkSession, source: str, target: str | None = None, split_by: dict[str, tuple[str, str | None]] | None = None
) -> DataFrame:
    """Copy the store into a snapshot, table by table in parts; rows and parts of each.

    For a database behind JDBC, call :func:`keymend.sources.extract_store` with ``jdbc_database``.
    """
    held = {f"store_extract_{name}": df for name, df in read_store(spark, source).items()}
    return extract_store(spark, spark_database(spark, held), target or scratch(spark, "extracts"), "store_extract_", split_by=split_by)


# --- checks ---------------------------------------------------------------------------

def class_case_variants(spark: SparkSession, source: str) -> DataFrame:
    return checks.class_case_variants(read_store(spark, source, ("prop_class",))["prop_class"])


def string_case_variants(spark: SparkSession, source: str) -> DataFrame:
    return checks.string_case_variants(
        read_store(spark, source, ("prop_string_value",))["prop_string_value"]
    )


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_unique_keys(plan_for(spark, source))


def class_merge_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return checks.class_merge_conflicts(plan_for(spark, source))


def ambiguous_originals(spark: SparkSession, source: str) -> DataFrame:
    return checks.ambiguous_originals(RepairPlan(read_store(spark, source), materialize_mappings=False))


def null_key_hazards(spark: SparkSession, source: str) -> DataFrame:
    return checks.null_key_hazards(plan_for(spark, source))


def duplicate_impact(spark: SparkSession, source: str) -> DataFrame:
    return checks.duplicate_impact(plan_for(spark, source))


def check_references(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_references(repaired(spark, source).tables)


def residual_duplicates(spark: SparkSession, source: str) -> DataFrame:
    plan = plan_for(spark, source)
    return checks.residual_duplicates({"prop_class": plan.step("class_delete"), "prop_string_value": plan.step("string_lowercase")})


# --- reports --------------------------------------------------------------------------

def audit_user_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Every audit entry with its user after duplicates are merged, and the user's name."""
    return reports.audit_user_resolution(repaired(spark, source).tables)


def audit_user_entry_counts(spark: SparkSession, source: str) -> DataFrame:
    return reports.audit_user_entry_counts(repaired(spark, source).tables)


def audit_app_history(spark: SparkSession, source: str) -> DataFrame:
    return reports.audit_app_history(repaired(spark, source).tables)


def audit_app_monthly_entries(spark: SparkSession, source: str) -> DataFrame:
    return reports.audit_app_monthly_entries({"audit_entry": plan_for(spark, source).step("audit_entry_user_remap")})


def orphaned_audit_entries(spark: SparkSession, source: str) -> DataFrame:
    plan = plan_for(spark, source)
    return reports.orphaned_audit_entries(plan.tables["audit_entry"], plan.step("audit_app_duplicates"))


def link_entries_resolved(spark: SparkSession, source: str) -> DataFrame:
    return reports.link_entries_resolved(repaired(spark, source).tables)


def context_triples_resolved(spark: SparkSession, source: str) -> DataFrame:
    return reports.context_triples_resolved(repaired(spark, source).tables)


def unreferenced_strings(spark: SparkSession, source: str) -> DataFrame:
    result = repaired(spark, source)
    return reports.unreferenced_strings(result.tables, result.plan.step("string_duplicates"))


def value_copy_classification(spark: SparkSession, source: str) -> DataFrame:
    plan = plan_for(spark, source)
    return reports.value_copy_classification(
        plan.step("value_string_remap"),
        plan.step("class_duplicates"),
        plan.step("value_duplicates"),
        plan.step("value_movable"),
    )


# --- planning a repair ------------------------------------------------------------------

def reference_fanout(spark: SparkSession, source: str) -> DataFrame:
    """How many contexts, links, apps and audit entries point at each value."""
    return review.reference_fanout(read_store(spark, source, ("prop_unique_ctx", "prop_link", "audit_app", "audit_entry")))


def copy_generations(spark: SparkSession, source: str) -> DataFrame:
    """Class names and strings stored three or more times, with the round that merges each row."""
    return review.copy_generations(**read_store(spark, source, ("prop_class", "prop_string_value")))


def fault_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Per day, audit entries that refer to copies and copies seen for the first time."""
    plan = plan_for(spark, source)
    return review.fault_timeline(plan.tables["audit_entry"], plan.step("value_duplicates"), plan.step("audit_app_duplicates"))


def colliding_context_entries(spark: SparkSession, source: str) -> DataFrame:
    """Saved entries that the repair cuts off because their context collides with an original."""
    plan = plan_for(spark, source)
    return review.colliding_context_entries(
        plan.tables["prop_unique_ctx"], plan.step("context_collisions"), plan.step("link_value_remap"))
