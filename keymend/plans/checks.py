"""Checks and diagnostics around the repair.

Before repairing: what the fault looks like (case variants), what the repair will touch
(impact), what would make it fail (ambiguous originals) or silently skip rows (NULL
hazards), and why values are paired instead of simply re-classed (merge conflicts).
After repairing: broken unique keys, dangling references and duplicates left behind.
Every check is an aggregate or a join over whole tables; none collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import row_key
from keymend.operators.duplicates import case_variants, key_groups
from keymend.operators.remap import lookup_columns, remap_column
from keymend.operators.sizing import broadcast_if_small, small_side
from keymend.plans import steps
from keymend.plans.repair import RepairPlan, unique_key_violations


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _count(df: DataFrame, label_col: str, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(label).alias(label_col), "n_rows"
    )


# --- symptoms ------------------------------------------------------------------------

def class_case_variants(prop_class: DataFrame) -> DataFrame:
    """Class names stored with lower-case and case-preserved short names."""
    return case_variants(prop_class, ["java_class_name"], "java_class_name_short", "short_lower").select(
        "java_class_name",
        "short_lower",
        F.col("n_variants").cast("bigint").alias("n_variants"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def string_case_variants(prop_string_value: DataFrame) -> DataFrame:
    """Strings stored twice whose end columns differ only in letter case."""
    return case_variants(
        prop_string_value, ["string_value", "string_crc"], "string_end_lower", "end_lower"
    ).select(
        "string_value",
        "string_crc",
        "end_lower",
        F.col("n_variants").cast("bigint").alias("n_variants"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


# --- before repairing ----------------------------------------------------------------

def class_merge_conflicts(plan: RepairPlan) -> DataFrame:
    """(class, number) pairs held twice if every copied class's values took the original class."""
    values = plan.step("value_string_remap")
    cm = broadcast_if_small(plan.step("class_duplicates").select("after_problem_type_id", "before_problem_type_id"))
    moved = remap_column(values, "actual_type_id", cm, "after_problem_type_id", "before_problem_type_id")
    return (
        key_groups(moved.where(F.col("long_value").isNotNull()), ["actual_type_id", "long_value"])
        .select(
            "actual_type_id",
            "long_value",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "min_id",
            "max_id",
        )
    )


def _value_pairs(plan: RepairPlan) -> tuple[DataFrame, DataFrame]:
    """Every (copied value, candidate original) pair, without the one-original guard."""
    values = plan.step("value_string_remap")
    cm = broadcast_if_small(plan.step("class_duplicates").select("after_problem_type_id", "before_problem_type_id"))
    cand = values.join(cm, F.col("actual_type_id") == F.col("after_problem_type_id"), "inner").select(
        F.col("id").alias("after_id"), F.col("before_problem_type_id").alias("b"), "long_value"
    )
    targets = cm.select(F.col("before_problem_type_id").alias("__t"))
    holders = values.join(targets, F.col("actual_type_id") == F.col("__t"), "left_semi").select(
        F.col("id").alias("before_id"), F.col("actual_type_id").alias("__hb"), F.col("long_value").alias("__hl")
    )
    pairs = cand.join(
        holders, (F.col("b") == F.col("__hb")) & (F.col("long_value") == F.col("__hl")), "inner"
    ).select("after_id", "before_id")
    return cand, pairs


def ambiguous_originals(plan: RepairPlan) -> DataFrame:
    """Copies that match more than one original: values, and apps named by such values."""
    pairs = _value_pairs(plan)[1]
    value_rows = (
        pairs.groupBy(F.col("after_id").alias("row_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_candidates"))
        .where(F.col("n_candidates") >= 2)
        .select(F.lit("value").alias("check_name"), "row_id", "n_candidates")
    )
    apps = plan.tables["audit_app"]
    per_name = apps.groupBy(F.col("app_name_id").alias("__name")).agg(F.count(F.lit(1)).alias("__n"))
    app_rows = (
        apps.select(F.col("id").alias("row_id"), "app_name_id")
        .join(pairs, F.col("app_name_id") == F.col("after_id"), "inner")
        .join(per_name, F.col("before_id") == F.col("__name"), "inner")
        .where(F.col("__n") >= 2)
        .groupBy("row_id")
        .agg(F.max("__n").cast("bigint").alias("n_candidates"))
        .select(F.lit("audit_app").alias("check_name"), "row_id", "n_candidates")
    )
    return value_rows.unionByName(app_rows)


def null_key_hazards(plan: RepairPlan) -> DataFrame:
    """Rows whose NULLs silently stop or skip parts of the repair (six counts)."""
    t = plan.tables
    cm = plan.step("class_duplicates")
    values = plan.step("value_string_remap")
    vm = plan.step("value_duplicates")
    am = plan.step("audit_app_duplicates")
    after_cls = broadcast_if_small(cm.select(F.col("after_problem_type_id").alias("__c")))
    before_cls = broadcast_if_small(cm.select(F.col("before_problem_type_id").alias("__c")).distinct())
    null_long = values.where(F.col("long_value").isNull())
    ctx = lookup_columns(
        t["prop_unique_ctx"].where(F.col("prop1_id").isNull()),
        steps.SLOTS,
        vm,
        ["__m1", "__m2", "__m3"],
        "after_problem_id",
        "before_problem_id",
    ).where(F.col("__m1").isNotNull() | F.col("__m2").isNotNull() | F.col("__m3").isNotNull())
    lost = broadcast_if_small(
        am.where(F.col("before_problem_aa_id").isNull()).select(F.col("after_problem_aa_id").alias("__a"))
    )
    return _union(
        [
            _count(t["prop_class"].where(F.col("java_class_name").isNull()), "hazard", "class_null_name"),
            _count(plan.step("string_duplicates").where(F.col("string_value").isNull()), "hazard",
                   "string_duplicates_null_text"),
            _count(null_long.join(after_cls, F.col("actual_type_id") == F.col("__c"), "left_semi"), "hazard",
                   "value_null_number_copied_class"),
            _count(null_long.join(before_cls, F.col("actual_type_id") == F.col("__c"), "left_semi"), "hazard",
                   "value_null_number_original_class"),
            _count(ctx, "hazard", "context_null_prop1_mapped"),
            _count(t["audit_entry"].join(lost, F.col("audit_app_id") == F.col("__a"), "left_semi"), "hazard",
                   "entry_app_lost"),
        ]
    )


def _impact(df: DataFrame, col: str, copies: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` holds a copy id, and how many distinct copies they reach.

    ``df`` is first reduced to one row per value of ``col`` with its count (a map-side
    combine), so a hot value is one row by the time it meets the copies.
    """
    per_value = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    ids = copies.select(F.col(copies.columns[0]).alias("__c")).distinct()
    hit = per_value.join(ids, F.col("__v") == F.col("__c"), "left_semi")
    return hit.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_targets"),
    ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "n_rows", "n_targets")


def duplicate_impact(plan: RepairPlan) -> DataFrame:
    """For each reference column: rows pointing at a copy, and copies reached (ten rows)."""
    t = plan.tables
    value_copies = plan.step("value_duplicates").select("after_problem_id")
    string_id = steps.string_class_id(t["prop_class"], plan.string_class)
    parts = [
        _impact(t["prop_value"], "actual_type_id",
                plan.step("class_duplicates").select("after_problem_type_id"), "prop_value"),
        _impact(t["prop_value"].where(F.col("actual_type_id") == string_id), "long_value",
                plan.step("string_duplicates").select("after_problem_sv_id"), "prop_value"),
    ]
    for table, col in [
        ("prop_unique_ctx", "value1_prop_id"),
        ("prop_unique_ctx", "value2_prop_id"),
        ("prop_unique_ctx", "value3_prop_id"),
        ("prop_link", "key_prop_id"),
        ("prop_link", "value_prop_id"),
        ("audit_app", "app_name_id"),
        ("audit_entry", "audit_user_id"),
    ]:
        parts.append(_impact(t[table], col, value_copies, table))
    parts.append(_impact(t["audit_entry"], "audit_app_id",
                         plan.step("audit_app_duplicates").select("after_problem_aa_id"), "audit_entry"))
    return _union(parts)


# --- after repairing -----------------------------------------------------------------

def check_unique_keys(plan: RepairPlan) -> DataFrame:
    """Key values of the repaired value and context tables held by more than one row."""
    return unique_key_violations(plan.step("value_delete"), plan.step("context_remap_slot3"))


def dangling(
    children: list[tuple[str, DataFrame, list[str], dict[str, str]]], parents: dict[str, DataFrame]
) -> DataFrame:
    """Rows whose non-NULL references match no ``id`` of the table they point at.

    ``children`` holds (table name, rows, key columns, {column: parent name}).  All references
    of a row are taken together as one array, so each child is read twice however many columns it
    refers by: for its distinct references (a map-side combine, so a hot one never crowds a
    task), which one anti join checks against the ids of all parents, and for the rows that hold
    a missing one.  Columns: ``table_name``, ``column_name``, ``row_key``, ``missing_id``.
    """
    def references(columns: dict[str, str]) -> Column:
        return F.explode(F.array(*[
            F.struct(F.lit(parent).alias("parent"), F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("missing_id"))
            for col, parent in columns.items()
        ])).alias("ref")

    used = _union([
        rows.select(references(columns)).select("ref.parent", "ref.missing_id").where("missing_id is not null").distinct()
        for _, rows, _, columns in children
    ])
    ids = _union([df.select(F.lit(name).alias("parent"), F.col("id").alias("missing_id")) for name, df in parents.items()])
    missing = small_side(used.distinct().join(ids, ["parent", "missing_id"], "left_anti"))
    return _union([
        rows.select(row_key(*key_cols).alias("row_key"), references(columns)).select("row_key", "ref.*")
        .join(missing, ["parent", "missing_id"], "left_semi")
        .select(F.lit(table).alias("table_name"), "column_name", "row_key", "missing_id").distinct()
        for table, rows, key_cols, columns in children
    ])


LINK_KEY = ["root_prop_id", "contained_in", "prop_index"]


def check_references(
    final: dict[str, DataFrame],
    string_class: str = steps.STRING_CLASS,
    link_key: list[str] | None = None,
) -> DataFrame:
    """References in the repaired tables that point at rows which no longer exist.

    ``link_key`` names the columns that identify a property-map entry (by default root,
    containing entry and index).
    """
    link_key = link_key or LINK_KEY
    cls, strings, values = final["prop_class"], final["prop_string_value"], final["prop_value"]
    ctx, link, app, entry = final["prop_unique_ctx"], final["prop_link"], final["audit_app"], final["audit_entry"]
    string_classes = broadcast_if_small(
        cls.where(F.col("java_class_name") == F.lit(string_class)).select(F.col("id").alias("__sc"))
    )
    string_values = values.join(string_classes, F.col("actual_type_id") == F.col("__sc"), "left_semi")
    return dangling(
        [
            ("prop_value", values, ["id"], {"actual_type_id": "class"}),
            ("prop_value", string_values, ["id"], {"long_value": "string"}),
            ("prop_unique_ctx", ctx, ["id"], dict.fromkeys(steps.SLOTS, "value")),
            ("prop_link", link, link_key, {"key_prop_id": "value", "value_prop_id": "value"}),
            ("audit_app", app, ["id"], {"app_name_id": "value"}),
            ("audit_entry", entry, ["id"], {"audit_user_id": "value", "audit_app_id": "app"}),
        ],
        {"class": cls, "string": strings, "value": values, "app": app},
    )


def residual_duplicates(final: dict[str, DataFrame]) -> DataFrame:
    """Class names and (text, checksum) pairs still stored more than once after repair."""
    classes = key_groups(final["prop_class"], ["java_class_name"], null_keys=False).select(
        F.lit("prop_class").alias("table_name"),
        F.col("java_class_name").alias("key_text"),
        F.lit(None).cast("bigint").alias("key_crc"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "min_id",
        "max_id",
    )
    strings = key_groups(final["prop_string_value"], ["string_value", "string_crc"]).select(
        F.lit("prop_string_value").alias("table_name"),
        F.col("string_value").alias("key_text"),
        F.col("string_crc").alias("key_crc"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "min_id",
        "max_id",
    )
    return classes.unionByName(strings)
