"""Reports over the repaired store: who did what in the audit log, and what the
property maps and contexts now say.

Each report takes the repaired tables (``RepairPlan.final_tables()`` or a published
snapshot).  Texts are resolved once per distinct id and joined back, so hot ids such as
a service user cost one row in the lookup joins.  Repeated audit rows count as one event:
counts are of distinct entry ids, spread over tasks by (group, id) before the final
per-group merge, so one user or app holding a large share of the log does not pile up on
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import utc_month
from keymend.operators.sizing import broadcast_if_small, small_side
from keymend.plans import steps
from keymend.plans.resolve import resolve_values


def _resolver(final: dict[str, DataFrame], string_class: str):
    def resolve(ids: DataFrame, id_col: str, prefix: str = "") -> DataFrame:
        return resolve_values(
            ids, id_col, final["prop_value"], final["prop_class"], final["prop_string_value"],
            string_class, prefix,
        )
    return resolve


def _entry_stats(entries: DataFrame, key: str) -> DataFrame:
    return entries.groupBy(key).agg(
        F.count_distinct("id").cast("bigint").alias("n_entries"),
        F.min("audit_time").alias("first_time"),
        F.max("audit_time").alias("last_time"),
    )


def audit_user_resolution(final: dict[str, DataFrame], string_class: str = steps.STRING_CLASS) -> DataFrame:
    """Every repaired audit entry with its user id and the user's name text."""
    entries = final["audit_entry"].select("id", "audit_user_id")
    names = _resolver(final, string_class)(entries, "audit_user_id").select(
        "audit_user_id", F.col("text").alias("user_name")
    )
    # One row per distinct user: joined in place when small, so the log is not shuffled.
    return entries.join(small_side(names), "audit_user_id", "left").select("id", "audit_user_id", "user_name")


def audit_user_entry_counts(final: dict[str, DataFrame], string_class: str = steps.STRING_CLASS) -> DataFrame:
    """Events per user (NULL users are one group) with name and active period."""
    stats = _entry_stats(final["audit_entry"], "audit_user_id")
    names = _resolver(final, string_class)(stats, "audit_user_id").select(
        "audit_user_id", F.col("text").alias("user_name")
    )
    return stats.join(names, "audit_user_id", "left").select(
        "audit_user_id", "user_name", "n_entries", "first_time", "last_time"
    )


def audit_app_history(final: dict[str, DataFrame], string_class: str = steps.STRING_CLASS) -> DataFrame:
    """Each repaired app's name and the size and time range of its audit history.

    One row per app (zero entries allowed) plus one row for entries without an app.
    """
    stats = _entry_stats(final["audit_entry"], "audit_app_id")
    apps = final["audit_app"].select(F.col("id").alias("audit_app_id"), "app_name_id")
    names = _resolver(final, string_class)(apps, "app_name_id").select(
        "app_name_id", F.col("text").alias("app_name")
    )
    named = apps.join(broadcast_if_small(names), "app_name_id", "left").withColumn("__listed", F.lit(True))
    return named.join(stats, "audit_app_id", "full").where("__listed or audit_app_id is null").select(
        "audit_app_id",
        "app_name",
        F.coalesce(F.col("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"),
        "first_time",
        "last_time",
    )


def audit_app_monthly_entries(final: dict[str, DataFrame]) -> DataFrame:
    """Events per app and UTC calendar month (a NULL app is its own group)."""
    return (
        final["audit_entry"]
        .groupBy("audit_app_id", utc_month("audit_time").alias("month"))
        .agg(F.count_distinct("id").cast("bigint").alias("n_entries"))
    )


def orphaned_audit_entries(audit_entry: DataFrame, app_map: DataFrame) -> DataFrame:
    """Entries that lose their app because their copied app has no original."""
    lost = broadcast_if_small(
        app_map.where(F.col("before_problem_aa_id").isNull()).select(F.col("after_problem_aa_id").alias("__lost"))
    )
    return (
        audit_entry.join(lost, F.col("audit_app_id") == F.col("__lost"), "left_semi")
        .select("id", F.col("audit_app_id").alias("old_audit_app_id"), "audit_time")
        .distinct()
    )


def link_entries_resolved(final: dict[str, DataFrame], string_class: str = steps.STRING_CLASS) -> DataFrame:
    """Each property-map entry with its key text and its value's class and text."""
    resolve = _resolver(final, string_class)
    links = final["prop_link"].select(
        "root_prop_id", "contained_in", "prop_index", "key_prop_id", "value_prop_id"
    ).distinct()
    # Resolved once per distinct id; joined in place when small (link keys are few).
    keys = small_side(resolve(links, "key_prop_id", "key_").select("key_prop_id", "key_text"))
    vals = small_side(
        resolve(links, "value_prop_id", "value_").select("value_prop_id", "value_class", "value_text")
    )
    return (
        links.join(keys, "key_prop_id", "left")
        .join(vals, "value_prop_id", "left")
        .select("root_prop_id", "contained_in", "prop_index", "key_text", "value_prop_id", "value_class", "value_text")
    )


def context_triples_resolved(final: dict[str, DataFrame], string_class: str = steps.STRING_CLASS) -> DataFrame:
    """Each repaired context with the class and text of its three slot values."""
    resolve = _resolver(final, string_class)
    ctx = final["prop_unique_ctx"].select("id", "prop1_id", *steps.SLOTS)
    slot_ids = (
        ctx.select(F.explode(F.array(*[F.col(s) for s in steps.SLOTS])).alias("vid"))
    )
    resolved = small_side(resolve(slot_ids, "vid"))
    out = ctx
    for n, s in enumerate(steps.SLOTS, start=1):
        r = resolved.select(
            F.col("vid").alias(f"__v{n}"), F.col("class").alias(f"slot{n}_class"), F.col("text").alias(f"slot{n}_text")
        )
        out = out.join(r, F.col(s) == F.col(f"__v{n}"), "left")
    return out.select(
        "id", "prop1_id",
        "slot1_class", "slot1_text", "slot2_class", "slot2_text", "slot3_class", "slot3_text",
    )


def unreferenced_strings(
    final: dict[str, DataFrame], string_map: DataFrame, string_class: str = steps.STRING_CLASS
) -> DataFrame:
    """Repaired strings no String value points at any more, marking kept copies."""
    string_classes = broadcast_if_small(
        final["prop_class"].where(F.col("java_class_name") == F.lit(string_class)).select(F.col("id").alias("__sc"))
    )
    refs = (
        final["prop_value"]
        .join(string_classes, F.col("actual_type_id") == F.col("__sc"), "left_semi")
        .select(F.col("long_value").alias("__ref"))
        .where(F.col("__ref").isNotNull())
        .distinct()
    )
    copies = string_map.select(F.col("after_problem_sv_id").alias("__copy"), F.lit(True).alias("__is_copy")).distinct()
    return (
        final["prop_string_value"]
        .select("id", "string_value")
        .join(refs, F.col("id") == F.col("__ref"), "left_anti")
        .join(copies, F.col("id") == F.col("__copy"), "left")
        .select("id", "string_value", F.col("__is_copy").isNotNull().alias("is_copy"))
    )


def value_copy_classification(
    values: DataFrame, class_map: DataFrame, value_map: DataFrame, movable: DataFrame
) -> DataFrame:
    """Per copied class: its values merged, moved, or stranded under the deleted class."""
    cm = broadcast_if_small(class_map)
    after_ids = cm.select(F.col("after_problem_type_id").alias("__a"))

    def per_class(df: DataFrame, name: str) -> DataFrame:
        return (
            df.join(after_ids, F.col("actual_type_id") == F.col("__a"), "left_semi")
            .groupBy(F.col("actual_type_id").alias(f"__{name}_t"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    out = cm
    for df, name in [(values, "n_values"), (value_map, "n_merged"), (movable, "n_moved")]:
        out = out.join(per_class(df, name), F.col("after_problem_type_id") == F.col(f"__{name}_t"), "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n_values", "n_merged", "n_moved")}
    return out.select(
        "java_class_name",
        "after_problem_type_id",
        "before_problem_type_id",
        n["n_values"].alias("n_values"),
        n["n_merged"].alias("n_merged"),
        n["n_moved"].alias("n_moved"),
        (n["n_values"] - n["n_merged"] - n["n_moved"]).alias("n_stranded"),
    )
