"""The repair steps, one function each.

Each step is a pure function of DataFrames and returns the whole table or mapping it
defines; a step sees the results of the steps before it.  The order that matters:

1. strings are re-pointed (``value_string_remap``) before values are paired, because
   copies only share a number once their strings do;
2. ``value_duplicates`` and ``value_movable`` both read the values before any is moved;
3. the context lookup and collisions are taken from the contexts as given, while each
   slot remap reads the slots already remapped;
4. deletes come last: the string remap needs the copied class, and the application
   lookup needs the copied applications.

Mapping columns keep the names the store's maintainers know (``before_problem_*`` for
the original row, ``after_problem_*`` for its later copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import lookup_guard, unicode_lower
from keymend.operators.collisions import find_key_collisions, split_collisions
from keymend.operators.delete import delete_matching
from keymend.operators.duplicates import find_duplicates
from keymend.operators.remap import (
    lookup_columns,
    normalize_column,
    remap_column,
    remap_key_part,
)
from keymend.operators.sizing import broadcast_if_small

# The class whose values store a string id in long_value.
STRING_CLASS = "java.lang.String"

SLOTS = ("value1_prop_id", "value2_prop_id", "value3_prop_id")
SLOTS_BEFORE = ("value1_before_problem", "value2_before_problem", "value3_before_problem")
SLOTS_AFTER = ("value1_after_problem", "value2_after_problem", "value3_after_problem")


# --- dictionaries -----------------------------------------------------------------------

def class_duplicates(prop_class: DataFrame) -> DataFrame:
    """Each class name stored more than once: its lowest id (original) and highest (copy).

    Names compare exactly; NULL names never form a group.
    """
    return find_duplicates(
        prop_class,
        ["java_class_name"],
        null_keys=False,
        before="before_problem_type_id",
        after="after_problem_type_id",
        rule="range",
    )


def string_duplicates(prop_string_value: DataFrame) -> DataFrame:
    """Each (text, checksum) pair stored more than once: lowest and highest string id.

    NULL text groups with NULL text of the same checksum; ``string_end_lower`` is ignored.
    """
    return find_duplicates(
        prop_string_value,
        ["string_value", "string_crc"],
        null_keys=True,
        before="before_problem_sv_id",
        after="after_problem_sv_id",
        rule="count",
    ).select("string_value", "before_problem_sv_id", "after_problem_sv_id", "string_crc")


def string_lowercase(prop_string_value: DataFrame, string_map: DataFrame) -> DataFrame:
    """Lower-case ``string_end_lower`` of strings whose text is NOT IN the duplicates.

    SQL ``NOT IN`` rules hold: one NULL text among the duplicates stops every change.
    No string row is deleted, so this is the final string table.
    """
    return normalize_column(
        prop_string_value,
        "string_end_lower",
        unicode_lower,
        exclude=string_map,
        on="string_value",
    )


# --- values ---------------------------------------------------------------------------

def string_class_id(prop_class: DataFrame, name: str = STRING_CLASS):
    """Scalar subquery: the highest class id named exactly ``name`` (NULL if none)."""
    return prop_class.where(F.col("java_class_name") == F.lit(name)).agg(F.max("id")).scalar()


def value_string_remap(
    prop_value: DataFrame, string_map: DataFrame, prop_class: DataFrame, name: str = STRING_CLASS
) -> DataFrame:
    """Point values of the newest String class at the original string, not its copy."""
    string_id = string_class_id(prop_class, name)
    return remap_column(
        prop_value,
        "long_value",
        string_map,
        after="after_problem_sv_id",
        before="before_problem_sv_id",
        where=F.col("actual_type_id") == string_id,
    )


def value_split(values: DataFrame, class_map: DataFrame) -> DataFrame:
    """Values of copied classes, marked by whether the original class holds their number."""
    pairs = broadcast_if_small(class_map.select("after_problem_type_id", "before_problem_type_id"))
    return split_collisions(
        values,
        "id",
        "actual_type_id",
        pairs,
        ["long_value"],
        after="after_problem_type_id",
        before="before_problem_type_id",
        mapped="actual_type_id_before_problem",
        holder="before_problem_id",
    ).withColumnRenamed("id", "after_problem_id")


def value_duplicates(split: DataFrame) -> DataFrame:
    """Pair each value of a copied class with the value holding its number under the original.

    Fails when a value finds two or more such originals.
    """
    only_one = lookup_guard("n_holders", "after_problem_id", "ambiguous original for a remapped actual_type_id")
    return split.where((F.col("n_holders") > 0) & only_one).select(
        "after_problem_id",
        "before_problem_id",
        "actual_type_id",
        "actual_type_id_before_problem",
        "long_value",
    )


def value_movable(split: DataFrame) -> DataFrame:
    """Values of a copied class whose number is free (SQL NOT IN) under the original class."""
    return split.where("free").select(
        "after_problem_id",
        "actual_type_id",
        "actual_type_id_before_problem",
        "long_value",
    )


def value_class_remap(values: DataFrame, movable: DataFrame) -> DataFrame:
    """Move the movable values to their original class."""
    return remap_column(
        values,
        "actual_type_id",
        movable,
        after="after_problem_id",
        before="actual_type_id_before_problem",
        on="id",
    )


def value_delete(values: DataFrame, value_map: DataFrame) -> DataFrame:
    """Delete copied values that have an original; the final value table."""
    return delete_matching(values, "id", value_map, "after_problem_id")


# --- contexts -------------------------------------------------------------------------

def context_lookup(prop_unique_ctx: DataFrame, value_map: DataFrame) -> DataFrame:
    """For every context, the original value of each of its three slots (or NULL)."""
    looked = lookup_columns(
        prop_unique_ctx,
        SLOTS,
        value_map,
        SLOTS_BEFORE,
        after="after_problem_id",
        before="before_problem_id",
    )
    return looked.select(
        "id",
        *[F.col(s).alias(a) for s, a in zip(SLOTS, SLOTS_AFTER, strict=True)],
        *SLOTS_BEFORE,
        F.col("prop1_id").alias("prop1_id_after_problem"),
    )


def context_collisions(ctx_map: DataFrame, prop_unique_ctx: DataFrame) -> DataFrame:
    """Contexts whose fully mapped slot triple already exists as another context."""
    pairs = find_key_collisions(
        ctx_map, prop_unique_ctx, "id", SLOTS_BEFORE, SLOTS, holder="before_problem_id"
    )
    return pairs.select(
        F.col("id").alias("after_problem_id"),
        "before_problem_id",
        *SLOTS_AFTER,
        *SLOTS_BEFORE,
        "prop1_id_after_problem",
    )


def context_remap_slot(
    contexts: DataFrame,
    value_map: DataFrame,
    collisions: DataFrame,
    slot: int,
    slot_patterns: list[int] | None = None,
) -> DataFrame:
    """Point slot ``slot`` (1-3) at the original value unless that recreates a collision.

    Contexts with NULL ``prop1_id`` are never remapped.  The blocked triples are the
    before triples of ``collisions``, which hold no NULL.  ``slot_patterns`` are the
    NULL patterns of the three slots; remapping never adds or removes a NULL, so the
    patterns of the contexts as given hold for every slot step.
    """
    blocked = collisions.select(*SLOTS_BEFORE)
    return remap_key_part(
        contexts,
        SLOTS,
        SLOTS[slot - 1],
        value_map,
        blocked,
        blocked_cols=SLOTS_BEFORE,
        after="after_problem_id",
        before="before_problem_id",
        where=F.col("prop1_id").isNotNull(),
        blocked_null_free=True,
        key_patterns=slot_patterns,
    )


# --- links ----------------------------------------------------------------------------

def link_key_remap(prop_link: DataFrame, value_map: DataFrame, narrow: bool = True) -> DataFrame:
    """Point each property-map entry's key at the original value.

    ``narrow`` first cuts the mapping down to the keys in use (few and hot), so the link
    table is joined against a broadcast mapping instead of being shuffled.
    """
    return remap_column(
        prop_link, "key_prop_id", value_map, "after_problem_id", "before_problem_id", narrow=narrow
    )


def link_value_remap(prop_link: DataFrame, value_map: DataFrame, narrow: bool = True) -> DataFrame:
    """Point each property-map entry's value at the original value; the final link table."""
    return remap_column(
        prop_link, "value_prop_id", value_map, "after_problem_id", "before_problem_id", narrow=narrow
    )


# --- audit ----------------------------------------------------------------------------

def audit_app_duplicates(audit_app: DataFrame, value_map: DataFrame) -> DataFrame:
    """Map each app named by a copied value to the app named by the original, or NULL.

    Fails when two or more apps carry the original name value.
    """
    apps = broadcast_if_small(audit_app.select("id", "app_name_id"))
    named = apps.join(
        value_map.select("after_problem_id", "before_problem_id"),
        F.col("app_name_id") == F.col("after_problem_id"),
        "inner",
    ).select(F.col("id").alias("after_problem_aa_id"), "before_problem_id")
    lookup = audit_app.groupBy(F.col("app_name_id").alias("__app_name")).agg(
        F.min("id").alias("before_problem_aa_id"), F.count(F.lit(1)).alias("__app_n")
    )
    cond = (F.col("before_problem_id") == F.col("__app_name")) & lookup_guard(
        "__app_n", "after_problem_aa_id", "two audit apps carry one original name value"
    )
    return named.join(lookup, cond, "left").select("after_problem_aa_id", "before_problem_aa_id")


def audit_app_duplicate_count(app_map: DataFrame) -> DataFrame:
    """One row: how many audit apps the repair merges or drops."""
    return app_map.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def audit_entry_app_remap(audit_entry: DataFrame, app_map: DataFrame) -> DataFrame:
    """Point entries at the original app, or at no app when the copy has no original."""
    return remap_column(
        audit_entry,
        "audit_app_id",
        broadcast_if_small(app_map),
        after="after_problem_aa_id",
        before="before_problem_aa_id",
    )


def audit_entry_user_remap(audit_entry: DataFrame, value_map: DataFrame, narrow: bool = True) -> DataFrame:
    """Point entries at the original user value; the final audit entry table.

    ``narrow`` first cuts the mapping down to the users that occur, so the audit log,
    the largest table, is joined against a broadcast mapping instead of being shuffled.
    """
    return remap_column(
        audit_entry, "audit_user_id", value_map, "after_problem_id", "before_problem_id", narrow=narrow
    )


# --- deletes --------------------------------------------------------------------------

def class_delete(prop_class: DataFrame, class_map: DataFrame) -> DataFrame:
    """Delete the later copies of duplicated classes; the final class table."""
    return delete_matching(prop_class, "id", class_map, "after_problem_type_id")


def audit_app_delete(audit_app: DataFrame, app_map: DataFrame) -> DataFrame:
    """Delete audit apps that were copies (with or without an original)."""
    return delete_matching(audit_app, "id", app_map, "after_problem_aa_id")
