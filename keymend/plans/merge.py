"""Merge every copy in the store into its original, in one run.

The repair pairs the lowest id of a key with the highest, so a row stored n times takes n rounds.
Here every copy is mapped at once. Tables follow each other as their keys depend on each other: classes
and strings, the values made of them, then the contexts and applications made of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import unicode_lower
from keymend.operators.delete import delete_matching
from keymend.operators.duplicates import map_copies
from keymend.operators.materialize import materialize
from keymend.operators.remap import narrow_mapping, remap_column
from keymend.operators.sizing import broadcast_if_small
from keymend.plans.publish import publish_rewritten
from keymend.plans.steps import SLOTS

#: Values of this kind hold a string's id as their number, whatever their class.
STRING_KIND = 3


def _copies(df: DataFrame, keys: list[str], null_keys: bool = False) -> DataFrame:
    """The copies among rows with these keys, whose references already follow the merges before."""
    return materialize(map_copies(materialize(df.select("id", *keys)), keys, null_keys=null_keys))


def _follow(df: DataFrame, cols: list[str], copies: DataFrame) -> DataFrame:
    """Point columns at originals. Copies that the table doesn't mention are left out of the join."""
    used = narrow_mapping(df, cols, copies, "after_id")
    for col in cols:
        df = remap_column(df, col, used)
    return df


def merged_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables without any copy, all references pointing at originals.

    Of rows with the same key the lowest id is the original. Keys are a class's name; a string's text
    and checksum, where NULL equals NULL; a value's class and number, a context's three slots and an
    application's name after their references moved. Except for strings, a key with a NULL has no copies.
    """
    t = dict(tables)
    classes = broadcast_if_small(_copies(t["prop_class"], ["java_class_name"]))
    strings = _copies(t["prop_string_value"], ["string_value", "string_crc"], null_keys=True)
    values = remap_column(t["prop_value"], "actual_type_id", classes)
    values = remap_column(values, "long_value", strings, where=F.col("persisted_type") == STRING_KIND)
    value_copies = _copies(values, ["actual_type_id", "long_value"])
    contexts = _follow(t["prop_unique_ctx"], list(SLOTS), value_copies)
    apps = _follow(t["audit_app"], ["app_name_id"], value_copies)
    app_copies = broadcast_if_small(_copies(apps, ["app_name_id"]))
    entries = remap_column(t["audit_entry"], "audit_app_id", app_copies)
    kept_strings = delete_matching(t["prop_string_value"], "id", strings, "after_id")
    return {
        "prop_class": delete_matching(t["prop_class"], "id", classes, "after_id"),
        "prop_string_value": kept_strings.withColumn("string_end_lower", unicode_lower("string_end_lower")),
        "prop_value": delete_matching(values, "id", value_copies, "after_id"),
        "prop_unique_ctx": delete_matching(contexts, "id", _copies(contexts, list(SLOTS)), "after_id"),
        "prop_link": _follow(t["prop_link"], ["key_prop_id", "value_prop_id"], value_copies),
        "audit_app": delete_matching(apps, "id", app_copies, "after_id"),
        "audit_entry": _follow(entries, ["audit_user_id"], value_copies),
    }


def merge_all_copies(tables: dict[str, DataFrame], target: str, run_id: str | None = None) -> tuple[str, DataFrame]:
    """Merge all copies and publish the seven tables as a new snapshot under ``target``.

    Returns the run id and, per table, the rows before and after, changed and deleted. The input
    stays as it is.
    """
    return publish_rewritten(tables, merged_tables, target, run_id)
