"""Resolving value ids to their class name and, for String values, their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.operators.sizing import broadcast_if_small
from keymend.plans.steps import STRING_CLASS


def resolve_values(
    ids: DataFrame,
    id_col: str,
    values: DataFrame,
    classes: DataFrame,
    strings: DataFrame,
    string_class: str = STRING_CLASS,
    prefix: str = "",
) -> DataFrame:
    """For each distinct non-NULL id in ``ids[id_col]``: its class name and text.

    Returns ``id_col``, ``<prefix>class`` (the value's class name, NULL when the value or
    its class is missing) and ``<prefix>text`` (the string the value points at when its
    class is named exactly ``string_class``, else NULL).  Ids that name no value are
    left out, so callers join back with a left join.

    The ids are de-duplicated first (a map-side combine), so a hot id costs one row in
    the joins; the class dictionary is broadcast after a size check.
    """
    wanted = ids.select(F.col(id_col).alias("__rv_id")).where(F.col("__rv_id").isNotNull()).distinct()
    v = values.select(
        F.col("id").alias("__rv_id"), F.col("actual_type_id").alias("__rv_type"), F.col("long_value").alias("__rv_long")
    ).join(wanted, "__rv_id", "left_semi")
    cls = broadcast_if_small(
        classes.select(F.col("id").alias("__rv_cid"), F.col("java_class_name").alias(f"{prefix}class"))
    )
    v = v.join(cls, F.col("__rv_type") == F.col("__rv_cid"), "left")
    s = strings.select(F.col("id").alias("__rv_sid"), F.col("string_value").alias(f"{prefix}text"))
    cond = (F.col("__rv_long") == F.col("__rv_sid")) & (F.col(f"{prefix}class") == F.lit(string_class))
    v = v.join(s, cond, "left")
    return v.select(F.col("__rv_id").alias(id_col), f"{prefix}class", f"{prefix}text")
