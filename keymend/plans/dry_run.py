"""Size a repair before running it: rows touched and joins chosen, step by step."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.operators.materialize import temporary_results
from keymend.plans.publish import remembered
from keymend.plans.repair import MAPPINGS, RepairPlan

#: Steps that change a column, with the step before them on the same table.
UPDATES = {
    "string_lowercase": ("string_end_lower", None),
    "value_string_remap": ("long_value", None),
    "value_class_remap": ("actual_type_id", "value_string_remap"),
    "context_remap_slot1": ("value1_prop_id", None),
    "context_remap_slot2": ("value2_prop_id", "context_remap_slot1"),
    "context_remap_slot3": ("value3_prop_id", "context_remap_slot2"),
    "link_key_remap": ("key_prop_id", None),
    "link_value_remap": ("value_prop_id", "link_key_remap"),
    "audit_entry_app_remap": ("audit_app_id", None),
    "audit_entry_user_remap": ("audit_user_id", "audit_entry_app_remap"),
}

#: Steps whose columns no later step changes or deletes: one pass over the table counts them all.
COUNTED_IN = {
    "string_lowercase": ["string_lowercase"],
    "value_string_remap": ["value_string_remap"],
    "value_class_remap": ["value_class_remap"],
    "context_remap_slot3": ["context_remap_slot1", "context_remap_slot2", "context_remap_slot3"],
    "link_value_remap": ["link_key_remap", "link_value_remap"],
    "audit_entry_user_remap": ["audit_entry_app_remap", "audit_entry_user_remap"],
}

#: Steps that delete rows, with their table and the step before them on it.
DELETES = {
    "class_delete": ("prop_class", None), "audit_app_delete": ("audit_app", None), "value_delete": ("prop_value", "value_class_remap")}

#: Mappings that only pick their rows from the values marked for both: the joins are in the marking.
SPLIT_VALUES = ("value_duplicates", "value_movable")


def _joins(df: DataFrame) -> Counter[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"(\w+Join)(?: \[.*\])?,? .*?(Inner|LeftOuter|LeftSemi|LeftAnti|ExistenceJoin)", plan)
    return Counter(f"{name} {kind}" for name, kind in found)


def _strategy(df: DataFrame, before: DataFrame | None = None) -> str | None:
    """The joins that Spark has planned for ``df``, less those of the step before; None without any."""
    joins = _joins(df) - (_joins(before) if before is not None else Counter())
    return ", ".join(f"{n} x {name}" if n > 1 else name for name, n in sorted(joins.items())) or None


def dry_run(tables: dict[str, DataFrame]) -> DataFrame:
    """(step, n_rows, join_strategy) for each of the repair's twenty data steps.

    ``n_rows`` is the size of a mapping, or how many rows a step changes or deletes.  ``join_strategy``
    names the joins of Spark's plan for the step, which can still turn into broadcasts while running.
    Mappings are computed and stored for as long as this takes; no table is written.
    """
    spark = tables["prop_class"].sparkSession
    with temporary_results(spark):
        plan = RepairPlan(remembered(tables))
        rows = [
            (name, plan.step(name).count(), _strategy(plan.build_value_split() if name in SPLIT_VALUES else plan.build(name)))
            for name in MAPPINGS]
        for last, names in COUNTED_IN.items():
            changed = [~F.col(UPDATES[n][0]).eqNullSafe(F.col(f"__was_{UPDATES[n][0]}")) for n in names]
            counts = plan.step(last).agg(*[F.count(F.when(c, 1)) for c in changed]).first()
            for name, n in zip(names, counts):
                before = UPDATES[name][1]
                rows.append((name, n, _strategy(plan.step(name), plan.step(before) if before else None)))
        for name, (table, before) in DELETES.items():
            gone = tables[table].count() - plan.step(name).count()
            rows.append((name, gone, _strategy(plan.step(name), plan.step(before) if before else None)))
    return spark.createDataFrame(rows, "step string, n_rows bigint, join_strategy string")
