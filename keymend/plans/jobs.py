"""Whole-store jobs built on :class:`keymend.plans.repair.RepairPlan`.

* :func:`publish_mappings` - the intermediate mappings as named tables, for review.
* :func:`change_log` - every cell and row the repair would change, before publishing.
* :func:`rerun_summary` - what a second run over the published output still changes.
* :func:`repair_to_fixpoint` - repeat the repair until a round changes nothing.
* :func:`resume_repair` - rerun after an interrupted attempt, ignoring its leftovers.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.operators.compare import change_log as table_change_log
from keymend.operators.materialize import materialize, store, temporary_results
from keymend.plans.publish import CHANGED
from keymend.plans.repair import (
    CHECKED_TABLES,
    MAPPINGS,
    RepairPlan,
    check_unique_keys,
    deleted_rows,
    plan_summary,
    repair,
    repair_store,
    rewritten_rows,
)
from keymend.sources.snapshot import (
    new_run_id,
    publish_snapshot,
    read_snapshot,
    stopped_attempts,
)
from keymend.sources.store import STORE_TABLES, check_store

log = logging.getLogger(__name__)

# Columns that identify a row in each table, for review output.
ROW_KEYS = {name: ["id"] for name in STORE_TABLES}
ROW_KEYS["prop_link"] = ["root_prop_id", "contained_in", "prop_index"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish_mappings(plan: RepairPlan, database: str, location: str) -> DataFrame:
    """Write the seven mappings as tables ``<database>.<mapping>`` and return their sizes.

    Each run writes its files to a new folder under ``location`` and repoints the
    catalog tables at it, replacing the tables of an earlier run; earlier files are
    left in place.  Returns ``mapping_name``, ``n_rows`` read from the written tables.
    """
    spark = plan.tables["prop_class"].sparkSession
    run = new_run_id()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    parts = []
    for name in MAPPINGS:
        path = f"{location.rstrip('/')}/{run}/{name}"
        plan.step(name).write.mode("errorifexists").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        parts.append(
            spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .select(F.lit(name).alias("mapping_name"), "n_rows")
        )
    return _union(parts)


def checked_rows(plan: RepairPlan) -> dict[str, DataFrame]:
    """The rows of :func:`rewritten_rows`, once no unique key would break.

    The checked tables are stored, so that the check and the caller share one computation.
    """
    kept = rewritten_rows(plan)
    kept |= {name: store(kept[name]) for name in CHECKED_TABLES}
    check_unique_keys(kept)
    return kept


def change_log(plan: RepairPlan) -> DataFrame:
    """Every deleted row and changed cell the repair makes, per table.

    A repair that would break a unique key fails here as it does when publishing.
    """
    kept, deleted = checked_rows(plan), deleted_rows(plan)
    return _union([table_change_log(kept.get(n), deleted.get(n), ROW_KEYS[n], CHANGED[n], n) for n in STORE_TABLES])


def rerun_summary(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Repair, publish, then summarise a second repair of the published tables."""
    spark = tables["prop_class"].sparkSession
    run, _ = repair_store(tables, target)
    published = read_snapshot(spark, target, STORE_TABLES, run)
    return repair(published, check=True).summary()


def repair_to_fixpoint(tables: dict[str, DataFrame], target: str) -> tuple[str, DataFrame]:
    """Repeat the repair on its own output until a round changes and deletes nothing.

    A round merges the lowest and highest id of each key, so a row stored n times takes n
    rounds. Tables that a round leaves alone are carried forward as they are; the others are
    checkpointed, and only the last round's tables are published under ``target``. Returns
    the run id and one summary row per round and table (``round`` from 1).  A round that
    breaks a unique key fails the job before anything is published.
    """
    check_store(tables)
    spark = tables["prop_class"].sparkSession
    with temporary_results(spark):
        current, rounds, changed = tables, [], ["all"]
        while changed:
            plan = RepairPlan(current)
            final = plan.final_tables()
            summ = materialize(plan_summary(plan, final).withColumn("round", F.lit(len(rounds) + 1)))
            rounds.append(summ.select("round", "table_name", "rows_before", "rows_after", "rows_changed", "rows_deleted"))
            # At most seven names come back.
            changed = [r[0] for r in summ.where("rows_changed > 0 or rows_deleted > 0").select("table_name").collect()]
            current = {n: materialize(final[n]) if n in changed else current[n] for n in current}
            check_unique_keys(current)
        run = publish_snapshot(current, target, extra=lambda _: {"_rounds": _union(rounds)})
    return run, spark.read.parquet(f"{target.rstrip('/')}/attempts/{run}/_rounds")


def resume_repair(tables: dict[str, DataFrame], target: str) -> tuple[str, DataFrame, list[str]]:
    """Repair into ``target`` after an interrupted attempt.

    Attempts that started but were never published are detected and left alone: they
    are invisible to readers, and this run writes a fresh attempt of its own, so no
    change is applied twice and nothing of the stopped attempt reaches the result.
    Returns the run id, the summary and the ids of the stopped attempts it found.
    """
    spark = tables["prop_class"].sparkSession
    stopped = stopped_attempts(spark, target)
    if stopped:
        log.warning("ignoring %d unpublished attempt(s) under %s: %s", len(stopped), target, stopped)
    run, summ = repair_store(tables, target)
    return run, summ, stopped
