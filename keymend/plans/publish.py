"""Publish a rewritten store together with what changed, counted while it is written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from keymend.operators.compare import count_changed, remember
from keymend.operators.materialize import temporary_results
from keymend.plans.steps import SLOTS
from keymend.sources.snapshot import publish_snapshot
from keymend.sources.store import STORE_TABLES, check_store

#: Columns that removing copies can change in the rows it keeps.
CHANGED = {
    "prop_class": [],
    "prop_string_value": ["string_end_lower"],
    "prop_value": ["actual_type_id", "long_value"],
    "prop_unique_ctx": list(SLOTS),
    "prop_link": ["key_prop_id", "value_prop_id"],
    "audit_app": ["app_name_id"],
    "audit_entry": ["audit_app_id", "audit_user_id"],
}

#: Tables that keep all their rows, so that these need no count of their own beforehand.
NEVER_DELETED = ("prop_link", "audit_entry")


def remembered(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables with a copy of every column that may change."""
    return {n: remember(tables[n], CHANGED[n]) for n in STORE_TABLES}


def publish_rewritten(
    tables: dict[str, DataFrame],
    rewrite: Callable[[dict[str, DataFrame]], dict[str, DataFrame]],
    target: str,
    run_id: str | None = None,
) -> tuple[str, DataFrame]:
    """Publish what ``rewrite`` makes of the store, as a new snapshot under ``target``.

    ``rewrite`` gets the tables with copies of the columns that may change, and must pass unknown
    columns through.  Whatever it stores on the way is deleted afterwards.  Returns the run id and, per
    table, the rows before and after, changed and deleted, read back from the snapshot.
    """
    check_store(tables)
    spark = tables["prop_class"].sparkSession
    with temporary_results(spark):
        rewritten = rewrite(remembered(tables))
        counted = {n: count_changed(rewritten[n], CHANGED[n]) for n in STORE_TABLES}

        def summary(_: dict[str, DataFrame]) -> dict[str, DataFrame]:
            rows = []
            for n, (_, counts) in counted.items():
                after = counts.get["n"]
                before = after if n in NEVER_DELETED else tables[n].count()
                rows.append((n, before, after, counts.get["changed"], before - after))
            return {"_summary": spark.createDataFrame(
                rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint, rows_deleted bigint")}

        run = publish_snapshot({n: df for n, (df, _) in counted.items()}, target, run_id, extra=summary)
    return run, spark.read.parquet(f"{target.rstrip('/')}/attempts/{run}/_summary")
