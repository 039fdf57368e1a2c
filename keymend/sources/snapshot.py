"""Materialising intermediate results and publishing repaired snapshots.

Parquet has no UPDATE, DELETE or multi-table transaction, so a repair never changes its
input.  It writes a complete new snapshot and then publishes it:

    <target>/attempts/<run_id>/<table>/     the seven repaired tables of one attempt
    <target>/_started/run_id=<run_id>/      written first: the attempt exists
    <target>/_published/run_id=<run_id>/    written last: the attempt is complete

Every write goes through Spark's job commit, so a folder is either complete or holds
only hidden ``_temporary`` files that readers skip.  Readers take the newest published
attempt; an attempt that stopped half way is never published and is simply ignored by
readers and by the next run.  Nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.operators.materialize import checkpoint_dir, materialize

__all__ = [
    "checkpoint_dir",
    "latest_snapshot",
    "materialize",
    "new_run_id",
    "publish_snapshot",
    "read_snapshot",
    "stopped_attempts",
]


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def _marker(spark: SparkSession, run_id: str, state: str) -> DataFrame:
    return spark.createDataFrame([(run_id, state, time.time())], "run_id string, state string, at double")


def publish_snapshot(
    tables: dict[str, DataFrame],
    target: str,
    run_id: str | None = None,
    extra: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
) -> str:
    """Write ``tables`` as a new attempt under ``target`` and publish it; return the run id.

    ``extra``, given the tables as written, returns more tables (a summary, say) to
    write into the attempt before it is published.  Nothing is visible to
    :func:`read_snapshot` until every table is written.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    run_id = run_id or new_run_id()
    target = target.rstrip("/")
    _marker(spark, run_id, "started").drop("run_id").coalesce(1).write.mode("errorifexists").json(
        f"{target}/_started/run_id={run_id}"
    )
    base = f"{target}/attempts/{run_id}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    if extra is not None:
        written = {name: spark.read.parquet(f"{base}/{name}") for name in tables}
        for name, df in extra(written).items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
    _marker(spark, run_id, "published").drop("run_id").coalesce(1).write.mode("errorifexists").json(
        f"{target}/_published/run_id={run_id}"
    )
    return run_id


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("state string, at double, run_id string").json(folder)


def latest_snapshot(spark: SparkSession, target: str) -> str | None:
    """Run id of the newest published attempt under ``target``, or None."""
    target = target.rstrip("/")
    try:
        row = _runs(spark, f"{target}/_published").agg(F.max_by("run_id", "at").alias("r")).first()
    except Exception as exc:  # no snapshot has been published yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["r"] if row else None


def stopped_attempts(spark: SparkSession, target: str) -> list[str]:
    """Run ids that started under ``target`` but were never published (left behind)."""
    target = target.rstrip("/")
    try:
        started = _runs(spark, f"{target}/_started").select("run_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    try:
        done = _runs(spark, f"{target}/_published").select("run_id")
        started = started.join(done, "run_id", "left_anti")
    except Exception as exc:
        if not ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)):
            raise
    return sorted(r["run_id"] for r in started.distinct().collect())


def read_snapshot(
    spark: SparkSession, target: str, names: tuple[str, ...], run_id: str | None = None
) -> dict[str, DataFrame]:
    """The tables of the newest published attempt (or of ``run_id``)."""
    run_id = run_id or latest_snapshot(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"no published snapshot under {target}")
    base = f"{target.rstrip('/')}/attempts/{run_id}"
    return {n: spark.read.parquet(f"{base}/{n}") for n in names}
