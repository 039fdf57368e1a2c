"""Reliable materialisation of intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` reliably in the checkpoint folder and cut its lineage.

    Used for results that several later steps read: they are computed once, survive the
    loss of executors, and keep later plans short.  Inside :func:`temporary_results` they
    go to the folder of that block instead.
    """
    if _run_folder.get():
        return store(df)
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Store ``df`` like :func:`materialize`, but as parquet, and return it read back.

    For wide results: columns are compressed, and later steps read only those they need.
    """
    path = f"{_run_folder.get() or checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def stored_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Store ``df`` like :func:`store`, but only until the end of the block.

    For large results of single steps. What is built on them has to be stored inside the block.
    """
    path = f"{_run_folder.get() or checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        _delete(df.sparkSession, path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[str]:
    """Keep all results stored inside the block in one new folder, and delete it at the end.

    DataFrames built on them can't be used afterwards, so write what the block is for inside it.
    A block within another one shares the outer folder.
    """
    if _run_folder.get():
        yield _run_folder.get()
        return
    folder = f"{checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
    token = _run_folder.set(folder)
    try:
        yield folder
    finally:
        _run_folder.reset(token)
        _delete(spark, folder)
