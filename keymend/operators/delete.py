"""Deleting rows by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delete_matching(df: DataFrame, col: str, ids: DataFrame, ids_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not among ``ids[ids_col]`` (``DELETE .. WHERE col IN``).

    A hash ``left_anti`` join: rows with a NULL ``col`` are never deleted, as with SQL
    ``IN``.  Columns and their order are unchanged.
    """
    drop = ids.select(F.col(ids_col).alias("__del_id"))
    return df.join(drop, F.col(col) == F.col("__del_id"), "left_anti")
