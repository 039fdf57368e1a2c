"""Finding rows that store the same entity more than once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import unicode_lower


def find_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    null_keys: bool = True,
    before: str = "before_id",
    after: str = "after_id",
    rule: str = "count",
) -> DataFrame:
    """Lowest (``before``) and highest (``after``) id of every key stored more than once.

    ``null_keys`` says whether NULL key values form a group (SQL ``GROUP BY``) or never
    qualify (an ``=`` correlation).  ``rule`` picks what "more than once" means: ``count``
    keeps groups with more than one non-NULL id, ``range`` groups whose lowest and
    highest ids differ.  Middle ids of groups of three or more appear nowhere.

    One ``groupBy`` with min, max and count: all three combine map-side, so a key holding
    a large share of the rows is reduced to one row per partition before the shuffle.
    Output columns: ``keys``, ``before``, ``after``.
    """
    src = df
    if not null_keys:
        src = src.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    agg = src.groupBy(*keys).agg(
        F.min(id_col).alias(before),
        F.max(id_col).alias(after),
        F.count(id_col).alias("__dup_n"),
    )
    if rule == "count":
        agg = agg.where(F.col("__dup_n") > 1)
    elif rule == "range":
        agg = agg.where(F.col(before) != F.col(after))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return agg.select(*keys, before, after)


def map_copies(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    null_keys: bool = True,
    before: str = "before_id",
    after: str = "after_id",
) -> DataFrame:
    """Every row that isn't its key's lowest id (``after``), with that lowest id (``before``).

    Unlike :func:`find_duplicates` this covers all copies of a key, however many there are.
    ``null_keys`` says whether NULL equals NULL in a key or keeps a row out.  Only keys stored
    more than once are joined back to the rows, and AQE splits those that many rows share.
    """
    groups = find_duplicates(df, keys, id_col, null_keys, before, after, rule="range").drop(after)
    groups = groups.toDF(*[f"__key{i}" for i in range(len(keys))], before)
    same = [F.col(k).eqNullSafe(F.col(f"__key{i}")) if null_keys else F.col(k) == F.col(f"__key{i}") for i, k in enumerate(keys)]
    copies = df.join(groups, reduce(lambda a, b: a & b, same)).where(F.col(id_col) != F.col(before))
    return copies.select(F.col(id_col).alias(after), before).distinct()


def key_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    min_rows: int = 2,
    null_keys: bool = True,
) -> DataFrame:
    """Keys held by at least ``min_rows`` rows, with ``n_rows``, ``min_id`` and ``max_id``."""
    src = df
    if not null_keys:
        src = src.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (
        src.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(id_col).alias("min_id"),
            F.max(id_col).alias("max_id"),
        )
        .where(F.col("n_rows") >= min_rows)
    )


def case_variants(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    lower_name: str = "lowered",
) -> DataFrame:
    """Groups of rows equal in ``keys`` whose ``col`` differs only in letter case.

    Groups by ``keys`` and the lower-case form of ``col``; keeps groups with two or more
    distinct non-NULL values of ``col`` (compared exactly).  Columns: ``keys``,
    ``lower_name``, ``n_variants``, ``n_rows``.
    """
    return (
        df.groupBy(*keys, unicode_lower(col).alias(lower_name))
        .agg(
            F.count_distinct(F.col(col)).alias("n_variants"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_variants") >= 2)
    )
