"""Unique-key collisions caused by remapping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import own_columns
from keymend.operators.nulls import not_in, present_patterns


def split_collisions(
    df: DataFrame,
    id_col: str,
    col: str,
    mapping: DataFrame,
    rest: Sequence[str],
    after: str = "after_id",
    before: str = "before_id",
    mapped: str = "mapped",
    holder: str = "holder_id",
) -> DataFrame:
    """Rows due to be remapped, each marked by whether its new unique key is taken or free.

    Rows whose ``col`` is a mapped after id get ``mapped`` = the before id, which must not be
    NULL; the new key is (``mapped``, *``rest``).  ``n_holders`` counts the rows of ``df`` that
    hold it, all columns non-NULL, and ``holder`` is the lowest id among them.  ``free`` tells
    that the new key is NOT IN the keys of ``df``; by SQL's NULL rules a row may be neither
    held nor free.

    One outer join answers both questions where no key holds a NULL; each NULL pattern that
    occurs adds a join with the rows of that pattern.  Keys are grouped before the join
    (map-side combined), and only rows whose ``col`` is a mapping target or NULL are read for it.
    """
    p = "__coll_"
    pairs = mapping.select(F.col(after).alias(f"{p}after"), F.col(before).alias(mapped))
    due = df.join(pairs, F.col(col) == F.col(f"{p}after")).drop(f"{p}after")
    targets = mapping.select(F.col(before).alias(f"{p}target")).distinct()
    holders = df.join(targets, F.col(col) == F.col(f"{p}target"), "left_semi")
    taken = (
        holders.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rest], F.lit(True)))
        .groupBy(F.col(col).alias(f"{p}key"), *[F.col(c).alias(f"{p}r_{c}") for c in rest])
        .agg(F.min(id_col).alias(holder), F.count(F.lit(1)).alias(f"{p}n"))
    )
    same = [F.col(mapped) == F.col(f"{p}key")] + [F.col(c) == F.col(f"{p}r_{c}") for c in rest]
    marked = due.join(taken, reduce(lambda a, b: a & b, same), "left").select(
        *own_columns(due), holder, F.coalesce(f"{p}n", F.lit(0)).alias("n_holders")
    )
    new_key, patterns = [mapped, *rest], present_patterns(due, [mapped, *rest])
    keys = df.where(F.col(col).isNull()).unionByName(holders)
    marked = not_in(marked, keys, new_key, [col, *rest], flag="free", left_patterns=patterns, equal_known=True)
    return marked.withColumn("free", F.col("free") & (F.col("n_holders") == 0))


def find_key_collisions(
    looked_up: DataFrame,
    df: DataFrame,
    id_col: str,
    mapped_cols: Sequence[str],
    key_cols: Sequence[str],
    holder: str = "holder_id",
) -> DataFrame:
    """Pair each row whose key is fully mapped with the row already holding the mapped key.

    ``looked_up`` carries the mapped key in ``mapped_cols`` (NULL when unmapped); rows
    with any NULL there are skipped.  ``df`` holds the current keys in ``key_cols``.
    Returns the ``looked_up`` columns plus ``holder`` (the id of the holding row), one
    row per pair.
    """
    p = "__coll_"
    full = looked_up.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in mapped_cols]))
    keys = df.select(F.col(id_col).alias(holder), *[F.col(c).alias(f"{p}{i}") for i, c in enumerate(key_cols)])
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{p}{i}") for i, c in enumerate(mapped_cols)])
    return full.join(keys, cond, "inner").select(*looked_up.columns, holder)
