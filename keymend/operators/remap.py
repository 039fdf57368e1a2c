"""Rewriting columns through an after -> before id mapping.

A *mapping* is a DataFrame with one row per after id.  Every operator here keeps every
input row and the column order: a left join adds the mapped value beside the row and a
``when`` picks it, which is the DataFrame form of ``UPDATE .. FROM``.  Matching is tested
with a marker column, never with ``coalesce``, so a mapping to NULL really sets NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import own_columns
from keymend.operators.materialize import materialize
from keymend.operators.nulls import not_in, present_patterns
from keymend.operators.sizing import broadcast_if_small


def _mapping(mapping: DataFrame, after: str, before: str, prefix: str) -> DataFrame:
    return mapping.select(
        F.col(after).alias(f"{prefix}after"),
        F.col(before).alias(f"{prefix}before"),
        F.lit(True).alias(f"{prefix}hit"),
    )


def narrow_mapping(
    df: DataFrame,
    on: str | Sequence[str],
    mapping: DataFrame,
    after: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """The part of ``mapping`` whose after ids occur in ``df[on]``, broadcast when small.

    ``on`` may list several columns; an id used by any of them is kept.

    The distinct values of ``on`` are combined map-side, so a large table contributes
    one row per value per task, however hot a value is.  When the narrowed mapping has
    at most ``max_bytes`` bytes it is broadcast and the large table is joined in place,
    without a shuffle; otherwise it is returned for a shuffle join.  The narrowed rows
    are checkpointed once and read by both the count and the join.
    """
    cols = [on] if isinstance(on, str) else list(on)
    keys = reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.col(c).alias("__narrow_key")) for c in cols],
    ).where(F.col("__narrow_key").isNotNull()).distinct()
    narrowed = materialize(mapping.join(keys, F.col(after) == F.col("__narrow_key"), "left_semi"))
    return broadcast_if_small(narrowed, max_bytes)


def remap_column(
    df: DataFrame,
    col: str,
    mapping: DataFrame,
    after: str = "after_id",
    before: str = "before_id",
    on: str | None = None,
    where: Column | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Set ``col`` to the mapped before id in rows whose ``on`` column is a mapped after id.

    ``on`` defaults to ``col``; ``where`` is an extra condition on the row: only rows
    meeting it go through the join, the others are passed through without a shuffle.
    Other rows, the other columns and the row count are unchanged.  Rows whose ``on`` is
    NULL never match; AQE splits a hot ``on`` value over several tasks.

    With ``narrow`` the mapping is first cut down to the ids that ``df`` uses
    (:func:`narrow_mapping`); for a large table with few distinct references (users,
    link keys) that avoids shuffling the table at all.
    """
    if narrow:
        mapping = narrow_mapping(df, on or col, mapping, after)
    if where is not None:
        # Only rows meeting ``where`` can change: join just those, pass the rest through.
        cond = F.coalesce(where, F.lit(False))
        changed = remap_column(df.where(cond), col, mapping, after, before, on)
        return changed.unionByName(df.where(~cond))
    p = "__remap_"
    joined = df.join(_mapping(mapping, after, before, p), F.col(on or col) == F.col(f"{p}after"), "left")
    hit = F.col(f"{p}hit").isNotNull()
    return joined.withColumn(col, F.when(hit, F.col(f"{p}before")).otherwise(F.col(col))).drop(
        f"{p}after", f"{p}before", f"{p}hit"
    )


def normalize_column(
    df: DataFrame,
    col: str,
    fn: Callable[[Column], Column],
    exclude: DataFrame,
    on: str,
    exclude_col: str | None = None,
) -> DataFrame:
    """Apply ``fn`` to ``col`` where that changes it and ``on`` is NOT IN ``exclude``.

    The exclusion follows SQL ``NOT IN`` (see :func:`keymend.operators.nulls.not_in`):
    a NULL in ``exclude`` blocks every row, and a NULL ``on`` is blocked by any row.
    Only rows that ``fn`` would change are tested against ``exclude``; the rest, usually
    most of the table, pass through without a shuffle.
    """
    flag = "__norm_ok"
    new = fn(F.col(col))
    differs = F.coalesce(new != F.col(col), F.lit(False))
    # Only rows that ``fn`` would change need the NOT IN test; the rest pass through.
    candidates = not_in(df.where(differs), exclude, [on], [exclude_col or on], flag=flag)
    changed = candidates.withColumn(col, F.when(F.col(flag), new).otherwise(F.col(col))).drop(flag)
    return changed.select(*own_columns(df)).unionByName(df.where(~differs))


def lookup_columns(
    df: DataFrame,
    cols: Sequence[str],
    mapping: DataFrame,
    names: Sequence[str],
    after: str = "after_id",
    before: str = "before_id",
) -> DataFrame:
    """Add, beside each column in ``cols``, its mapped before id (or NULL) as ``names[i]``."""
    out = df
    for i, (c, name) in enumerate(zip(cols, names, strict=True)):
        p = f"__look{i}_"
        m = mapping.select(F.col(after).alias(f"{p}after"), F.col(before).alias(name))
        out = out.join(m, F.col(c) == F.col(f"{p}after"), "left").drop(f"{p}after")
    return out


def remap_key_part(
    df: DataFrame,
    cols: Sequence[str],
    part: str,
    mapping: DataFrame,
    blocked: DataFrame,
    blocked_cols: Sequence[str] | None = None,
    after: str = "after_id",
    before: str = "before_id",
    where: Column | None = None,
    blocked_null_free: bool = False,
    key_patterns: Sequence[int] | None = None,
) -> DataFrame:
    """Remap one column of a composite key unless the resulting key is in ``blocked``.

    ``part`` (one of ``cols``) becomes its mapped before id when a mapping exists,
    ``where`` holds, and the key ``cols`` with ``part`` replaced is NOT IN ``blocked``
    under SQL NULL rules.  Row count and column order are unchanged.

    ``key_patterns`` are the NULL patterns (bit i for ``cols[i]``) the key columns may
    take in ``df``; given, they spare a scan of ``df``.  The plan is two left joins
    (mapping, then blocked keys) and one projection, so chained calls stay linear.
    """
    p = "__kp_"
    new = f"{p}new"
    m = mapping.select(F.col(after).alias(f"{p}after"), F.col(before).alias(new))
    looked = df.join(m, F.col(part) == F.col(f"{p}after"), "left").drop(f"{p}after")
    cand = F.col(new).isNotNull()
    if where is not None:
        cand = cand & F.coalesce(where, F.lit(False))
    key_cols = [new if c == part else c for c in cols]
    bit = 1 << list(cols).index(part)
    if key_patterns is None:
        key_patterns = present_patterns(df, cols)
    flag = f"{p}ok"
    tested = not_in(
        looked,
        blocked,
        key_cols,
        list(blocked_cols or cols),
        flag=flag,
        right_null_free=blocked_null_free,
        left_patterns=[kp | bit for kp in key_patterns],
    )
    change = cand & F.col(flag)
    return tested.withColumn(part, F.when(change, F.col(new)).otherwise(F.col(part))).select(
        *own_columns(df)
    )
