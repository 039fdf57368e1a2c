"""SQL ``NOT IN`` over one or more columns, with its three-valued NULL rules.

``(l1, .., lk) NOT IN (SELECT r1, .., rk ...)`` is TRUE only when every right row is
definitely different: some column is non-NULL on both sides and differs.  So a right row
*blocks* a left row when the two agree on every column where both are non-NULL.  A NULL
on either side matches anything; an empty right side blocks nothing.

Spark plans a multi-column ``NOT IN`` as a broadcast nested-loop join, which broadcasts
the whole right side.  Here the rows are split by NULL pattern instead: for a left
pattern L and a right pattern R the blocking test is an equi-join on the columns that are
non-NULL in both (L & R), so every comparison is a hash join that Spark can shuffle or,
with AQE, broadcast once it has measured the side.  Only the patterns that occur are
planned; finding them costs one small aggregate per side (at most 2**k rows come back),
skipped where the caller already knows them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.columns import null_pattern


def present_patterns(df: DataFrame, cols: Sequence[str]) -> list[int]:
    """NULL patterns (bit i set when column i is not NULL) that occur in ``df``."""
    rows = df.select(null_pattern(cols).alias("p")).distinct().collect()
    return sorted(int(r["p"]) for r in rows)


def present_patterns_both(
    left: DataFrame, left_cols: Sequence[str], right: DataFrame, right_cols: Sequence[str]
) -> tuple[list[int], list[int]]:
    """:func:`present_patterns` of two DataFrames in one Spark job."""
    tagged = left.select(F.lit(0).alias("side"), null_pattern(left_cols).alias("p")).unionByName(
        right.select(F.lit(1).alias("side"), null_pattern(right_cols).alias("p"))
    )
    rows = tagged.distinct().collect()
    return (
        sorted(int(r["p"]) for r in rows if r["side"] == 0),
        sorted(int(r["p"]) for r in rows if r["side"] == 1),
    )


def not_in(
    left: DataFrame,
    right: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str] | None = None,
    flag: str | None = None,
    right_null_free: bool = False,
    left_patterns: Sequence[int] | None = None,
    equal_known: bool = False,
) -> DataFrame:
    """Rows of ``left`` whose ``left_cols`` tuple is NOT IN ``right_cols`` of ``right``.

    With ``flag`` set, every left row is kept and a boolean column of that name says
    whether the test is TRUE (FALSE and unknown both give False).  Left columns and
    their order are preserved.

    ``right_null_free`` tells that the right columns hold no NULL (skipping the scan of
    the right side).  ``left_patterns`` lists the NULL patterns of the left rows whose
    answer matters (skipping the scan of the left side); rows of other patterns come out
    as TRUE.  With one column both left patterns are assumed, which costs nothing.
    ``equal_known`` tells that the caller has looked up equal keys without NULLs already:
    only pairs of rows with a NULL on either side are compared.

    Plan: with no NULL on either side this is one hash ``left_anti`` join.  Otherwise
    every (left pattern L, right pattern R) pair adds one left join against the distinct
    right keys on the columns non-NULL in both, restricted to left rows of pattern L; a
    pair with no such column blocks every left row of pattern L outright.  The plan stays
    a single linear chain of joins, whatever the patterns.
    """
    right_cols = list(right_cols or left_cols)
    left_cols = list(left_cols)
    k = len(left_cols)
    if len(right_cols) != k or k == 0:
        raise ValueError("not_in needs the same, non-zero number of columns on both sides")
    full = (1 << k) - 1
    prefix = "__notin_"
    if left_patterns is not None:
        lps = sorted(set(left_patterns))
    elif k == 1:
        lps = [0, 1]
    else:
        lps = None
    if right_null_free:
        right_patterns = [full]
        if lps is None:
            lps = present_patterns(left, left_cols)
    elif lps is None:
        lps, right_patterns = present_patterns_both(left, left_cols, right, right_cols)
    else:
        right_patterns = present_patterns(right, right_cols)

    if not right_patterns or not lps:
        return left.withColumn(flag, F.lit(True)) if flag else left

    def keys_on(idx: list[int], r: int, tag: str) -> DataFrame:
        part = right if len(right_patterns) == 1 else right.where(null_pattern(right_cols) == r)
        return part.select(
            *[F.col(right_cols[i]).alias(f"{prefix}{tag}k{i}") for i in idx]
        ).distinct()

    def key_cond(idx: list[int], tag: str):
        return reduce(
            lambda a, b: a & b, [F.col(left_cols[i]) == F.col(f"{prefix}{tag}k{i}") for i in idx]
        )

    if flag is None and lps == [full] and right_patterns == [full] and not equal_known:
        return left.join(keys_on(list(range(k)), full, ""), key_cond(list(range(k)), ""), "left_anti")

    code = null_pattern(left_cols)
    out = left
    blocked = []
    hit_cols = []
    for li, lp in enumerate(lps):
        in_pattern = F.lit(True) if len(lps) == 1 else code == F.lit(lp)
        for ri, rp in enumerate(right_patterns):
            shared = lp & rp
            if equal_known and shared == full:
                continue
            if shared == 0:
                # A right row with NULL wherever this left pattern has a value blocks it.
                blocked.append(in_pattern)
                continue
            idx = [i for i in range(k) if shared >> i & 1]
            tag = f"{li}_{ri}_"
            hit = f"{prefix}hit{tag}"
            keys = keys_on(idx, rp, tag).withColumn(hit, F.lit(True))
            cond = key_cond(idx, tag)
            if len(lps) > 1:
                cond = cond & in_pattern
            out = out.join(keys, cond, "left").drop(*[f"{prefix}{tag}k{i}" for i in idx])
            hit_cols.append(hit)
            blocked.append(F.col(hit).isNotNull())
    ok = ~reduce(lambda a, b: a | b, blocked) if blocked else F.lit(True)
    if flag is not None:
        return out.withColumn(flag, ok).drop(*hit_cols)
    return out.where(ok).drop(*hit_cols)
