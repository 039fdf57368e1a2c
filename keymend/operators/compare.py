"""Comparing a table before and after a repair."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keymend.functions.columns import as_text, own_columns, row_key


def change_counts(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, ``rows_before``, ``rows_after``, ``rows_changed``, ``rows_deleted``.

    ``rows_changed`` is ``rows_after`` less the number of after rows that pair one to one
    with an identical before row (multiset intersection; NULLs compare equal).  Both
    sides are tagged, unioned and grouped by every column, so the comparison is a single
    shuffle with map-side combining of repeated rows, and no join.
    """
    cols = own_columns(before)
    tagged = before.select(*cols, F.lit(1).alias("__b"), F.lit(0).alias("__a")).unionByName(
        after.select(*cols, F.lit(0).alias("__b"), F.lit(1).alias("__a"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__b").alias("__nb"), F.sum("__a").alias("__na"))
    totals = per_row.agg(
        F.sum("__nb").alias("rb"),
        F.sum("__na").alias("ra"),
        F.sum(F.least("__nb", "__na")).alias("common"),
    )
    rb = F.coalesce(F.col("rb"), F.lit(0)).cast("bigint")
    ra = F.coalesce(F.col("ra"), F.lit(0)).cast("bigint")
    common = F.coalesce(F.col("common"), F.lit(0)).cast("bigint")
    return totals.select(
        F.lit(name).alias("table_name"),
        rb.alias("rows_before"),
        ra.alias("rows_after"),
        (ra - common).alias("rows_changed"),
        (rb - ra).alias("rows_deleted"),
    )


def delete_only_counts(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """:func:`change_counts` for a table the repair only deletes from (never updates).

    Every after row is an untouched before row, so ``rows_changed`` is 0 by construction
    and only the two row counts are needed.
    """
    return rewrite_counts(before, after, (), name)


def rewrite_counts(before: DataFrame, after: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """:func:`change_counts` where ``after`` carries what :func:`remember` noted of ``cols``.

    Every row tells by itself whether it changed, so rows are only counted, never grouped or moved.
    It holds under the condition of :func:`count_changed`.
    """
    tagged = before.select(F.lit(1).alias("__b"), F.lit(0).alias("__a"), F.lit(0).alias("__c")).unionByName(
        after.select(F.lit(0).alias("__b"), F.lit(1).alias("__a"), differs(cols).cast("int").alias("__c"))
    )
    rb, ra, changed = (F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("__b", "__a", "__c"))
    return tagged.agg(rb.alias("rows_before"), ra.alias("rows_after"), changed.alias("rows_changed")).select(
        F.lit(name).alias("table_name"), "rows_before", "rows_after", "rows_changed",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
    )


def remember(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a copy of each of ``cols``, for :func:`count_changed` to compare with later."""
    return df.withColumns({f"__was_{c}": F.col(c) for c in cols})


def differs(cols: Sequence[str]) -> Column:
    """Whether any of ``cols`` isn't what :func:`remember` noted."""
    return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"__was_{c}")) for c in cols], F.lit(False))


def count_changed(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, Observation]:
    """Drop what :func:`remember` added; count rows (``n``) and changed ones (``changed``) while ``df`` is written.

    That spares reading the table again to compare it.  It gives the same as :func:`change_counts`
    if no changed row comes to equal a former row that has changed or gone itself.  That holds where
    references only ever move to rows that stay.
    """
    changed = F.count(F.when(differs(cols), 1))
    counts = Observation()
    return df.observe(counts, F.count(F.lit(1)).alias("n"), changed.alias("changed")).drop(*[f"__was_{c}" for c in cols]), counts


def change_log(
    kept: DataFrame | None, deleted: DataFrame | None, key_cols: Sequence[str], cols: Sequence[str], name: str
) -> DataFrame:
    """Every deleted row and every changed cell of a rewritten table.

    ``kept`` are the rewritten rows with what :func:`remember` noted of ``cols``, ``deleted`` the rows that
    went; None where a table has no such rows.  Rows are identified by ``key_cols``; ``row_key`` is the key
    in decimal, joined by '/'.  Repeated identical rows count once: only changed and deleted rows are
    shuffled for that.  Columns: ``table_name``, ``row_key``, ``change`` ('delete' or 'update'),
    ``column_name``, ``old_value``, ``new_value``.
    """
    parts = []
    if deleted is not None:
        none = F.lit(None).cast("string")
        parts.append(deleted.select(*key_cols).distinct().select(
            F.lit(name).alias("table_name"), row_key(*key_cols).alias("row_key"), F.lit("delete").alias("change"),
            none.alias("column_name"), none.alias("old_value"), none.alias("new_value")))
    if kept is not None:
        cells = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"), as_text(F.col(f"__was_{c}")).alias("old_value"),
                as_text(F.col(c)).alias("new_value"), differs([c]).alias("changed"))
            for c in cols])
        changed = kept.where(differs(cols)).select(*key_cols, *cols, *[f"__was_{c}" for c in cols]).distinct()
        parts.append(changed.select(row_key(*key_cols).alias("row_key"), F.explode(cells).alias("cell")).where("cell.changed").select(
            F.lit(name).alias("table_name"), "row_key", F.lit("update").alias("change"),
            "cell.column_name", "cell.old_value", "cell.new_value"))
    return reduce(lambda a, b: a.unionByName(b), parts)
