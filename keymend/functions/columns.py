"""Small Column builders.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_lower(c: ColumnOrName) -> Column:
    """Locale-independent Unicode lower case (for example 'Ü' to 'ü', 'İ' to 'i' + U+0307)."""
    return F.lower(_col(c))


def as_text(c: ColumnOrName) -> Column:
    """A value as review text: integers in decimal, strings as they are, NULL as NULL."""
    return _col(c).cast("string")


def row_key(*cols: ColumnOrName) -> Column:
    """A printable row identifier: the columns in decimal, joined by '/'."""
    if len(cols) == 1:
        return as_text(cols[0])
    return F.concat_ws("/", *[as_text(c) for c in cols])


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    return F.trunc(utc_day(ts), "month")


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def null_pattern(cols: Sequence[ColumnOrName]) -> Column:
    """Bit mask of the listed columns that are not NULL (bit i for column i)."""
    code = F.lit(0)
    for i, c in enumerate(cols):
        code = code + F.when(_col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return code


def lookup_guard(n_matches: ColumnOrName, probe: ColumnOrName, message: str) -> Column:
    """A join condition that fails the query when a probe row matches several lookup rows.

    ``n_matches`` is the size of the matched lookup group and ``probe`` a never-NULL
    column of the probing side.  Referencing both sides keeps the condition in the join,
    so it is evaluated for matched pairs only and cannot be pushed into the lookup side
    or pruned away with an unused column.
    """
    return F.when(
        (_col(n_matches) > 1) & _col(probe).isNotNull(),
        F.raise_error(F.lit(message)),
    ).otherwise(F.lit(True))


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of a table by name, whatever characters the names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
