"""Copy the store out of the application's database, its large tables in parts read side by side.

A table is divided by any column whose values have an order.  The database says how its rows are
spread; the parts' conditions then fit together by construction: whatever bounds they use, every row
meets exactly one of them, NULLs and repeated rows included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.sources.snapshot import publish_snapshot, read_snapshot
from keymend.sources.store import STORE_TABLES

#: Column that divides each table, and one that divides the rows of a very frequent value further.
SPLIT_BY = {
    "prop_class": ("id", "id"), "prop_string_value": ("id", "id"), "prop_value": ("id", "id"), "prop_unique_ctx": ("id", "id"),
    "prop_link": ("root_prop_id", "prop_index"), "audit_app": ("id", "id"), "audit_entry": ("id", "id")}


@dataclass
class Database:
    """How to ask a database a query, read a table by one condition per part, and see how a column is spread.

    ``tiles``, given a table, a column and a number, returns (lowest, highest, rows) of that many equally
    large groups of rows in the order of the column, without its NULLs.
    """

    query: Callable[[str], DataFrame]
    read: Callable[[str, list[str]], DataFrame]
    tiles: Callable[[str, str, int], list[tuple]]


def jdbc_database(spark: SparkSession, url: str, properties: dict[str, str]) -> Database:
    """A database behind a JDBC driver; each part of a table is read through its own connection."""

    def query(sql: str) -> DataFrame:
        return spark.read.jdbc(url, f"({sql}) q", properties=properties)

    def tiles(table: str, column: str, n: int) -> list[tuple]:
        return [tuple(t) for t in query(
            f"SELECT MIN(c) AS lo, MAX(c) AS hi, COUNT(*) AS n FROM (SELECT {column} AS c, NTILE({n}) OVER (ORDER BY {column}) AS tile "
            f"FROM {table} WHERE {column} IS NOT NULL) t GROUP BY tile").collect()]

    return Database(query, lambda table, parts: spark.read.jdbc(url, table, predicates=parts, properties=properties), tiles)


def estimated_tiles(df: DataFrame, column: str, n: int) -> list[tuple]:
    """(lowest, highest, rows) of ``n`` equally large groups of rows in the order of ``column``.

    Spark would number all rows of a table in one task.  Here each task summarises its values instead, so
    a group's edge may lie off by a ten-thousandth of the rows, or a hundredth of a group if that is less.
    """
    values = df.select(F.expr(column).alias("c")).where("c is not null")
    total = values.count()
    sizes = [size for i in range(n) if (size := total // n + (i < total % n))]
    edges = [rank for end, size in zip(accumulate(sizes), sizes) for rank in (end - size + 0.5, end - 0.5)]
    if not edges:
        return []
    found = values.agg(F.percentile_approx("c", [rank / total for rank in edges], max(10_000, 100 * n))).first()[0]
    return list(zip(found[::2], found[1::2], sizes))


def spark_database(spark: SparkSession, tables: dict[str, DataFrame]) -> Database:
    """Tables that Spark itself can read, asked and read in parts like a database's."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return Database(
        spark.sql,
        lambda table, parts: reduce(lambda a, b: a.unionAll(b), [spark.table(table).where(p) for p in parts]),
        lambda table, column, n: estimated_tiles(spark.table(table), column, n))


def _literal(value: object) -> str:
    return f"TIMESTAMP '{value}'" if isinstance(value, dt.datetime) else f"DATE '{value}'" if isinstance(value, dt.date) else str(value)


def _spread(condition: str, column: str, n: int) -> list[str]:
    """Divide the rows of one condition over ``n`` parts by the remainders of a whole-number column.

    Dividing by a prime first keeps numbers that go in steps from meeting in one part.
    """
    return [f"{condition} AND COALESCE(ABS(MOD(MOD({column}, 1009), {n})), 0) = {i}" for i in range(n)] if n > 1 else [condition]


def part_conditions(column: str, tiles: list[tuple], n_nulls: int = 0, spread_by: str | None = None) -> list[str]:
    """SQL conditions of which every row meets exactly one.

    ``tiles`` are (lowest, highest, rows) of equally large groups of rows in the order of ``column``. A
    value that fills groups of its own gets as many parts, divided by ``spread_by``. So do NULLs.
    """
    size = max([n for _, _, n in tiles], default=max(n_nulls, 1))
    full: dict[object, int] = {}
    for low, high, _ in tiles:
        if low == high:
            full[low] = full.get(low, 0) + 1
    cuts = sorted({low for low, _, _ in tiles})
    null_parts = -(-n_nulls // size) if spread_by else 1
    parts = _spread(f"{column} IS NULL", spread_by or column, null_parts)
    for i, low in enumerate(cuts):
        above = f" AND {column} < {_literal(cuts[i + 1])}" if i + 1 < len(cuts) else ""
        at = _literal(low)
        if i == 0:
            parts.append(f"{column} < {at}")  # nothing, unless rows were added since
        if full.get(low, 0) > 1 and spread_by:
            parts += [*_spread(f"{column} = {at}", spread_by, full[low]), f"{column} > {at}{above}"]
        else:
            parts.append(f"{column} >= {at}{above}")
    return parts if cuts else [*parts, f"{column} IS NOT NULL"]


def split_table(db: Database, table: str, column: str, n: int, spread_by: str | None = None) -> list[str]:
    """Conditions for about ``n`` parts of a table, by how the database says its rows are spread."""
    n_nulls = db.query(f"SELECT COUNT(*) AS n FROM {table} WHERE {column} IS NULL").first()[0]
    return part_conditions(column, db.tiles(table, column, n), int(n_nulls), spread_by)


def extract_store(
    spark: SparkSession, db: Database, target: str, prefix: str = "", parts: int = 16, split_by: dict[str, tuple[str, str | None]] | None = None,
) -> DataFrame:
    """Copy the seven tables ``<prefix><name>`` into a new snapshot: table_name, n_rows, n_parts.

    ``split_by`` gives, for any table, the column that divides it and a whole-number column to divide
    very frequent values by.  With ``parts`` of 1 a table is read at once.  Writers must be stopped meanwhile.
    """
    columns = SPLIT_BY | (split_by or {})
    conditions = {n: split_table(db, prefix + n, columns[n][0], parts, columns[n][1]) if parts > 1 else ["1 = 1"] for n in STORE_TABLES}
    run = publish_snapshot({n: db.read(prefix + n, conditions[n]) for n in STORE_TABLES}, target)
    stored = read_snapshot(spark, target, STORE_TABLES, run)
    return reduce(lambda a, b: a.unionByName(b), [
        stored[n].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows", F.lit(len(conditions[n])).alias("n_parts"))
        for n in STORE_TABLES])
