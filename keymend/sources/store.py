"""The seven tables of the property store and its audit log.

Tables are read as one parquet dataset each, ``<source>/<name>.parquet`` (a file or a
folder), or from a catalog database.  Filters and column pruning reach the scan, so each
plan reads only the columns it uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Table names of the store, in repair order.
STORE_TABLES = (
    "prop_class",
    "prop_string_value",
    "prop_value",
    "prop_unique_ctx",
    "prop_link",
    "audit_app",
    "audit_entry",
)

# Columns the repair reads or writes, with their Spark types.  Other columns pass through.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "prop_class": [
        ("id", "bigint"),
        ("java_class_name", "string"),
        ("java_class_name_short", "string"),
        ("java_class_name_crc", "bigint"),
    ],
    "prop_string_value": [
        ("id", "bigint"),
        ("string_value", "string"),
        ("string_end_lower", "string"),
        ("string_crc", "bigint"),
    ],
    "prop_value": [("id", "bigint"), ("actual_type_id", "bigint"), ("long_value", "bigint")],
    "prop_unique_ctx": [
        ("id", "bigint"),
        ("value1_prop_id", "bigint"),
        ("value2_prop_id", "bigint"),
        ("value3_prop_id", "bigint"),
        ("prop1_id", "bigint"),
    ],
    "prop_link": [("key_prop_id", "bigint"), ("value_prop_id", "bigint")],
    "audit_app": [("id", "bigint"), ("app_name_id", "bigint")],
    "audit_entry": [("audit_app_id", "bigint"), ("audit_user_id", "bigint")],
}


def read_store(
    spark: SparkSession,
    source: str,
    names: tuple[str, ...] = STORE_TABLES,
    fmt: str = "parquet",
    suffix: str = ".parquet",
) -> dict[str, DataFrame]:
    """Read the store's tables from a folder (``<source>/<name><suffix>``) or a database.

    ``fmt="parquet"`` reads files (a file or a folder per table); ``fmt="catalog"``
    reads ``<source>.<name>`` tables registered in the session catalog.
    """
    if fmt == "parquet":
        return {n: spark.read.parquet(f"{source.rstrip('/')}/{n}{suffix}") for n in names}
    if fmt == "catalog":
        return {n: spark.table(f"{source}.{n}") for n in names}
    raise ValueError(f"unknown format {fmt!r}")


class StoreOnDemand(dict):
    """The tables of a store folder, each opened and checked when it is first used.

    A query then needs only the tables that it reads.
    """

    def __init__(self, spark: SparkSession, source: str):
        super().__init__()
        self.spark, self.source = spark, source

    def __missing__(self, name: str) -> DataFrame:
        df = read_store(self.spark, self.source, (name,))[name]
        missing = missing_columns(df, name)
        if missing:
            raise ValueError(f"store cannot be repaired: {name}: missing or mistyped {','.join(missing)}")
        self[name] = df
        return df


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns of ``table`` that ``df`` lacks or holds with another type."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [c for c, t in REQUIRED_COLUMNS[table] if have.get(c) != t]


def check_store(tables: dict[str, DataFrame]) -> None:
    """Raise before any work when a table is absent or misses a required column."""
    problems = []
    for name in STORE_TABLES:
        if name not in tables:
            problems.append(f"{name}: table missing")
            continue
        miss = missing_columns(tables[name], name)
        if miss:
            problems.append(f"{name}: missing or mistyped {','.join(miss)}")
    if problems:
        raise ValueError("store cannot be repaired: " + "; ".join(problems))


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: ``table_name``, ``n_rows`` (repeats included), ``missing_columns``.

    ``missing_columns`` lists required columns that are absent or of another type, in
    the order of :data:`REQUIRED_COLUMNS`, joined by ',' ('' when none).  Counting is a
    metadata-friendly aggregate over each table.
    """
    parts = []
    for name in STORE_TABLES:
        df = tables[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.lit(",".join(missing_columns(df, name))).alias("missing_columns"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
