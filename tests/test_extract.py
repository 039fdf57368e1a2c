"""Dividing a table into parts that hold every row exactly once."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from keymend.sources.extract import extract_store, spark_database, split_table
from keymend.sources.snapshot import read_snapshot
from keymend.sources.store import STORE_TABLES, read_store
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def views(spark):
    return spark_database(spark, {})


@pytest.fixture(scope="module")
def uneven(spark):
    """Made-up rows: a third of them with one value, a sixth with NULL, some twice, some below zero."""
    draw = random.Random(9)
    day = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(3000):
        value = 77 if i % 3 == 0 else None if i % 6 == 1 else draw.randint(-500, 500)
        rows += [(i if i % 50 else None, value, None if value is None else day + dt.timedelta(hours=value, microseconds=i % 2))] * (2 if i % 40 == 0 else 1)
    spark.createDataFrame(rows, "n long, v long, at timestamp").createOrReplaceTempView("uneven_rows")
    return rows


@pytest.mark.parametrize(("column", "spread_by", "n"), [("v", "n", 8), ("v", None, 8), ("at", "n", 5), ("n", "n", 3), ("v", "n", 1), ("v", "v", 64)])
def test_every_row_is_in_one_part(spark, views, uneven, column, spread_by, n):
    parts = split_table(views, "uneven_rows", column, n, spread_by)
    got = [[tuple(r) for r in spark.table("uneven_rows").where(p).collect()] for p in parts]
    assert Counter(r for part in got for r in part) == Counter(uneven)
    if (column, spread_by, n) == ("v", "n", 8):  # the frequent value and the NULLs are divided too
        assert max(map(len, got)) < len(uneven) / 4


@pytest.mark.parametrize("column", ["v", "at", "n"])
def test_tiles_are_found_without_numbering_all_rows_in_one_task(spark, views, uneven, column):
    asked = []
    split_table(replace(views, query=lambda sql: asked.append(sql) or spark.sql(sql)), "uneven_rows", column, 8, "n")
    assert not [sql for sql in asked if " OVER " in sql]
    numbered = spark.sql(f"SELECT {column} AS c, NTILE(8) OVER (ORDER BY {column}) AS tile FROM uneven_rows WHERE {column} IS NOT NULL")
    exact = numbered.groupBy("tile").agg(F.min("c"), F.max("c"), F.count("c")).orderBy("tile").drop("tile").collect()
    assert views.tiles("uneven_rows", column, 8) == [tuple(r) for r in exact]


def test_a_column_without_values(spark, views):
    spark.createDataFrame([(1, None)] * 5, "n long, v long").createOrReplaceTempView("no_values")
    assert sum(spark.table("no_values").where(p).count() for p in split_table(views, "no_values", "v", 4, "n")) == 5


def test_extract_equals_its_source(spark, scratch):
    source = read_store(spark, f"{data_dir()}/odd")
    views = spark_database(spark, {f"app_{name}": df for name, df in source.items()})
    split_by = {"audit_entry": ("audit_time", "id"), "prop_link": ("key_prop_id", "root_prop_id")}
    report = {r["table_name"]: r for r in extract_store(spark, views, scratch, "app_", 4, split_by).collect()}
    stored = read_snapshot(spark, scratch, STORE_TABLES)
    for name, df in source.items():
        assert stored[name].columns == df.columns
        assert report[name]["n_rows"] == df.count()
        assert df.exceptAll(stored[name]).isEmpty() and stored[name].exceptAll(df).isEmpty()
    assert report["audit_entry"]["n_parts"] > 1 and report["prop_link"]["n_parts"] > 1
