"""Check that a repair changes which rows are referred to, but not what they say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.operators.materialize import materialize, temporary_results
from keymend.operators.sizing import broadcast_if_small
from keymend.plans.jobs import ROW_KEYS
from keymend.plans.publish import CHANGED, remembered
from keymend.plans.repair import repair
from keymend.plans.steps import STRING_CLASS

#: The tables whose references are compared.
COMPARED = ("prop_unique_ctx", "prop_link", "audit_entry")


def value_contents(tables: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """(id, content) for the distinct ids that have one: the value's class name with its text or number."""
    classes = broadcast_if_small(
        tables["prop_class"].where(F.col("java_class_name").isNotNull()).select(F.col("id").alias("class_id"), "java_class_name"))
    values = tables["prop_value"].join(ids, "id", "left_semi").select("id", "actual_type_id", "long_value")
    values = values.join(classes, F.col("actual_type_id") == F.col("class_id"))
    is_string = F.col("java_class_name") == STRING_CLASS
    strings = tables["prop_string_value"].select(F.col("id").alias("string_id"), "string_value")
    content = F.struct("java_class_name", "string_value", F.when(~is_string, F.col("long_value")).alias("number"))
    return values.join(strings, is_string & (F.col("long_value") == F.col("string_id")), "left").select("id", content.alias("content"))


def _moves(rows: DataFrame, table: str) -> DataFrame:
    """How many row keys refer to which id before and after, per column; repeated rows count once."""
    cols = CHANGED[table]
    once = rows.select(*ROW_KEYS[table], *[F.struct(F.col(f"__was_{c}").alias("was"), F.col(c).alias("now")).alias(f"__{c}") for c in cols]).distinct()
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__{c}").alias("ids")) for c in cols]))
    return once.select(each.alias("r")).groupBy("r.column_name", "r.ids.was", "r.ids.now").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), "column_name", "was", "now", "n")


def _app_names(moves: DataFrame, apps: DataFrame, col: str) -> DataFrame:
    """Replace app ids by the value that names the app, or NULL."""
    names = broadcast_if_small(apps.select(F.col("id").alias("app_id"), F.col("app_name_id").alias("app_name")))
    joined = moves.join(names, (F.col("column_name") == "audit_app_id") & (F.col(col) == F.col("app_id")), "left")
    return joined.withColumn(col, F.when(F.col("column_name") == "audit_app_id", F.col("app_name")).otherwise(F.col(col))).drop("app_id", "app_name")


def compare_content(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per reference column: row keys whose content is the same, lost or changed.

    ``after`` holds the rewritten tables with the former references beside the new ones, as
    :func:`keymend.plans.publish.remembered` gives them, so that no table is joined to its former self.
    Rows are counted per pair of ids first, so texts are looked up once for each id and not for each row.
    """
    moves = reduce(lambda a, b: a.unionByName(b), [_moves(after[t], t) for t in COMPARED])
    moves = materialize(_app_names(_app_names(moves, before["audit_app"], "was"), after["audit_app"], "now"))
    for tables, col in ((before, "was"), (after, "now")):
        said = value_contents(tables, moves.select(F.col(col).alias("id")).distinct())
        moves = moves.join(said.withColumnRenamed("id", "value_id").withColumnRenamed("content", f"said_{col}"), F.col(col) == F.col("value_id"), "left").drop("value_id")
    same = F.col("said_was").eqNullSafe(F.col("said_now"))
    lost = ~same & F.col("said_now").isNull()
    counts = moves.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(same, F.col("n"))).alias("n_same"), F.sum(F.when(lost, F.col("n"))).alias("n_lost"),
        F.sum(F.when(~same & ~lost, F.col("n"))).alias("n_changed"))
    all_columns = moves.sparkSession.createDataFrame([(t, c) for t in COMPARED for c in CHANGED[t]], "table_name string, column_name string")
    return F.broadcast(all_columns).join(counts, ["table_name", "column_name"], "left").fillna(0, ["n_rows", "n_same", "n_lost", "n_changed"])


def content_check(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`compare_content` of the store and its repaired form: seven rows."""
    spark = tables["prop_class"].sparkSession
    with temporary_results(spark):
        compared = compare_content(tables, repair(remembered(tables), check=True).tables)
        return spark.createDataFrame(compared.collect(), compared.schema)  # one row for each column
