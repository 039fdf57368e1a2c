"""Views for planning and applying a repair: what is hot, when the fault struck, what to change.

* :func:`reference_fanout` - how often each value id is referred to.
* :func:`copy_generations` - rows stored three or more times, and the round that merges each.
* :func:`fault_timeline` - per day, audit entries on copies and copies seen for the first time.
* :func:`colliding_context_entries` - saved entries that a repair cuts off.
* :func:`change_set` - the repair as typed updates and deletes for the application's database.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keymend.functions.columns import utc_day
from keymend.operators.compare import differs
from keymend.operators.sizing import broadcast_if_small, small_side
from keymend.plans import steps
from keymend.plans.jobs import ROW_KEYS, checked_rows
from keymend.plans.repair import RepairPlan, deleted_rows

#: For each count of the fan-out report: the table and its columns that hold value ids.
VALUE_REFERENCES = {
    "n_contexts": ("prop_unique_ctx", steps.SLOTS),
    "n_links": ("prop_link", ("key_prop_id", "value_prop_id")),
    "n_apps": ("audit_app", ("app_name_id",)),
    "n_entries": ("audit_entry", ("audit_user_id",)),
}

#: Columns that a repair can change, per table.
REPAIRED_COLUMNS = {
    "prop_string_value": ("string_end_lower",),
    "prop_value": ("actual_type_id", "long_value"),
    "prop_unique_ctx": steps.SLOTS,
    "prop_link": ("key_prop_id", "value_prop_id"),
    "audit_entry": ("audit_app_id", "audit_user_id"),
}

#: A large group of copies is numbered in this many slices of its id range.
SLICES = 256


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def reference_fanout(tables: dict[str, DataFrame]) -> DataFrame:
    """Per value id, the contexts, links, apps and audit entries that hold it.

    A row that holds an id twice counts once, a repeated row each time. Rows are counted
    before the shuffle, so a hot id costs one row per task.
    """
    held = _union([
        tables[table].select(F.explode(F.array_distinct(F.array(*columns))).alias("value_id"), F.lit(count).alias("held_by"))
        for count, (table, columns) in VALUE_REFERENCES.items()])
    return held.where("value_id is not null").groupBy("value_id").agg(
        *[F.count_if(F.col("held_by") == count).alias(count) for count in VALUE_REFERENCES])


def copy_generations(prop_class: DataFrame, prop_string_value: DataFrame) -> DataFrame:
    """Every row of a class name or string stored three or more times, numbered by id.

    A repair merges the highest id of a group into the lowest. Merged classes are deleted, so
    the next round takes the next highest; strings stay, so every round takes the same one.
    Groups are numbered slice by slice of their id range, so that one that holds much of the
    table is shared among tasks.
    """
    classes = prop_class.where("java_class_name is not null").select(
        F.lit("prop_class").alias("table_name"), "id", F.col("java_class_name").alias("key_text"), F.lit(None).cast("bigint").alias("key_crc"))
    strings = prop_string_value.select(
        F.lit("prop_string_value").alias("table_name"), "id", F.col("string_value").alias("key_text"), F.col("string_crc").alias("key_crc"))
    rows = classes.unionByName(strings).select(F.struct("table_name", "key_text", "key_crc").alias("key"), "id")
    groups = rows.groupBy("key").agg(F.count("id").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).where("n >= 3")
    share = (F.col("id") - F.col("low")) / (F.col("high") - F.col("low") + 1)
    rows = rows.join(small_side(groups), "key").withColumn("slice", F.floor(share * SLICES))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("key", "slice").agg(F.count("id").alias("held")).select(
        "key", "slice", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("key", "slice").orderBy("id"))
    numbered = rows.withColumn("nth", nth).join(slices, ["key", "slice"]).withColumn("generation", (F.col("before") + F.col("nth")).cast("int"))
    merged = F.when((F.col("key.table_name") == "prop_class") & (F.col("generation") > 1), F.col("n") - F.col("generation") + 1).when(
        F.col("generation") == F.col("n"), 1)
    return numbered.select("key.table_name", "id", "key.key_text", "key.key_crc", "generation", merged.cast("int").alias("merged_in_round"))


def fault_timeline(audit_entry: DataFrame, value_map: DataFrame, app_map: DataFrame) -> DataFrame:
    """Per UTC day of the audit log: its entries, those on copies, and copies new to the log.

    Repeated rows are one entry. A copied app counts whether or not it has an original.
    """
    apps = small_side(app_map.select(F.col("after_problem_aa_id").alias("copied_app")).distinct())
    users = audit_entry.select("audit_user_id").distinct().join(value_map, F.col("audit_user_id") == F.col("after_problem_id"), "left_semi")
    users = small_side(users.select(F.col("audit_user_id").alias("copied_user")))
    entries = (
        audit_entry.select("id", "audit_time", utc_day("audit_time").alias("day"), "audit_app_id", "audit_user_id")
        .join(apps, F.col("audit_app_id") == F.col("copied_app"), "left")
        .join(users, F.col("audit_user_id") == F.col("copied_user"), "left"))
    on_copy = F.coalesce("copied_app", "copied_user").isNotNull()
    days = entries.groupBy("day", "id").agg(F.max(on_copy).alias("on_copy")).groupBy("day").agg(
        F.count("id").alias("n_entries"), F.count_if("on_copy").alias("n_on_copies"))
    kinds = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("copy")) for c in ("copied_app", "copied_user")])
    first_seen = (
        entries.where(on_copy).select("day", F.explode(kinds).alias("seen")).where("seen.copy is not null")
        .groupBy("seen").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("seen").alias("n_new_copies")))
    return days.join(first_seen, "day", "left").select(
        "day", "n_entries", "n_on_copies", F.coalesce("n_new_copies", F.lit(0)).cast("bigint").alias("n_new_copies"))


def colliding_context_entries(contexts: DataFrame, collisions: DataFrame, links: DataFrame) -> DataFrame:
    """Saved entries under contexts that collide with an original, so that a repair cuts them off.

    `links` are the repaired ones. `in_original` tells whether the original context holds the
    same key and value, at any position.
    """
    roots = contexts.select(F.col("id").alias("context"), "prop1_id")
    pairs = collisions.groupBy(F.col("after_problem_id").alias("context_id")).agg(F.min("before_problem_id").alias("original_context_id"))
    pairs = pairs.join(roots.toDF("context_id", "own_root"), "context_id").where("own_root is not null")
    pairs = small_side(pairs.join(roots.toDF("original_context_id", "original_root"), "original_context_id", "left"))
    entries = links.join(pairs, F.col("root_prop_id") == F.col("own_root")).select(
        "context_id", "contained_in", "prop_index", "root_prop_id", "key_prop_id", "value_prop_id", "original_context_id", "original_root").distinct()
    original_roots = broadcast_if_small(pairs.select("original_root").distinct())
    held = links.join(original_roots, F.col("root_prop_id") == F.col("original_root"), "left_semi").select(
        F.col("root_prop_id").alias("original_root"), "key_prop_id", "value_prop_id", F.lit(True).alias("held")).distinct()
    return entries.join(held, ["original_root", "key_prop_id", "value_prop_id"], "left").select(
        "context_id", "contained_in", "prop_index", "root_prop_id", "key_prop_id", "value_prop_id", "original_context_id",
        F.coalesce("held", F.lit(False)).alias("in_original"))


def _changes(name: str, rows: DataFrame, action: str) -> DataFrame:
    """One row for each key among ``rows``, which are all updated or all deleted."""
    keys, cells = ROW_KEYS[name], REPAIRED_COLUMNS[name] if action == "update" else ()

    def carried(column: str, kind: str) -> Column:
        return (F.col(column) if column in keys or column in cells else F.lit(None)).cast(kind).alias(column)

    key_columns = dict.fromkeys(k for table_keys in ROW_KEYS.values() for k in table_keys)
    cell_columns = [c for columns in REPAIRED_COLUMNS.values() for c in columns]
    return rows.select(*keys, *cells).distinct().select(
        F.lit(name).alias("table_name"), F.lit(action).alias("action"),
        *[carried(c, "bigint") for c in key_columns],
        *[carried(c, "string" if c == "string_end_lower" else "bigint") for c in cell_columns])


def change_set(plan: RepairPlan) -> DataFrame:
    """The repair as one typed update or delete for each row key that it touches.

    An update carries the new value of every column that a repair of its table can change;
    columns of other tables are NULL. Writing the updates into all rows with their key and
    removing the deleted keys gives the repaired tables. A repair that would break a unique
    key fails here too.
    """
    updates = [_changes(n, rows.where(differs(REPAIRED_COLUMNS[n])), "update") for n, rows in checked_rows(plan).items()]
    return _union(updates + [_changes(n, rows, "delete") for n, rows in deleted_rows(plan).items()])
