"""The whole repair: every step wired together, checked, summarised and published.

:class:`RepairPlan` builds each step once, on demand.  Mappings that several later steps
read are materialised in the checkpoint folder, so they are computed once, survive lost
executors and keep later plans short; materialising also evaluates their lookup guards,
so an ambiguous original fails the run before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.operators.compare import change_counts, delete_only_counts, remember, rewrite_counts
from keymend.operators.duplicates import key_groups
from keymend.operators.materialize import materialize
from keymend.operators.nulls import present_patterns
from keymend.operators.remap import narrow_mapping
from keymend.operators.sizing import broadcast_if_small
from keymend.plans import steps
from keymend.plans.publish import CHANGED, publish_rewritten
from keymend.sources.store import STORE_TABLES, StoreOnDemand, check_store

# The step whose result is each table's final state.
FINAL_STEP = {
    "prop_class": "class_delete",
    "prop_string_value": "string_lowercase",
    "prop_value": "value_delete",
    "prop_unique_ctx": "context_remap_slot3",
    "prop_link": "link_value_remap",
    "audit_app": "audit_app_delete",
    "audit_entry": "audit_entry_user_remap",
}

# Intermediate mappings, in the order they are built.
MAPPINGS = (
    "class_duplicates",
    "string_duplicates",
    "value_duplicates",
    "value_movable",
    "context_lookup",
    "context_collisions",
    "audit_app_duplicates",
)

# Tables the repair only deletes from: their surviving rows are never rewritten.
DELETE_ONLY = ("prop_class", "audit_app")


class RepairFailed(RuntimeError):
    """The repaired tables break a unique key; nothing may be published."""


class RepairPlan:
    """Lazy, memoised DataFrames for every step of one repair of ``tables``.

    ``tables`` maps the seven store table names to DataFrames, at once or on demand.  ``step(name)`` returns
    the DataFrame a step defines; ``final_tables()`` the seven repaired tables.  With
    ``materialize_mappings`` (the default) the reused mappings are checkpointed the first
    time they are needed.
    """

    def __init__(
        self,
        tables: dict[str, DataFrame],
        string_class: str = steps.STRING_CLASS,
        materialize_mappings: bool = True,
    ):
        if not isinstance(tables, StoreOnDemand):
            check_store(tables)
        self.tables = tables
        self.string_class = string_class
        self.materialize_mappings = materialize_mappings
        self._built: dict[str, DataFrame] = {}
        self._slot_patterns: list[int] | None = None
        t = self.tables
        s = self.step
        self._builders: dict[str, tuple[Callable[[], DataFrame], bool]] = {
            "class_duplicates": (lambda: steps.class_duplicates(t["prop_class"]), True),
            "string_duplicates": (lambda: steps.string_duplicates(t["prop_string_value"]), True),
            "string_lowercase": (
                lambda: steps.string_lowercase(t["prop_string_value"], s("string_duplicates")),
                False,
            ),
            "value_string_remap": (
                lambda: steps.value_string_remap(
                    t["prop_value"], s("string_duplicates"), t["prop_class"], self.string_class
                ),
                False,
            ),
            "value_duplicates": (
                lambda: steps.value_duplicates(self.value_split()),
                True,
            ),
            "value_movable": (
                lambda: steps.value_movable(self.value_split()),
                True,
            ),
            "value_class_remap": (
                lambda: steps.value_class_remap(s("value_string_remap"), s("value_movable")),
                False,
            ),
            "value_delete": (
                lambda: steps.value_delete(s("value_class_remap"), s("value_duplicates")),
                False,
            ),
            "context_lookup": (
                lambda: steps.context_lookup(t["prop_unique_ctx"], self.context_value_map()),
                False,
            ),
            "context_collisions": (
                lambda: steps.context_collisions(s("context_lookup"), t["prop_unique_ctx"]),
                True,
            ),
            "context_remap_slot1": (lambda: self._slot(t["prop_unique_ctx"], 1), False),
            "context_remap_slot2": (lambda: self._slot(s("context_remap_slot1"), 2), False),
            "context_remap_slot3": (lambda: self._slot(s("context_remap_slot2"), 3), False),
            "link_key_remap": (
                lambda: steps.link_key_remap(t["prop_link"], self.link_value_map(), narrow=False),
                False,
            ),
            "link_value_remap": (
                lambda: steps.link_value_remap(s("link_key_remap"), self.link_value_map(), narrow=False),
                False,
            ),
            "audit_app_duplicates": (
                lambda: steps.audit_app_duplicates(t["audit_app"], s("value_duplicates")),
                True,
            ),
            "audit_app_duplicate_count": (
                lambda: steps.audit_app_duplicate_count(s("audit_app_duplicates")),
                False,
            ),
            "audit_entry_app_remap": (
                lambda: steps.audit_entry_app_remap(t["audit_entry"], s("audit_app_duplicates")),
                False,
            ),
            "audit_entry_user_remap": (
                lambda: steps.audit_entry_user_remap(
                    s("audit_entry_app_remap"), self.user_value_map(), narrow=False
                ),
                False,
            ),
            "class_delete": (
                lambda: steps.class_delete(t["prop_class"], s("class_duplicates")),
                False,
            ),
            "audit_app_delete": (
                lambda: steps.audit_app_delete(t["audit_app"], s("audit_app_duplicates")),
                False,
            ),
        }

    @property
    def step_names(self) -> list[str]:
        return list(self._builders)

    def build(self, name: str) -> DataFrame:
        """The plan of step ``name`` on the stored results of the steps before it."""
        return self._builders[name][0]()

    def build_value_split(self) -> DataFrame:
        """The plan of :meth:`value_split` on its stored inputs.

        The class and number of every value, once its string is the original, are stored
        because the marking reads them several times.
        """
        if "_value_keys" not in self._built:
            keys = self.step("value_string_remap").select("id", "actual_type_id", "long_value")
            self._built["_value_keys"] = materialize(keys) if self.materialize_mappings else keys
        return steps.value_split(self._built["_value_keys"], self.step("class_duplicates"))

    def value_split(self) -> DataFrame:
        """Values of copied classes, marked for pairing or moving: stored once for both steps."""
        if "_value_split" not in self._built:
            split = self.build_value_split()
            self._built["_value_split"] = materialize(split) if self.materialize_mappings else split
        return self._built["_value_split"]

    def step(self, name: str) -> DataFrame:
        """The DataFrame of step ``name``, built (and materialised if reused) once."""
        if name not in self._built:
            reused = self._builders[name][1]
            df = self.build(name)
            if reused and self.materialize_mappings:
                df = materialize(df)
            self._built[name] = df
        return self._built[name]

    def slot_patterns(self) -> list[int]:
        """NULL patterns of the three context slots (remapping never changes them)."""
        if self._slot_patterns is None:
            self._slot_patterns = present_patterns(self.tables["prop_unique_ctx"], steps.SLOTS)
        return self._slot_patterns

    def _narrowed(self, key: str, table: str, cols: list[str]) -> DataFrame:
        if key not in self._built:
            self._built[key] = narrow_mapping(
                self.tables[table], cols, self.step("value_duplicates"), "after_problem_id"
            )
        return self._built[key]

    def link_value_map(self) -> DataFrame:
        """The value mapping cut down to ids the links use (keys and values), broadcast
        when small.  Link keys are few and hot, so this usually spares the link table a
        shuffle."""
        return self._narrowed("_link_value_map", "prop_link", ["key_prop_id", "value_prop_id"])

    def user_value_map(self) -> DataFrame:
        """The value mapping cut down to the users of the audit log, broadcast when small."""
        return self._narrowed("_user_value_map", "audit_entry", ["audit_user_id"])

    def context_value_map(self) -> DataFrame:
        """The value mapping cut down to ids the contexts use, broadcast when small.

        Slot values only ever change to original ids, which are never copies, so the ids
        of the contexts as given cover every slot step.
        """
        if "_context_value_map" not in self._built:
            self._built["_context_value_map"] = narrow_mapping(
                self.tables["prop_unique_ctx"], list(steps.SLOTS), self.step("value_duplicates"),
                "after_problem_id",
            )
        return self._built["_context_value_map"]

    def _slot(self, contexts: DataFrame, slot: int) -> DataFrame:
        return steps.context_remap_slot(
            contexts,
            self.context_value_map(),
            self.step("context_collisions"),
            slot,
            self.slot_patterns(),
        )

    def final_tables(self) -> dict[str, DataFrame]:
        """The seven repaired tables, each the result of the last step that writes it."""
        return {name: self.step(FINAL_STEP[name]) for name in STORE_TABLES}

    def mappings(self) -> dict[str, DataFrame]:
        return {name: self.step(name) for name in MAPPINGS}


def unique_key_violations(values: DataFrame, contexts: DataFrame) -> DataFrame:
    """Key values of the value and context tables held by more than one row.

    Keys with a NULL part are ignored.  Columns: ``table_name``, ``key_1``, ``key_2``,
    ``key_3`` (NULL for values), ``n_rows``.
    """
    v = key_groups(values, ["actual_type_id", "long_value"], null_keys=False).select(
        F.lit("prop_value").alias("table_name"),
        F.col("actual_type_id").alias("key_1"),
        F.col("long_value").alias("key_2"),
        F.lit(None).cast("bigint").alias("key_3"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
    c = key_groups(contexts, list(steps.SLOTS), null_keys=False).select(
        F.lit("prop_unique_ctx").alias("table_name"),
        F.col("value1_prop_id").alias("key_1"),
        F.col("value2_prop_id").alias("key_2"),
        F.col("value3_prop_id").alias("key_3"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
    return v.unionByName(c)


def check_unique_keys(final: dict[str, DataFrame]) -> None:
    """Raise :class:`RepairFailed` when the repaired tables break a unique key."""
    bad = unique_key_violations(final["prop_value"], final["prop_unique_ctx"]).limit(5).collect()
    if bad:
        shown = "; ".join(
            f"{r['table_name']} {(r['key_1'], r['key_2'], r['key_3'])} x{r['n_rows']}" for r in bad
        )
        raise RepairFailed(f"repaired tables break a unique key: {shown}")


def summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after, rows changed (not pairable with an identical
    input row) and rows deleted, by comparing whole tables."""
    parts = []
    for name in STORE_TABLES:
        count = delete_only_counts if name in DELETE_ONLY else change_counts
        parts.append(count(before[name], after[name], name))
    return reduce(lambda a, b: a.unionByName(b), parts)


def rewritten_rows(plan: RepairPlan) -> dict[str, DataFrame]:
    """For each updated table, the rows it keeps, with what the changing columns held before.

    The steps are row-wise once the mappings are fixed and pass unknown columns through, so the former
    values travel with their row and nothing has to be compared across two versions of a table.
    """
    s = plan.step
    t = {name: remember(plan.tables[name], CHANGED[name]) for name in STORE_TABLES if name not in DELETE_ONLY}
    values = steps.value_string_remap(t["prop_value"], s("string_duplicates"), plan.tables["prop_class"], plan.string_class)
    contexts = t["prop_unique_ctx"]
    for slot in (1, 2, 3):
        contexts = steps.context_remap_slot(
            contexts, plan.context_value_map(), s("context_collisions"), slot, plan.slot_patterns())
    links = steps.link_key_remap(t["prop_link"], plan.link_value_map(), narrow=False)
    entries = steps.audit_entry_app_remap(t["audit_entry"], s("audit_app_duplicates"))
    return {
        "prop_string_value": steps.string_lowercase(t["prop_string_value"], s("string_duplicates")),
        "prop_value": steps.value_delete(steps.value_class_remap(values, s("value_movable")), s("value_duplicates")),
        "prop_unique_ctx": contexts,
        "prop_link": steps.link_value_remap(links, plan.link_value_map(), narrow=False),
        "audit_entry": steps.audit_entry_user_remap(entries, plan.user_value_map(), narrow=False),
    }


def deleted_rows(plan: RepairPlan) -> dict[str, DataFrame]:
    """For each table that loses rows, the rows that go."""
    copies = {
        "prop_class": plan.step("class_duplicates").select("after_problem_type_id"),
        "prop_value": plan.step("value_duplicates").select("after_problem_id"),
        "audit_app": plan.step("audit_app_duplicates").select("after_problem_aa_id"),
    }
    return {name: plan.tables[name].join(ids, F.col("id") == F.col(ids.columns[0]), "left_semi") for name, ids in copies.items()}


def plan_summary(plan: RepairPlan, after: dict[str, DataFrame]) -> DataFrame:
    """:func:`summary` of ``plan`` without comparing tables: each rewritten row tells whether it changed.

    ``after`` are the plan's repaired tables; those that only lose rows are counted there.
    """
    kept = rewritten_rows(plan)
    return reduce(lambda a, b: a.unionByName(b), [
        rewrite_counts(plan.tables[name], kept[name], CHANGED[name], name) if name in kept
        else delete_only_counts(plan.tables[name], after[name], name)
        for name in STORE_TABLES])


class RepairResult:
    """Outcome of :func:`repair`: the repaired tables and the plan that built them."""

    def __init__(self, plan: RepairPlan, tables: dict[str, DataFrame]):
        self.plan = plan
        self.tables = tables

    @property
    def mappings(self) -> dict[str, DataFrame]:
        return self.plan.mappings()

    def summary(self) -> DataFrame:
        return plan_summary(self.plan, self.tables)


# Final tables the unique-key check reads; materialised so the check and every later use
# share one computation.
CHECKED_TABLES = ("prop_value", "prop_unique_ctx")


def repair(
    tables: dict[str, DataFrame], check: bool = True, string_class: str = steps.STRING_CLASS
) -> RepairResult:
    """Repair ``tables``; with ``check``, fail now if a unique key would break.

    With ``check`` the repaired value and context tables are materialised first, so the
    check and whatever reads the result afterwards use one computation of them.
    """
    plan = RepairPlan(tables, string_class=string_class)
    final = plan.final_tables()
    if check:
        for name in CHECKED_TABLES:
            final[name] = materialize(final[name])
        check_unique_keys(final)
    return RepairResult(plan, final)


def repair_store(
    tables: dict[str, DataFrame], target: str, run_id: str | None = None
) -> tuple[str, DataFrame]:
    """Repair the store and publish the result as a new snapshot under ``target``.

    Checks required columns, fails before writing when a lookup is ambiguous or a final
    unique key is broken, writes the seven repaired tables and the per-table summary,
    publishes them together, and deletes the intermediate mappings.  The input is never
    changed.  Returns the run id and the summary, read back from the published snapshot.
    """
    return publish_rewritten(tables, lambda remembered: repair(remembered, check=True).tables, target, run_id)
