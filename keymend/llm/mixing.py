"""Mix text sources to target weights, repeating small sources up to a limit of epochs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keymend.operators.materialize import materialize
from keymend.operators.sizing import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
#: Hash slots a source is cut into; one filler text settles what a whole slot can't.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, as runs of bytes other than space and controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Words each source gives to the mix, by capped water-filling.

    `sizes` has one row (source, source_size) per source. Sources in code-point order, null
    last, take the weights in turn. The mix holds `share` times all words; a source stops at
    `epochs` times its size and what it can't give goes to the others by weight. Ordered by
    the level at which they fill up, every source i asks for the level that the sources
    before it leave: the highest of these levels is the one where all is given out.
    """
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"),
    )
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least(F.col("most"), F.max("level").over(whole) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _slot(id_col: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(SLOTS))


def _by_source(left: DataFrame, per_source: DataFrame, source_col: str = "source", how: str = "inner") -> DataFrame:
    """Add the columns of a table with one row per source, null being a source too."""
    right = broadcast_if_small(per_source).withColumnRenamed("source", "_mix_source")
    return left.join(right, F.col(f"`{source_col}`").eqNullSafe(F.col("_mix_source")), how).drop("_mix_source")


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sized texts (id, source, size, slot), what each source gives, and its slots that are taken again.

    A source whose target is 1.4 times its size gives every text once and a seeded choice of
    texts a second time: hash slots in turn, each if it still fits, and one filler text whose size
    is closest to what is then missing. So a very long text is passed over if it doesn't fit. Texts are
    never cut. A null text has size 0, a null source is a source of its own, a source without any word
    gives its texts once, rows that repeat an id are treated alike, and an empty table gives an empty plan.
    """
    sized = materialize(docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"), _slot(F.col(f"`{id_col}`"), seed).alias("slot")))
    slots = materialize(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, share, epochs)
    targets = materialize(
        targets.withColumn("full", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)))
        .withColumn("extra", F.col("target") - F.col("full") * F.col("source_size")))
    in_turn = F.array_sort(F.collect_list(F.struct("slot", "slot_size")))  # SLOTS at most
    none = F.struct(F.lit(0).cast("long").alias("given"), F.array().cast("array<bigint>").alias("slots"))
    chosen = F.aggregate("in_turn", none, lambda taken, s: F.when(
        (s["slot_size"] > 0) & (taken["given"] + s["slot_size"] <= F.col("extra")),
        F.struct((taken["given"] + s["slot_size"]).alias("given"), F.concat(taken["slots"], F.array(s["slot"])).alias("slots"))).otherwise(taken))
    plan = materialize(
        _by_source(slots, targets).groupBy("source").agg(*[F.first(c).alias(c) for c in ("source_size", "target", "full", "extra")], in_turn.alias("in_turn"))
        .select("source", "source_size", "target", "full", "extra", chosen.alias("taken"))
        .select("source", "source_size", "target", "full", "extra", "taken.*"))
    again = materialize(plan.select("source", F.explode("slots").alias("slot")))
    plan = plan.drop("slots")
    missing = F.col("extra") - F.col("given")
    off = F.abs(F.col("size") - missing)
    fillers = materialize(
        _by_source(_with_slots(sized, again), plan).where(~F.col("again") & (off < missing))
        .groupBy("source").agg(F.min_by("id", F.struct(off, F.col("slot"), F.col("id"))).alias("filler")))
    return sized, materialize(_by_source(plan, fillers, how="left")), again


def _with_slots(rows: DataFrame, again: DataFrame) -> DataFrame:
    """Mark rows (with source and slot) whose source takes that slot once more."""
    taken = broadcast_if_small(again.toDF("_again_source", "_again_slot"))
    same = F.col("source").eqNullSafe(F.col("_again_source")) & (F.col("slot") == F.col("_again_slot"))
    return rows.join(taken, same, "left").withColumn("again", F.col("_again_slot").isNotNull()).drop("_again_source", "_again_slot")


def _times(rows: DataFrame, plan: DataFrame, again: DataFrame) -> DataFrame:
    """Add each row's source_size and target, and how many `times` its text is taken."""
    joined = _by_source(_with_slots(rows, again), plan)
    once_more = F.col("again") | F.coalesce(F.col("id") == F.col("filler"), F.lit(False))
    return joined.withColumn("times", F.col("full") + once_more.cast("long"))


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """Per text: id, source, size, source_size, target (its source's) and taken, in words."""
    return _times(*mixing_plan(docs, **settings)).select(
        "id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 7, **settings) -> DataFrame:
    """The mixed table: `docs`, each row as many times as its source's target asks for.

    Small plans are broadcast, so that texts aren't shuffled: a row's repeats follow from its id and
    its source's plan.
    """
    _, plan, again = mixing_plan(docs, id_col=id_col, source_col=source_col, seed=seed, **settings)
    columns = [f"c{i}" for i in range(len(docs.columns))]
    key = F.col(f"`{id_col}`")
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, columns)], key.alias("id"), F.col(f"`{source_col}`").alias("source"), _slot(key, seed).alias("slot"))
    taken = _times(rows, plan, again).select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
    return taken.select(*columns).toDF(*docs.columns)
