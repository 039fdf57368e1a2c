"""Find texts that share most of their word shingles, with an exact similarity join.

A text's set of shingles is folded into a parity sketch: each shingle flips one bit. Where two
sketches differ, the sets differ, so the sketches' Hamming distance is at most the number of
shingles that only one text has. A wanted similarity limits that number to some k. Cut into
k + 1 rows of bits, the sketches of two similar texts therefore agree in at least one row, and
joining equal rows finds every similar pair. What is found is verified on the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keymend.llm.components import components
from keymend.llm.textbytes import mix, shingle_sets
from keymend.operators.materialize import materialize
from keymend.operators.sizing import broadcast_if_small

#: Sizes of sets are cut into bands whose limits grow by this factor.
GROWTH = 1.25
_LIMITS = np.unique(np.ceil(GROWTH ** np.arange(0, 130)).astype(np.int64))
#: 64-bit words of the short sketch that pairs are compared by before their texts are.
SHORT = 16
_SHORT = [f"s{i}" for i in range(SHORT)]
#: With at least so many rows, similar texts agree in several; empty rows then aren't joined.
MANY_ROWS = 12


def _fold(hashes: np.ndarray, rows: int, band: int) -> np.ndarray:
    """Keys of the sketch's rows: the joined hashes of the bits set in each.

    The shingle's upper half picks the row and the lower half one of its 2**32 bits. Hashes
    are joined by exclusive or, so a bit flipped twice is gone, as in the sketch itself.
    """
    row = ((hashes >> np.uint64(32)) * np.uint64(rows) >> np.uint64(32)).astype(np.int64)
    starts = np.searchsorted(row, np.arange(rows))
    full = np.append(starts[1:], len(row)) > starts
    keys = np.zeros(rows, np.uint64)
    keys[full] = np.bitwise_xor.reduceat(mix(hashes & np.uint64(0xFFFFFFFF)), starts[full])
    keys = mix(keys + mix(np.arange(rows, dtype=np.uint64) + np.uint64(band << 40)))
    return keys[full] if rows >= MANY_ROWS else keys


def sketch_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """All keys under which a set (sorted hashes) meets the sets of at least that similarity.

    Two sets meet in the larger one's band, so a set also goes to the bands its larger
    partners can be in.
    """
    n = len(hashes)
    first, last = np.searchsorted(_LIMITS, [n, n * 100 // percent], "right") - 1
    keys = []
    for band in range(first, last + 1):
        most = int(_LIMITS[band + 1]) - 1
        keys.append(_fold(hashes, (100 - percent) * 2 * most // (100 + percent) + 1, band))
    return np.concatenate(keys)


def short_sketch(hashes: np.ndarray) -> np.ndarray:
    """A parity sketch of fixed length: each shingle flips one of 64 * SHORT bits."""
    bits = np.bincount((hashes % np.uint64(64 * SHORT)).astype(np.int64), minlength=64 * SHORT) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether the sketches of two members x and y leave room for the wanted similarity."""
    apart = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SHORT)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def _describe(width: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            sums = np.array([[mix(s).sum(), mix(s + np.uint64(1)).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            short = np.array([short_sketch(s) for s in sets], np.int64).reshape(-1, SHORT)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *[pa.array(c) for c in np.hstack([sums, short]).T]],
                names=["id", "n_shingles", "f1", "f2", *_SHORT])

    return describe


def _sketch(width: int, percent: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(at, sketch_keys(hashes, percent)) for at, hashes in zip(
                batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)) if len(hashes)]
            if found:
                keys = np.concatenate([k for _, k in found]).view(np.int64)
                ids = np.repeat(np.array([at for at, _ in found], np.int64), [len(k) for _, k in found])
                for a in range(0, len(keys), 1 << 16):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[a:a + (1 << 16)]), pa.array(ids[a:a + (1 << 16)])], names=["key", "id"])

    return sketch


def _verify(width: int, percent: int) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    return verify


def _links(members: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar ones among the texts that share a key.

    `members` has a row (key, id, size) for each text of a key's group. In each group the text
    that shares most keys with others is the head: usually the one that the others were copied
    from. Comparing it with the whole group joins most of the group into one component. Where
    several remain, texts of different components are compared too. Only pairs whose short
    sketches allow the similarity are verified. Texts joined by the first step are linked to their
    component's smallest one.
    """
    known = broadcast_if_small(materialize(members.groupBy("id").agg(F.sum("size").alias("known"))))
    head = F.max_by("id", F.struct("known", -F.col("id"))).over(Window.partitionBy("key"))
    texts = texts.join(known, "id", "left_semi")
    members = materialize(members.join(known, "id").select("key", "id", head.alias("head")))
    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]

    def verified(pairs: DataFrame) -> DataFrame:
        return materialize(
            pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_verify(width, percent), "a long, b long, linked boolean"))

    to_head = members.where("id != head").select("head", "id").distinct()
    first = verified(
        to_head.join(sketches.alias("x"), F.col("head") == F.col("x.id")).join(sketches.alias("y"), to_head["id"] == F.col("y.id"))
        .where(_may_link(percent)).select(*pair).distinct())
    part = materialize(components(first.where("linked")))
    members = members.join(part, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    split = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = materialize(members.join(split.select("key"), "key").join(sketches, "id"))
    apart = (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
    rest = members.alias("x").join(members.alias("y"), (F.col("x.key") == F.col("y.key")) & apart & _may_link(percent)).select(*pair).distinct()
    rest = verified(rest.join(first, ["a", "b"], "left_anti"))
    joined = part.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return joined.unionByName(rest.where("linked").select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component): groups of texts connected by similarity.

    Two texts are linked when their sets of distinct `width`-word shingles have at least
    `percent` / 100 of their union in common. A text of fewer words has its whole word sequence
    as its only shingle. A component is the smallest id that links lead to. Null texts and
    texts without words are linked with nothing; rows with a null id are left out.

    Texts with equal sets count as one from the start, and a large group of near copies is
    joined through a few of its texts, so copies aren't expanded into pairs.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null")
    sets = materialize(texts.mapInArrow(_describe(width), ", ".join(f"{c} long" for c in ["id", "n_shingles", "f1", "f2", *_SHORT])))
    same = ["n_shingles", "f1", "f2"]
    classes = sets.where("n_shingles > 0").groupBy(same).agg(F.min("id").alias("rep"))
    classes = materialize(sets.join(classes, same, "left").select("id", "n_shingles", F.coalesce("rep", "id").alias("rep"), *_SHORT))

    texts = texts.join(broadcast_if_small(classes.where("id != rep").select("id")), "id", "left_anti")
    group = Window.partitionBy("key")
    members = materialize(
        texts.mapInArrow(_sketch(width, percent), "key long, id long")
        .select("key", "id", *[f("id").over(group).alias(name) for f, name in ((F.min, "low"), (F.max, "high"), (F.count, "size"))])
        .where("low < high").select("key", "id", "size"))
    links = _links(members, classes.where("id = rep").select("id", "n_shingles", *_SHORT).distinct(), texts, width, percent)
    found = components(links)
    return classes.join(found, F.col("rep") == F.col("node"), "left").select("id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` without those whose group holds a text of smaller id."""
    groups = near_duplicates(docs, width, percent, id_col, text_col)
    copies = materialize(groups.where("id != component_id").select(F.col("id").alias("_copy")))
    return docs.join(broadcast_if_small(copies), F.col(f"`{id_col}`") == F.col("_copy"), "left_anti")
