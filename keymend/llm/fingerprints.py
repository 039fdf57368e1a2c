"""Order-independent fingerprints of texts that can be added to and taken from.

A fingerprint is the sum of vectors hashed from the text's paragraphs, each field modulo a
power of two. The sum doesn't depend on the paragraphs' order; adding or subtracting one
paragraph's vector gives the fingerprint of the changed text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keymend.llm.textbytes import mix, text_buffer, text_slices, words
from keymend.operators.materialize import materialize
from keymend.operators.sizing import broadcast_if_small

#: 64-bit sums that tell texts apart, and 32-bit sums that tell how alike they are.
EXACT, ALIKE = 4, 128
BYTES = 8 * EXACT + 4 * ALIKE
_NEWLINE = 10
_NO_BYTES = np.frombuffer(hashlib.blake2b(digest_size=8 * EXACT).digest(), np.uint64)


def text_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One fingerprint per text as a row of bytes; null and empty texts give zeros.

    A paragraph's vector has two parts. The exact part is hashed from all its bytes. The
    other part is a signed count of its word triples (of all its words, if fewer), spread
    over the fields by hash, so that the squared difference of two texts' sums estimates how
    many triples only one of them has.
    """
    data, bounds = text_buffer(column)
    out = np.zeros((len(bounds) - 1, BYTES), np.uint8)
    for first, end in text_slices(bounds):
        part = bounds[first:end + 1]
        n = end - first
        lo, hi = int(part[0]), int(part[-1])
        if lo == hi:
            continue
        breaks = np.flatnonzero(data[lo:hi] == _NEWLINE) + lo + 1
        starts = np.union1d(breaks, part[:-1][np.diff(part) > 0])
        starts = starts[starts < hi]
        ends = np.append(starts[1:], hi)
        text = np.searchsorted(part, starts, "right") - 1
        exact = np.zeros((n, EXACT), np.uint64)
        raw = memoryview(data)
        digests = np.frombuffer(b"".join(
            hashlib.blake2b(raw[a:b - (data[b - 1] == _NEWLINE)], digest_size=8 * EXACT).digest()
            for a, b in zip(starts.tolist(), ends.tolist())), np.uint64).reshape(-1, EXACT)
        np.add.at(exact, text, digests)
        full = np.flatnonzero(np.diff(part) > 0)
        exact[full[data[part[full + 1] - 1] == _NEWLINE]] += _NO_BYTES  # a line end begins one more paragraph
        hashes, word_at, _ = words(data, part)
        alike = np.zeros((n, ALIKE), np.int64)
        if len(hashes):
            paragraph = np.searchsorted(starts, word_at, "right") - 1
            last = np.searchsorted(paragraph, paragraph, "right") - 1
            at = np.arange(len(hashes))
            second, third = np.minimum(at + 1, last), np.minimum(at + 2, last)
            triple = mix(mix(mix(hashes) + hashes[second]) + hashes[third])
            size = last - np.searchsorted(paragraph, paragraph) + 1
            keep = (at + 2 <= last) | (size < 3) & (at + size - 1 == last)
            triple, owner = triple[keep], text[paragraph[keep]]
            field = owner * ALIKE + (triple % np.uint64(ALIKE)).astype(np.int64)
            sign = 1.0 - 2.0 * ((triple >> np.uint64(40)) & np.uint64(1)).astype(np.float64)
            alike += np.bincount(field, sign, n * ALIKE).astype(np.int64).reshape(n, ALIKE)
        out[first:end, :8 * EXACT] = exact.view(np.uint8)
        out[first:end, 8 * EXACT:] = alike.astype(np.uint32).view(np.uint8)
    return out


def add(a: np.ndarray, b: np.ndarray, times: int = 1) -> np.ndarray:
    """Fingerprint of the texts' paragraphs together; times=-1 takes b's paragraphs out of a."""
    cut = 8 * EXACT
    exact = np.ascontiguousarray(a[..., :cut]).view(np.uint64) + np.uint64(times % 2**64) * np.ascontiguousarray(b[..., :cut]).view(np.uint64)
    alike = np.ascontiguousarray(a[..., cut:]).view(np.uint32) + np.uint32(times % 2**32) * np.ascontiguousarray(b[..., cut:]).view(np.uint32)
    return np.concatenate([exact.view(np.uint8), alike.view(np.uint8)], axis=-1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common word triples, 0 to 1; equal fingerprints give 1."""
    fields = [np.ascontiguousarray(x[..., 8 * EXACT:]).view(np.int32).astype(np.float64) for x in (a, b)]
    apart = ((fields[0] - fields[1]) ** 2).sum(-1)
    total = (fields[0] ** 2).sum(-1) + (fields[1] ** 2).sum(-1)
    share = np.clip(1 - apart / np.maximum(total, 1), 0, 1)
    return np.where((a == b).all(-1), 1.0, share)


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (part, last, id, text), sorted so that every text is followed by the next one.

    Ids run downwards, null last, and the first text follows the last one. The ids are cut
    into ranges of equal size; each range also gets the text that follows its own last one,
    marked `last`. So every text is shuffled once, plus one text per range.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    limits = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    below = F.filter(F.array(*[F.lit(x).cast("long") for x in sorted(set(limits))]), lambda limit: limit < F.col("id"))
    rows = rows.withColumn("part", F.coalesce(F.size(below), F.lit(-1)) if limits else F.lit(0))
    rows = rows.withColumn("part", F.when(F.col("id").isNull(), F.lit(-1)).otherwise(F.col("part")))
    tops = rows.groupBy("part").agg(F.max("id").alias("top"))
    above = F.lead("part").over(Window.orderBy("part"))
    tops = materialize(tops.select("top", F.coalesce(above, F.min("part").over(Window.partitionBy())).alias("to")))
    placed = rows.join(broadcast_if_small(tops), F.col("id").eqNullSafe(F.col("top")), "left")
    places = F.array_compact(F.array(
        F.struct("part", F.lit(False).alias("last")),
        F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("part"), F.lit(True).alias("last")))))
    return (
        placed.select(F.explode(places).alias("place"), "id", "text").select("place.*", "id", "text")
        .repartition(parts, "part").sortWithinPartitions("part", "last", F.col("id").desc_nulls_last(), "text"))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as many code points of the following text."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the row before this batch, which still waits for its next text
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = list(zip(*[c.to_pylist() for c in batch.slice(first, 500).columns]))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1] and a[0] == b[0]]
            if not pairs:
                continue
            changed = [edited(a[3], b[3]) for a, b in pairs]
            own, new, after = (text_vectors(pa.array(x, pa.large_string())) for x in (
                [a[3] for a, _ in pairs], changed, [b[3] for _, b in pairs]))
            yield pa.RecordBatch.from_arrays([
                pa.array([a[2] for a, _ in pairs], pa.int64()), pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in changed]),
                pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in new]),
                pa.array(likeness(own, new)), pa.array(likeness(own, after))], schema=_RESULT)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited version takes its last third from the next text in descending id order. A
    null text counts as empty; a text that equals another has the same fingerprint; a lone
    text follows itself; an empty table gives no rows.
    """
    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_text(docs, id_col, text_col).mapInArrow(_compare, kinds)


def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, of every batch by its fingerprint in hexadecimal."""
    for batch in batches:
        vectors = pa.array([x.tobytes().hex() for x in text_vectors(batch.column(batch.num_columns - 1))], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], vectors], names=[*batch.schema.names[:-1], "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every text, without a shuffle."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        add_fingerprints, f"id {kind}, fingerprint string")
