"""Remove byte strings that occur more than once anywhere in the texts.

Comparing all suffixes of all texts would sort one row per byte. Instead a few positions are
sampled by content, so that equal strings are sampled at the same places, as a difference cover
does for suffixes. Sampled positions are named by what follows them and grouped by name;
the windows between samples are decided from their sample's group, and only where copies
begin or end are windows compared one by one.

Windows of a number of words are found in the same way, with words in place of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keymend.llm.batches import map_batches
from keymend.llm.textbytes import mix, prefix_hash, span_hash, text_buffer, text_slices, words
from keymend.operators.materialize import materialize, store
from keymend.operators.sizing import broadcast_if_small

#: A window's sample is the smallest of this many strings of GRAM bytes at its start.
REACH, GRAM = 128, 16
#: The same for windows of words.
WORD_REACH, WORD_GRAM = 32, 4
_PIECE = 1 << 19
_BYTES = np.random.default_rng(21).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 20) - 1)


def _units(column: pa.Array, in_words: bool) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The texts' bytes or hashed words, the offsets between texts, and the first text's place."""
    data, bounds = text_buffer(column)
    if not in_words:
        yield data, bounds, 0
        return
    for first, end in text_slices(bounds):
        hashes, starts, _ = words(data, bounds[first:end + 1])
        yield hashes, np.searchsorted(starts, bounds[first:end + 1]), first


def _running(units: np.ndarray) -> np.ndarray:
    return prefix_hash(units, _BYTES) if units.dtype == np.uint8 else prefix_hash(np.arange(len(units)), units)


def sampled_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of window starts that share a sample, as (text, first, last, name, content).

    `data` holds bytes or 64-bit hashes of words, and `length` counts them.

    `name` is hashed from the bytes after the sample that all its windows hold, so equal
    windows are in runs of the same name. Runs of equal `content` are copies as a whole.
    """
    reach, gram = (REACH, GRAM) if data.dtype == np.uint8 else (WORD_REACH, WORD_GRAM)
    for first, end in text_slices(bounds, _PIECE):
        for at in range(int(bounds[first]), int(bounds[end]), _PIECE):
            piece = data[at:min(int(bounds[end]), at + _PIECE + length - 1)]
            n = len(piece) - length + 1
            if n <= 0:
                continue
            running = _running(piece)
            place = np.arange(n + reach - 1)
            least = span_hash(running, place, place + gram) & ~_PLACE | place.astype(np.uint64)
            step = 1
            while step < reach:
                least = np.minimum(least[:-step], least[step:])
                step *= 2
            sample = (least & _PLACE).astype(np.int64)
            valid = np.ones(n, bool)
            for b in bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, at + len(piece), "left")] - at:
                valid[max(0, b - length + 1):b] = False
            change = np.flatnonzero((np.diff(sample) != 0) | (np.diff(valid) != 0)) + 1
            lows, highs = np.append(0, change), np.append(change, n) - 1
            lows, highs = lows[valid[lows]], highs[valid[lows]]
            if len(lows):
                anchor = sample[lows]
                name = span_hash(running, anchor, anchor + length - reach + 1)
                content = mix(span_hash(running, lows, highs + length) + (anchor - lows).astype(np.uint64))
                text = np.searchsorted(bounds, lows + at, "right") - 1
                yield text, lows + at - bounds[text], highs + at - bounds[text], name, content


def _sample(length: int, in_words: bool) -> Callable:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for units, bounds, first in _units(batch.column(1), in_words):
                for text, low, high, name, content in sampled_runs(units, bounds, length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (rows[text + first], name.view(np.int64), content.view(np.int64), low, high)],
                        names=["row", "name", "content", "low", "high"])

    return sample


def _windows(length: int, in_words: bool) -> Callable:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, runs in zip(*[c.to_pylist() for c in batch.columns]):
                running = _running(next(_units(pa.array([text]), in_words))[0])
                sizes = np.array([r["high"] - r["low"] + 1 for r in runs])
                start = np.concatenate([np.arange(r["low"], r["high"] + 1) for r in runs])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(start), row)), pa.array(np.repeat(np.array([r["name"] for r in runs], np.int64), sizes)),
                    pa.array(span_hash(running, start, start + length).view(np.int64)), pa.array(start),
                    pa.array(np.repeat([r["open"] for r in runs], sizes))], names=["row", "name", "window", "low", "open"])

    return windows


def repeated_spans(texts: DataFrame, length: int, in_words: bool = False) -> DataFrame:
    """(row, low, high, in_words): for the texts (row, text), the bytes or words covered by strings that occur again."""
    runs = texts.mapInArrow(_sample(length, in_words), "row long, name long, content long, low long, high long")
    named, same = Window.partitionBy("name"), Window.partitionBy("name", "content")
    runs = store(
        runs.withColumns({"least": F.min("content").over(named), "most": F.max("content").over(named)})
        .withColumns({"copies": F.count("row").over(same), "nth": F.row_number().over(same.orderBy("row", "low"))})
        .where("copies > 1 or least < most"))
    unsure = runs.where("least < most and nth = 1").groupBy("row").agg(
        F.collect_list(F.struct("name", "low", "high", (F.col("copies") == 1).alias("open"))).alias("runs"))
    unsure = _side(unsure)
    windows = _named(texts, unsure).join(unsure, "row").select("row", "text", "runs").mapInArrow(
        _windows(length, in_words), "row long, name long, window long, low long, open boolean")
    equal = Window.partitionBy("name", "window")
    again = windows.withColumn("copies", F.count("row").over(equal)).where("copies > 1 and open")
    spans = runs.where("copies > 1").select("row", "low", F.col("high") + length).unionByName(
        again.select("row", "low", (F.col("low") + length).alias(f"(high + {length})")))
    return spans.toDF("row", "low", "high").withColumn("in_words", F.lit(in_words))


def _side(per_row: DataFrame) -> DataFrame:
    """Store a table with a list per row, and broadcast it if it is small."""
    stored = materialize(per_row)
    size = stored.agg(F.sum(F.lit(40) + 40 * F.size(F.col(stored.columns[1])))).first()[0] or 0
    return F.broadcast(stored) if size <= 8 << 20 else stored


def _named(texts: DataFrame, per_row: DataFrame, how: str = "left_semi") -> DataFrame:
    """The texts that a stored table names (or with left_anti the others), without shuffling the rest if its ids are few."""
    return texts.join(broadcast_if_small(per_row.select("row")), "row", how)


def _keep(raw: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate runs taken out."""
    edges = np.zeros(len(raw) + 1, np.int32)
    spans = spans or []
    np.add.at(edges, [s["low"] for s in spans if not s["in_words"]], 1)
    np.add.at(edges, [s["high"] for s in spans if not s["in_words"]], -1)
    by_word = np.array([(s["low"], s["high"]) for s in spans if s["in_words"]])
    if len(by_word):
        _, starts, ends = words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        np.add.at(edges, starts[by_word[:, 0]], 1)
        np.add.at(edges, ends[by_word[:, 1] - 1], -1)
    gone = np.cumsum(edges[:-1]) > 0
    cuts = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), cuts


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def _with_spans(docs: DataFrame, length: int, n_words: int | None, id_col: str, text_col: str) -> DataFrame:
    """The rows of `docs` with their repeated spans as last column."""
    texts = docs.select(_row_key(id_col, text_col).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    spans = repeated_spans(texts, length)
    if n_words:
        spans = spans.unionByName(repeated_spans(texts, n_words, in_words=True))
    per_row = spans.groupBy("row").agg(F.collect_list(F.struct("low", "high", "in_words")).alias("spans"))
    spans = _side(per_row)
    keyed = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]).withColumn("row", _row_key(*[f"c{docs.columns.index(c)}" for c in (id_col, text_col)]))
    cut = _named(keyed, spans).join(spans, "row")
    whole = _named(keyed, spans, "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return cut.unionByName(whole).drop("row").toDF(*docs.columns, "_spans")


def count_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: id, n_bytes, n_removed, n_spans and kept_sha256, the digest of what remains.

    A byte is removed if some string of `length` bytes that covers it also starts elsewhere,
    in the same text or another one. Strings lie within one text and are judged on the input,
    so all copies go. Null and short texts lose nothing; a repeated row is a copy.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = (text or "").encode()
                kept, cuts = _keep(raw, spans)
                found.append((len(raw), len(raw) - len(kept), cuts, hashlib.sha256(kept).hexdigest()))
            columns = zip(*found) if found else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select(id_col, text_col), length, None, id_col, text_col).mapInArrow(
        count, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", n_words: int | None = None,
) -> DataFrame:
    """`docs` with every repeated string taken out of the texts; all rows and columns stay.

    With `n_words` (35 at least), passages of so many words that occur again go as well, however few
    bytes they have. Letter case (A-Z) and the white space between words don't count for these.
    A character of which some bytes were repeated goes as a whole. Null texts stay null.
    """
    names, at = docs.columns, docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            spans = columns.pop().to_pylist()
            columns[at] = pa.array([
                t if not s else _keep(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(columns[at].to_pylist(), spans)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(_with_spans(docs, length, n_words, id_col, text_col), cut, docs.schema)
