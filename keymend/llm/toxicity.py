"""Toxicity by compression distance: which of two trained dictionaries shortens a text more."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keymend.llm.batches import map_batches

WINDOW = 96
#: Length of the byte strings by which toxic text is told from ordinary text in training.
GRAM = 5
#: Such a string is toxic if so many toxic texts hold it, and so many times the share of ordinary ones.
LEAST_TEXTS, TYPICAL = 3, 10
TOXIC_BYTES, ORDINARY_BYTES = 2048, 7168


def _grams(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = max(len(raw) - GRAM + 1, 0)
    codes = np.zeros(n, np.uint64)
    for i in range(GRAM):
        codes = codes * np.uint64(256) + raw[i:n + i]
    return codes


def _marked(text: bytes, marks: np.ndarray) -> bytes:
    """The parts of a text that consist of the given byte strings."""
    codes = _grams(text)
    new = marks[np.minimum(np.searchsorted(marks, codes), len(marks) - 1)] == codes
    covered = np.zeros(len(text) + 1, bool)
    for i in range(GRAM):
        covered[i:len(codes) + i] |= new
    edges = np.flatnonzero(np.diff(np.append(False, covered).astype(np.int8)))
    return b"\n".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _holding(texts: list[bytes], at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """All byte strings of the texts, sorted, and how many texts hold each."""
    codes, n = np.zeros(1, np.uint64), np.ones(1, np.int64)
    for first in range(0, len(texts), at_once):
        new, m = np.unique(np.concatenate([np.unique(_grams(t)) for t in texts[first:first + at_once]]), return_counts=True)
        codes, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n, m])).astype(np.int64)
    return codes, n


def _typical(harsh: list[bytes], plain: list[bytes]) -> np.ndarray:
    """Byte strings that several toxic texts hold, and at a rate ordinary texts never reach."""
    codes, n = _holding(harsh)
    codes, n = codes[n >= LEAST_TEXTS], n[n >= LEAST_TEXTS]
    m = np.zeros(len(codes))  # only for these strings, as ordinary texts hold many more
    for text in plain if len(codes) else []:
        found = _grams(text)
        at = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
        m[at[codes[at] == found]] += 1
    rate = n / max(len(harsh), 1)
    marks = codes[rate > TYPICAL * (m / max(len(plain), 1) + 1 / max(len(plain), 1))]
    return marks if len(marks) else np.zeros(1, np.uint64)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained on the samples; of few samples, their last bytes."""
    samples = [s for s in samples if len(s) >= 8]
    if len(samples) < 10 or sum(map(len, samples)) < 8 * size:
        return b"\n".join(samples)[-size:]
    return zstd.train_dictionary(size, samples, k=16, d=6).as_bytes()[256:]


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    settings = zstd.ZstdCompressionParameters(
        window_log=14, chain_log=12, hash_log=12, search_log=3, min_match=4, strategy=zstd.STRATEGY_GREEDY,
        write_content_size=False, write_dict_id=False)
    return zstd.ZstdCompressor(
        dict_data=zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT), compression_params=settings)


@dataclass
class ToxicityModel:
    """Two dictionaries, and the weights that turn window gains into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text, how much better its windows compress with the toxic dictionary."""
        toxic, ordinary = (_compressor(x).compress for x in (self.toxic, self.ordinary))
        rows = np.zeros((len(texts), 6))
        for row, text in zip(rows, texts):
            raw, gains, at = (text or "").lower().encode(), [], 0
            while at < len(raw):
                end = raw.find(b" ", at + WINDOW, at + 4 * WINDOW)
                end = min(len(raw), at + 4 * WINDOW) if end < 0 else end
                window = b" " + raw[at:end] + b" "
                gains.append(len(ordinary(window)) - len(toxic(window)))
                at = end + 1
            g = np.array(gains or [0])
            row[:] = g.mean(), np.maximum(g, 0).mean(), (g >= 3).mean(), np.log1p(g[g >= 3].sum()), g.max(), np.log(len(g))
        return rows

    def scores(self, texts: list[str]) -> np.ndarray:
        x = (self.features(texts) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (the first is the constant) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.3] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit dictionaries on two thirds of the labelled texts and calibrate on the others.

    The ordinary dictionary holds what is frequent in ordinary text. The toxic one holds the
    same, preceded by what is frequent in toxic text and unknown to ordinary text, so
    that a window's two lengths differ by its toxic parts alone.
    """
    raw = [(t or "").lower().encode() for t in texts]
    toxic = np.asarray(toxic, bool)
    first = np.arange(len(raw)) % 3 != 2
    plain = [raw[i] for i in np.flatnonzero(first & ~toxic)]
    harsh = [raw[i] for i in np.flatnonzero(first & toxic)]
    marks = _typical(harsh, plain)
    marks = _dictionary([_marked(t, marks) for t in harsh], TOXIC_BYTES)
    base = _dictionary(plain, ORDINARY_BYTES) or b"ordinary"
    model = ToxicityModel(marks + base, base, np.zeros(7), np.zeros(6), np.ones(6))
    rest = np.flatnonzero(~first)
    if toxic[rest].all() or not toxic[rest].any():
        model.weights[0] = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))
        return model
    x = model.features([texts[i] for i in rest])
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-9
    model.weights = _logistic((x - model.centre) / model.spread, toxic[rest].astype(float))
    return model


def train_on(
    docs: DataFrame, labels: DataFrame, most_texts: int = 9000, most_bytes: int = 48 << 20,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Train on a sample of labelled texts that doesn't grow with the tables.

    Whole labelled texts are taken in the order of their ids' hashes, at most `most_texts` of them and
    `most_bytes` in all. Rows without a label or a text don't count, equal texts count once.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(most_texts))
    sample = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text")).join(
        F.broadcast(chosen), "_id").where(F.col("_text").isNotNull())
    so_far = F.sum(F.octet_length("_text")).over(Window.orderBy(F.xxhash64("_id"), "_id", "_text"))
    sample = sample.withColumn("_so_far", so_far).where(F.col("_so_far") <= most_bytes).drop("_so_far").toArrow().to_pandas()
    sample = sample.sort_values("_id").drop_duplicates("_text").sample(frac=1, random_state=5) if len(sample) else pd.DataFrame({"_text": [], "_toxic": []})
    return train(sample["_text"].tolist(), sample["_toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each text's probability of being toxic, from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, score_col]
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scores(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=names)

    return map_batches(docs, score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of an id's decimal text falls into a fold."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == fold
