"""Drop texts that break quality rules, and whole hosts whose texts mostly do.

Each text is measured and held against the rules. A host's share of failing texts is then drawn
towards what is usual among all hosts, the more so the fewer texts it has, so that a few bad texts
don't condemn a small host. Texts of a host whose share stays too high go, whatever they look like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keymend.llm.batches import map_batches
from keymend.llm.textbytes import text_slices
from keymend.operators.materialize import materialize
from keymend.operators.sizing import broadcast_if_small

MEASURES = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_letters", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "[#*$%&|<>]"

#: When a measured text fails each rule. Shares are compared as products, as texts may be empty.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "10 * n_capitals > 3 * n_letters",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds; 0 where nothing lies between."""
    sums = np.add.reduceat(np.append(values, 0), bounds[:-1], dtype=np.int64)
    return np.where(bounds[1:] > bounds[:-1], sums, 0)


def _codes(parts: pa.LargeListArray | pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The parts of all texts as numbers of distinct parts, those parts, and where each text begins."""
    encoded = parts.flatten().dictionary_encode()
    bounds = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False)))
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, bounds.astype(np.int64)


def _kept(codes: np.ndarray, keep: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the parts to keep, with new bounds."""
    chosen = keep[codes]
    return codes[chosen], np.append(0, np.cumsum(_sums(chosen, bounds)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _measure(texts: pa.Array) -> list[np.ndarray]:
    codes, distinct, bounds = _codes(pc.ascii_split_whitespace(texts))
    codes, bounds = _kept(codes, pc.binary_length(distinct).to_numpy(zero_copy_only=False) > 0, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))

    def total(per_word: pa.Array) -> np.ndarray:
        return _sums(per_word.to_numpy(zero_copy_only=False)[codes], bounds)

    covered = np.zeros(len(codes), bool)
    if len(codes) > 2:
        inside = text[2:] == text[:-2]
        triples = np.stack([text[2:], codes[:-2], codes[1:-1], codes[2:]])[:, inside].astype(np.uint64)
        keys = np.zeros(triples.shape[1], np.uint64)
        for part in triples:
            keys = (keys ^ part) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        at = np.flatnonzero(inside)[_repeated(keys)]
        for step in range(3):
            covered[at + step] = True

    lines, distinct_lines, line_bounds = _codes(pc.split_pattern(texts, "\n"))
    lines, line_bounds = _kept(
        lines, pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy(zero_copy_only=False) > 0, line_bounds)
    line_text = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    different = np.unique(line_text * (len(distinct_lines) + 1) + lines) // (len(distinct_lines) + 1)
    n_lines = np.diff(line_bounds)
    return [
        np.diff(bounds), total(pc.utf8_length(distinct)), total(pc.count_substring_regex(distinct, SYMBOLS)),
        total(pc.count_substring_regex(distinct, "[A-Z]")), total(pc.count_substring_regex(distinct, "[A-Za-z]")),
        n_lines, n_lines - np.bincount(different, minlength=len(texts)), _sums(covered, bounds)]


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules need, in place of any columns of their names.

    Words lie between white space; lines between line ends, and count if they hold a word.
    n_dup_lines counts lines that equal an earlier one, n_repeat_words the words inside runs of three
    words that the text holds more than once. Null texts count as empty, with zeros.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in MEASURES or c == text_col])
    at, names = docs.columns.index(text_col), [*docs.columns, *MEASURES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.large_string()).fill_null("")
            ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
            for first, end in text_slices(ends):
                counts = [pa.array(c, pa.int64()) for c in _measure(texts[first:end])]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, *counts], names=names)

    return map_batches(docs, measure, StructType([*docs.schema.fields, *[StructField(c, LongType()) for c in MEASURES]]))


def _failed(rules: dict[str, str]) -> Column:
    return F.array(*[F.when(F.expr(f"coalesce({test}, false)"), F.lit(name)) for name, test in rules.items()])


def host_rates(measured: DataFrame, host_col: str, rules: dict[str, str] = RULES) -> DataFrame:
    """(host, rule, n_docs, n_failed, rate) for every host and rule, and for breaking any rule ("any").

    `rate` is the host's share of failing texts under a beta prior that the hosts themselves give:
    its mean is the share among all texts, and its weight follows from how much more the hosts'
    shares differ than chance explains. A single host says nothing on that; its prior weighs one text.
    """
    failed = F.array_compact(_failed(rules))
    names = [*rules, "any"]
    counts = measured.where(F.col(f"`{host_col}`").isNotNull()).select(F.col(f"`{host_col}`").alias("host"), failed.alias("failed")).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        *[F.count(F.when(F.array_contains("failed", r) if r != "any" else F.size("failed") > 0, 1)).alias(f"f{i}") for i, r in enumerate(names)])
    per_rule = materialize(counts.select("host", "n_docs", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"f{i}").alias("n_failed")) for i, r in enumerate(names)])).alias("r")).select("host", "r.rule", "n_docs", "r.n_failed"))
    n, f = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    sums = per_rule.groupBy("rule").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(f).alias("f"), F.sum(n * n).alias("nn"), F.sum(f * f / n).alias("ff"))
    mean = F.col("f") / F.col("n")
    beyond = F.try_divide(F.col("ff") - F.col("f") * mean, mean * (1 - mean)) - (F.col("hosts") - 1)
    likeness = F.try_divide(beyond, F.col("n") - F.col("nn") / F.col("n") - (F.col("hosts") - 1))
    bounded = F.least(F.greatest(F.coalesce(likeness, F.lit(0.5)), F.lit(1e-6)), F.lit(0.5))
    priors = sums.select("rule", mean.alias("mean"), (1 / bounded - 1).alias("weight"))
    return per_rule.join(F.broadcast(priors), "rule").select(  # one row for each rule
        "host", "rule", "n_docs", "n_failed", ((f + F.col("mean") * F.col("weight")) / (n + F.col("weight"))).alias("rate"))


def judge_measured(measured: DataFrame, host_col: str, rules: dict[str, str] = RULES, most: float = 0.5) -> DataFrame:
    """Add `failed_rules`, `host_blocked` and `kept` to measured texts.

    A host is blocked if its rate for any rule is above `most`. Kept are texts that break no rule and
    whose host isn't blocked. A text without a host is judged by itself. Repeated rows count each time.
    """
    blocked = materialize(host_rates(measured, host_col, rules).where(F.col("rate") > most).select(F.col("host").alias("_blocked_host")).distinct())
    names = [c for c in measured.columns if c.lower() not in ("failed_rules", "host_blocked", "kept") or c == host_col]
    judged = measured.join(broadcast_if_small(blocked), F.col(f"`{host_col}`") == F.col("_blocked_host"), "left")
    return judged.select(
        *[F.col(f"`{c}`") for c in names], F.array_compact(_failed(rules)).alias("failed_rules"),
        F.col("_blocked_host").isNotNull().alias("host_blocked")).withColumn("kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked"))
