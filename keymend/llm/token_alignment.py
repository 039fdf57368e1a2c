"""Align the tokens of two tokenizers on the same texts.

Both cut a text into tokens, at different bytes. Where tokens of both end, the text falls into groups:
the smallest stretches that are whole tokens of either. Within a group every token of one is linked
with every token of the other, and links that many texts share tell which tokens correspond.

Each token points to the overlapping token that reaches furthest right. Doubling those steps until
none moves leads every token to the last one of its group. Neither tokenizer joins text across a word
that begins with a space, so that each different word of a batch is aligned only once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from keymend.llm.batches import map_batches
from keymend.llm.spaced_words import split_words
from keymend.llm.textbytes import text_slices
from keymend.operators.materialize import materialize

#: How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose different words are aligned together, and bytes whose groups are written together.
WORDS_FROM, WRITTEN = 4 << 20, 1 << 20
#: Words encoded at once, as lists of ids need much more memory than arrays.
ENCODED = 20_000
#: Linked token pairs that every task holds; the others are joined.
HELD_LINKS = 500_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
LISTS = ["groups", "link_pairs", "link_times"]
SUMS = ["n_best", "count_sum"]


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Aligned:
    """Different words with their counts, their links and their groups as text."""

    exact: np.ndarray
    counts: np.ndarray
    #: Per link: its word, its pair of ids as one number, and how often the word has it. Sorted by word.
    link_word: np.ndarray
    link_pair: np.ndarray
    link_times: np.ndarray
    groups: pa.Array


class Tokenizers:
    """A byte-level vocabulary (A) and a SentencePiece one (B), from the contents of their files."""

    def __init__(self, byte_file: bytes, piece_file: bytes) -> None:
        model, letters = json.loads(byte_file)["model"], _byte_letters()
        size = max(model["vocab"].values()) + 1
        self.a_bytes = [b""] * size
        for token, i in model["vocab"].items():
            if all(c in letters for c in token):
                self.a_bytes[i] = bytes(letters[c] for c in token)
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks = [model["vocab"][token] for token in merged]
        if ranks != sorted(ranks):
            raise ValueError("the byte-level vocabulary doesn't number its tokens in the order of its merges")
        single = [model["vocab"][c] for c in letters]
        self._a = tiktoken.Encoding("a", pat_str=SPLIT, special_tokens={}, mergeable_ranks={self.a_bytes[i]: i for i in [*single, *ranks]})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the SentencePiece vocabulary has pieces that go on after a space")
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._digits = pa.array([str(i) for i in range(max(size, len(pieces)))], pa.large_string())

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Which words both vocabularies give back exactly; then for A and for B the ids and each word's number of them."""
        texts = words.to_pylist()
        raw = [w.encode() for w in texts]
        whole, exact, sides = b"".join(raw), np.ones(len(raw), bool), []
        for table, found in (
                (self.a_bytes, [self._a.encode_ordinary(w) for w in texts]), (self.b_bytes, self._b.encode([w[1:] for w in texts], num_threads=1))):
            if b"".join(map(table.__getitem__, chain.from_iterable(found))) != whole:
                exact &= np.array([b"".join(map(table.__getitem__, f)) == w for f, w in zip(found, raw)], bool)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            sides.append((np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes))
        return exact, *sides

    def align(self, words: pa.Array) -> Aligned:
        """Align distinct words, each beginning with the space before it."""
        n, flat, word, ends = len(words), [], [], []
        encoded = [self._encode(words[first:first + ENCODED]) for first in range(0, n, ENCODED)]
        exact = np.concatenate([np.ones(0, bool), *[e for e, *_ in encoded]])
        for side, table in ((1, self.a_bytes), (2, self.b_bytes)):
            tokens, sizes = (np.concatenate([np.zeros(0, np.int64), *[e[side][k] for e in encoded]]) for k in (0, 1))
            of = np.repeat(np.arange(n), sizes)
            flat.append(tokens[exact[of]])
            word.append(of[exact[of]])
            ends.append(np.cumsum(np.fromiter(map(len, table), np.int64, len(table))[flat[-1]]))
        last = group_ends(*ends)
        finals, group = np.unique(last, return_inverse=True)
        groups = group[:len(flat[0])], group[len(flat[0]):]
        word_of = word[1][finals - len(flat[0])]
        (ga, a, ta), (gb, b, tb) = (_tally(g, t) for g, t in zip(groups, flat))
        firsts, sizes = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right") - np.searchsorted(gb, ga)
        left = np.repeat(np.arange(len(ga)), sizes)
        right = np.arange(len(left)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + firsts[left]
        times = ta[left] * tb[right]
        link_word = word_of[ga[left]]
        counts = np.stack([np.bincount(w, minlength=n) for w in (*word, word_of)] + [_sums(times, link_word, n)])
        return Aligned(exact, counts, link_word, a[left] << 32 | b[right], times, self._write(flat, groups, word_of, n))

    def _write(self, flat: list[np.ndarray], groups: tuple[np.ndarray, np.ndarray], word_of: np.ndarray, n: int) -> pa.Array:
        """Each word's groups as text: a1,a2|b1;a3|b2,b3."""
        sides = [
            pc.binary_join(_lists(self._digits.take(pa.array(ids)), np.searchsorted(of, np.arange(len(word_of) + 1))), pa.scalar(",", pa.large_string()))
            for ids, of in zip(flat, groups)]
        both = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        return pc.binary_join(_lists(both, np.searchsorted(word_of, np.arange(n + 1))), pa.scalar(";", pa.large_string()))


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every token, A's before B's, the last token of its group, given where all tokens end."""
    n = len(a_ends)
    to_b = n + np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    both = a_ends[to_a] == b_ends
    steps = np.concatenate([to_b, np.where(both, n + np.arange(len(b_ends)), to_a)])
    while True:
        further = steps[steps]
        if np.array_equal(further, steps):
            return steps
        steps = further


def _sums(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of values by owner, whose numbers never fall."""
    running = np.append(0, np.cumsum(values))
    return np.diff(running[np.searchsorted(owners, np.arange(n + 1))])


def _tally(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of each different id in a group, so that long repetitions stay small."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _lists(values: pa.Array, bounds: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), values)


@lru_cache(maxsize=1)
def _load(byte_file: bytes, piece_file: bytes) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


def _parts(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    return text_slices(np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))), most)


def _links(codes: np.ndarray, bounds: np.ndarray, aligned: Aligned, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different linked pairs of texts made up of these words: text, pair and how often."""
    n_words, n_pairs = max(len(aligned.exact), 1), int(pair.max(initial=0)) + 1
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys, often = np.unique(owners * n_words + codes, return_counts=True)
    first = np.searchsorted(aligned.link_word, np.arange(n_words + 1))
    sizes = np.diff(first)[keys % n_words]
    links = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first[keys % n_words], sizes)
    pairs = np.repeat(keys // n_words, sizes) * n_pairs + pair[links]
    order = np.argsort(pairs)
    pairs, times = pairs[order], (aligned.link_times[links] * np.repeat(often, sizes))[order]
    begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    times = np.add.reduceat(times, begins) if len(begins) else times
    return pairs[begins] // n_pairs, pairs[begins] % n_pairs, times


def align(docs: DataFrame, byte_file: bytes, piece_file: bytes, text_col: str = "text") -> DataFrame:
    """Add how the tokens of two tokenizers, given by the contents of their files, match in each text.

    A's tokens are those of the text with a space in front, as B adds one itself. New are `n_a`, `n_b`,
    `n_groups` and `n_links`; `groups`, the ids of all groups in order as text like `a1,a2|b1;a3|b2,b3`;
    and the different links, in `link_pairs` as a * 2**32 + b with their number in `link_times`. Columns of
    these names are replaced. A text that is null or empty, or that either tokenizer doesn't give back byte
    for byte, has no tokens: zeros, an empty `groups` and no links. Names of special tokens are plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_file, piece_file))
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*COUNTS, *LISTS) or c == text_col])
    at, names = docs.columns.index(text_col), [*docs.columns, *COUNTS, *LISTS]

    def align_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _load(*shared.value)
        for batch in batches:
            texts = batch.column(at).cast(pa.large_string()).fill_null("")
            for first, end in _parts(texts, WORDS_FROM):
                codes, words, bounds = split_words(texts[first:end])
                aligned = tokenizers.align(words)
                pairs, pair = np.unique(aligned.link_pair, return_inverse=True)
                for low, high in _parts(texts[first:end], WRITTEN):
                    used, ends = codes[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
                    wrong = np.append(0, np.cumsum(~aligned.exact[used]))
                    good = wrong[ends[1:]] == wrong[ends[:-1]]
                    used = used[np.repeat(good, np.diff(ends))]
                    ends = np.append(0, np.cumsum(np.diff(ends) * good))
                    text, link, times = _links(used, ends, aligned, pair)
                    link_ends = np.searchsorted(text, np.arange(len(ends)))
                    counts = [np.diff(np.append(0, np.cumsum(c[used]))[ends]) for c in aligned.counts]
                    groups = pc.binary_join(_lists(aligned.groups.take(pa.array(used)), ends), pa.scalar(";", pa.large_string()))
                    yield pa.RecordBatch.from_arrays([
                        *batch.slice(first + low, high - low).columns, *map(pa.array, counts), groups.cast(pa.string()),
                        *[pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), pa.array(v)) for v in (pairs[link], times)]], names=names)

    lists = [StructField("groups", StringType()), *[StructField(c, ArrayType(LongType())) for c in LISTS[1:]]]
    return map_batches(docs, align_batch, StructType([*docs.schema.fields, *[StructField(c, LongType()) for c in COUNTS], *lists]))


def count_links(aligned: DataFrame) -> DataFrame:
    """(pair, n_docs, best): in how many aligned texts a pair is linked, and if no other pair of its A id is in more."""
    pairs = materialize(aligned.select(F.explode("link_pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs")))
    a = F.shiftright("pair", 32)
    most = pairs.groupBy(a.alias("a")).agg(F.max("n_docs").alias("most"))  # one row for each id of A's vocabulary at most
    return pairs.join(F.broadcast(most), a == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, held: int = HELD_LINKS) -> DataFrame:
    """Replace an aligned table's link columns by `n_best`, its links that are best, and `count_sum`, over all its links.

    The table must be stored, as it is read twice. Tasks hold the counts of up to `held` pairs, the most
    frequent; texts with other pairs have them joined, which gives the same sums.
    """
    counts = materialize(count_links(aligned))
    # pairs by their count's power of two: the held ones are the highest powers that fit as a whole
    power = F.floor(F.log2("n_docs")).alias("power")
    taken, least = 0, 64
    for row in sorted(counts.groupBy(power).count().collect(), reverse=True):
        taken += row["count"]
        if taken > held:
            break
        least = row["power"]
    common = F.floor(F.log2("n_docs")) >= least
    table = counts.where(common).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n_docs", "best")])
    names = [c for c in aligned.columns if c not in LISTS[1:]]
    schema = StructType([*[aligned.schema[c] for c in names], *[StructField(c, LongType()) for c in SUMS], *[StructField(c, ArrayType(LongType())) for c in LISTS[1:]]])
    at = [aligned.columns.index(c) for c in names]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n_docs, best = shared.value
        for batch in batches:
            pair, times = (batch.column(aligned_at).flatten().to_numpy() for aligned_at in lists_at)
            ends = np.append(0, np.cumsum(pc.list_value_length(batch.column(lists_at[0])).to_numpy(zero_copy_only=False)))
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
            here, n = place[known], times[known]
            sums = []
            for value in (best, n_docs):
                each = np.zeros(len(pair), np.int64)
                each[known] = value[here] * n if len(pairs) else 0
                sums.append(np.diff(np.append(0, np.cumsum(each))[ends]))
            left = pa.array(np.append(0, np.cumsum(~known))[ends], pa.int32())
            yield pa.RecordBatch.from_arrays([
                *[batch.column(i) for i in at], *map(pa.array, sums), *[pa.ListArray.from_arrays(left, pa.array(v[~known])) for v in (pair, times)]],
                names=schema.names)

    lists_at = [aligned.columns.index(c) for c in LISTS[1:]]
    summed = map_batches(aligned, add_up, schema)
    if taken <= held:
        return summed.drop(*LISTS[1:])
    summed = materialize(summed.withColumn("_row", F.monotonically_increasing_id()))
    rare = summed.select("_row", F.explode(F.arrays_zip(*LISTS[1:])).alias("l")).select("_row", F.col("l.link_pairs").alias("pair"), F.col("l.link_times").alias("times"))
    rare = rare.join(counts.where(~common), "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n_docs")).alias("_sum"))
    return summed.join(rare, "_row", "left").select(
        *[F.col(f"`{c}`") for c in names], (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
