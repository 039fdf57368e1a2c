"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them exactly.

A word's possible pieces form a lattice: an edge for each part of the word that is a piece. The
cheapest way through it is the word's encoding. Words that occur often are encoded once, as a
Spark plan over all of them together; the others are encoded once per part of a batch, by the same rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from keymend.llm.batches import map_batches
from keymend.llm.spaced_words import split_words
from keymend.llm.textbytes import text_slices

#: Longer words are encoded where they occur, one at a time.
LONGEST_WORD = 64
#: Bytes of text whose different words are encoded together, and so many of those at once.
WORDS_FROM, ENCODED = 4 << 20, 10_000
#: Cost of a character without a piece, above that of any way through known pieces.
UNKNOWN = 10_000_000
_NO_WAY = 1 << 60
_BEST = "array<struct<cost:bigint,start:int,ids:array<int>>>"


@dataclass
class Vocabulary:
    """Pieces with their ids and costs; spaces are spaces, not the model's mark for them."""

    pieces: dict[str, tuple[int, int]]
    byte_ids: list[int]
    longest: int
    texts: dict[int, bytes] = field(default_factory=dict)
    #: The pieces and, without a value, all they begin with.
    parts: dict[str, tuple[int, int] | None] = field(init=False)

    def __post_init__(self) -> None:
        self.parts = dict.fromkeys(p[:n] for p in self.pieces for n in range(1, len(p))) | self.pieces

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file.

        Costs are thousandths of a negative log probability. A model that lists merges
        instead of probabilities gives each piece that of its rank by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = [i for i in ids if model.is_byte(i)]
        plain = [i for i in ids if not model.is_byte(i)]
        merges = all(model.get_score(i) == int(model.get_score(i)) for i in plain)
        pieces = {
            model.id_to_piece(i).replace("▁", " "): (i, round(1000 * (math.log(i + 1) if merges else -model.get_score(i)))) for i in plain}
        texts = {i: p.encode() for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        return cls(pieces, byte_ids, max(map(len, pieces)), texts)

    def encode_word(self, word: str) -> list[int]:
        """The cheapest way through the word's lattice; of equal ones that with longer last pieces."""
        costs, ways = [0] + [math.inf] * len(word), [None] * len(word)
        for start in range(len(word)):
            if word[start] not in self.pieces:
                costs[start + 1] = min(costs[start + 1], costs[start] + UNKNOWN)
            for end in range(start + 1, len(word) + 1):
                piece = self.parts.get(word[start:end], False)
                if piece:
                    if costs[start] + piece[1] < costs[end]:
                        costs[end], ways[end - 1] = costs[start] + piece[1], (start, piece[0])
                elif piece is False:
                    break  # no piece begins like this
        ids, end = [], len(word)
        while end:
            if ways[end - 1]:
                end, piece_id = ways[end - 1]
                ids.append(piece_id)
            else:
                end -= 1
                ids += [self.byte_ids[b] for b in reversed(word[end].encode())]
        return ids[::-1]

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pieces' hashes in order, their ids and costs, and which hashes' first bits occur.

        Line ends and other ASCII characters without a piece count as pieces that are their byte.
        """
        pieces = {chr(b): (self.byte_ids[b], UNKNOWN) for b in range(1, 128)} | self.pieces
        hashes = np.concatenate([_running(*_letters([p]))[-1] for p in pieces])
        order = np.argsort(hashes)
        ids, costs = np.array(list(pieces.values()), np.int64).T
        some = np.zeros(1 << 20, bool)
        some[(hashes >> np.uint64(44)).astype(np.int64)] = True
        return hashes[order], ids[order], costs[order], some

    def encode_many(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has; the same as by `encode_word`."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts, found = np.zeros(len(words), np.int64), []
        order = np.argsort(sizes, kind="stable")
        plain = order[(sizes[order] <= LONGEST_WORD) & (sizes[order] > 0)]
        for first in range(0, len(plain), ENCODED):
            some = plain[first:first + ENCODED]
            counts[some], ids = self._encode_alike([words[i] for i in some])
            found.append((some[counts[some] > 0], ids))
        single = [(i, self.encode_word(words[i])) for i in np.flatnonzero(counts == 0)]
        counts[[i for i, _ in single]] = [len(ids) for _, ids in single]
        found += [(np.array([i]), np.array(ids, np.int32)) for i, ids in single]
        flat, begins = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
        for some, ids in found:
            n = counts[some]
            flat[np.repeat(begins[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())] = ids
        return flat, counts

    def _encode_alike(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids; 0 for words with another character that has no piece."""
        hashes, ids, costs, some = self._table
        letters, sizes = _letters(words)
        running = _running(letters, sizes)
        n, longest = len(words), letters.shape[1]
        best = np.full((longest + 1, n), _NO_WAY, np.int64)
        best[0] = 0
        start_of, id_of = np.zeros((longest + 1, n), np.int64), np.zeros((longest + 1, n), np.int32)
        for end in range(1, longest + 1):
            for start in range(max(0, end - self.longest), end):
                part = running[end] - running[start] * _POWERS[end - start]
                at = np.flatnonzero(some[(part >> np.uint64(44)).astype(np.int64)])
                piece = np.minimum(np.searchsorted(hashes, part[at]), len(hashes) - 1)
                cost = best[start, at] + costs[piece]
                better = (hashes[piece] == part[at]) & (cost < best[end, at])
                at, piece = at[better], piece[better]
                best[end, at], start_of[end, at], id_of[end, at] = cost[better], start, ids[piece]
        word = np.arange(n)
        end, steps = np.where(best[sizes, word] < _NO_WAY, sizes, 0), []
        while end.any():
            steps.append(np.where(end > 0, id_of[end, word], -1))
            end = start_of[end, word] * (end > 0)
        ways = np.array(steps[::-1], np.int32).reshape(len(steps), n).T
        return (ways >= 0).sum(1), ways[ways >= 0]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(self.texts[i] for i in ids).decode(errors="replace")[1:]


_POWERS = np.cumprod(np.append(np.uint64(1), np.full(LONGEST_WORD, 0x9E3779B97F4A7C15, np.uint64)))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of code points for each word, filled up with zeros, and the words' lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.array(words, f"U{sizes.max()}").view(np.uint32).reshape(len(words), -1), sizes


def _running(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2 .. characters of each word."""
    out = np.zeros((letters.shape[1] + 1, len(letters)), np.uint64)
    for i in range(letters.shape[1]):
        h = (letters[:, i].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        out[i + 1] = out[i] * _POWERS[1] + (h ^ (h >> np.uint64(32)))
    return out


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, ids) for distinct words, through one lattice of all words.

    The parts of all words are joined to the table of pieces, the matches are grouped by word,
    and a fold over the word's positions keeps the cheapest way to each.
    """
    spark = words.sparkSession
    pieces = F.broadcast(spark.createDataFrame(  # as large as the vocabulary, whatever the texts
        [(p, i, cost) for p, (i, cost) in vocabulary.pieces.items()], "piece string, id int, cost bigint"))
    end_at = F.sequence(F.lit(1), F.length("word"))
    parts = F.flatten(F.transform(end_at, lambda end: F.transform(
        F.sequence(F.greatest(F.lit(1), end - vocabulary.longest + 1), end),
        lambda start: F.struct((start - 1).alias("start"), end.alias("end"), F.substring("word", start, end - start + 1).alias("piece")))))
    byte_ids = F.array(*[F.lit(i) for i in vocabulary.byte_ids])
    code = F.hex(F.encode("piece", "UTF-8"))
    as_bytes = F.transform(
        F.sequence(F.lit(1), F.length(code), F.lit(2)),
        lambda i: F.element_at(byte_ids, F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int") + 1))
    edges = (
        words.select("word", F.explode(parts).alias("part")).select("word", "part.*").join(pieces, "piece", "left")
        .where("id is not null or start = end - 1")
        .select("word", F.struct(
            "start", "end", F.coalesce("cost", F.lit(UNKNOWN)).alias("cost"),
            F.when(F.col("id").isNull(), as_bytes).otherwise(F.array("id")).alias("ids")).alias("edge"))
        .groupBy("word").agg(F.collect_list("edge").alias("edges")))

    def further(best: Column, end: Column) -> Column:
        ways = F.transform(F.filter("edges", lambda e: e["end"] == end), lambda e: F.struct(
            (best[e["start"]]["cost"] + e["cost"]).alias("cost"), e["start"].alias("start"),
            F.concat(best[e["start"]]["ids"], e["ids"]).alias("ids")))
        return F.concat(best, F.array(F.array_min(ways))).cast(_BEST)

    start = F.array(F.struct(F.lit(0), F.lit(0), F.array())).cast(_BEST)
    return edges.select("word", F.aggregate(end_at, start, further, lambda best: F.element_at(best, -1)["ids"]).alias("ids"))


def _slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, pa.Array, np.ndarray]]:
    """Ranges of texts with their words: numbers of different words, those words, where each text begins."""
    texts = column.cast(pa.large_string()).fill_null("")
    for first, end in text_slices(np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))), WORDS_FROM):
        yield first, end, *split_words(texts[first:end])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that a part of a batch holds more than once; the others can wait for where they occur."""
    for batch in batches:
        for _, _, codes, words, _ in _slices(batch.column(0)):
            counts = np.bincount(codes, minlength=len(words))
            often = (counts > 1) & (pc.utf8_length(words).to_numpy(zero_copy_only=False) <= LONGEST_WORD)
            yield pa.RecordBatch.from_arrays([words.filter(pa.array(often)).cast(pa.string()), pa.array(counts[often], pa.int64())], names=["word", "n"])


def encode(
    docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", frequent: int = 100_000, decoded_col: str | None = None,
) -> DataFrame:
    """Add the piece ids of every text, and in `decoded_col`, if named, the text that these stand for.

    The `frequent` most frequent words are encoded ahead and sent to all tasks; that only saves
    time, as any word gets the same pieces either way. Characters without a piece are given as
    bytes. As usual, texts are encoded with a space in front. Null and empty texts have no pieces.
    """
    vocabulary = Vocabulary.load(model_file)
    counts = docs.select(F.col(f"`{text_col}`")).mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).select("word")
    known = encode_words(top, vocabulary).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, known))
    at, names = docs.columns.index(text_col), [*docs.columns, ids_col]

    def encode_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = shared.value
        held, held_ids = known.column("word").combine_chunks().cast(pa.large_string()), known.column("ids").combine_chunks()
        held_sizes, held_ids = pc.list_value_length(held_ids).to_numpy(zero_copy_only=False).astype(np.int64), held_ids.flatten().to_numpy()
        for batch in batches:
            for first, end, codes, words, bounds in _slices(batch.column(at)):
                place = pc.index_in(words, held)
                new, sizes = vocabulary.encode_many(words.filter(place.is_null()).to_pylist())
                # each word's ids lie in one pool: those of held words, then those of new ones
                where = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                where[where < 0] = len(held) + np.arange(len(sizes))
                pool, sizes = np.concatenate([held_ids, new]), np.concatenate([held_sizes, sizes])
                begins = np.cumsum(sizes) - sizes
                for low, high in text_slices(bounds, WORDS_FROM // 16):
                    used = where[codes[bounds[low]:bounds[high]]]
                    n = sizes[used]
                    ends = np.append(0, np.cumsum(n))
                    ids = pool[np.repeat(begins[used] - ends[:-1], n) + np.arange(ends[-1])]
                    lists = pa.ListArray.from_arrays(pa.array(ends[bounds[low:high + 1] - bounds[low]], pa.int32()), pa.array(ids, pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.slice(first + low, high - low).columns, lists], names=names)

    fields = [*docs.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]
    if not decoded_col:
        return map_batches(docs, encode_batch, StructType(fields))
    return map_batches(
        docs, lambda batches: _decoded(encode_batch(batches), shared.value[0], len(names) - 1, [*names, decoded_col]),
        StructType([*fields, StructField(decoded_col, StringType())]))


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            texts = [None if ids is None else vocabulary.decode(ids) for ids in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)


def decode(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each row's piece ids stand for; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))
    at, names = docs.columns.index(ids_col), [*docs.columns, text_col]
    return map_batches(
        docs, lambda batches: _decoded(batches, shared.value, at, names), StructType([*docs.schema.fields, StructField(text_col, StringType())]))
