"""Score texts with a class-based bigram language model learnt from the texts themselves.

All words are put into classes by exchange clustering: words move to the class in which
neighbouring classes predict each other best. The most frequent words are clustered first, one
by one; then all words move in rounds, each judged by the counts of its neighbours' classes.
A word's probability is that of its class after the class of the word before, times that of
the word within its class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymend.llm.textbytes import mix, text_buffer, text_slices, words
from keymend.operators.materialize import store, stored_for_now

SEEDS, CLASSES, EXCHANGES = 1000, 64, 8
#: The classes and one more, for words without a class.
STATES = CLASSES + 1
#: How often all words are judged.
ROUNDS = 3
#: Code of a preceding word that occurs only once; such words show what follows unknown ones.
AFTER_ONCE = 3 * STATES
#: Words whose class and count every task holds; the others are looked up by a join.
AT_HAND = 500_000
END = np.uint64(1)  # stands for the end of a text, and for what precedes its first word
#: Weight of a class's overall share against its share after a given class.
PRIOR = 50.0


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(token, text) for slices of a column; every text ends with END."""
    data, bounds = text_buffer(column)
    for first, end in text_slices(bounds):
        hashes, starts, _ = words(data, bounds[first:end + 1])
        stops = np.searchsorted(starts, bounds[first + 1:end + 1])
        yield np.insert(hashes, stops, END), np.repeat(np.arange(first, end), np.diff(np.append(0, stops)) + 1)


def _place(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the wanted values in sorted keys, -1 where they are missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; texts end with END, so it also precedes the first word."""
    return np.append(END, tokens[:-1])


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, _ in _tokens(batch.column(0)):
            token, n = np.unique(tokens, return_counts=True)
            yield _batch("token n", token.view(np.int64), n)


def _count_pairs(seeds: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _tokens(batch.column(0)):
                known = _place(seeds, tokens)
                before = _place(seeds, _before(tokens))
                pair, n = np.unique((before * len(seeds) + known)[(known >= 0) & (before >= 0)], return_counts=True)
                yield _batch("pair n", pair, n)

    return count


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(counts: np.ndarray, classes: int, rounds: int) -> np.ndarray:
    """Class of each word from the words' bigram counts, by exchange clustering.

    Each word in turn leaves its class for the one in which the class bigrams are likeliest.
    """
    n = len(counts)
    order = np.argsort(-counts.sum(0), kind="stable")
    of = np.empty(n, int)
    of[order] = np.arange(n) % classes
    one = np.eye(classes)[of]
    table = one.T @ counts @ one
    for _ in range(rounds):
        moved = False
        for w in order:
            own, a = counts[w, w], of[w]
            after, before = counts[w] @ one, counts[:, w] @ one
            after[a] -= own
            before[a] -= own
            table[a] -= after
            table[:, a] -= before
            table[a, a] -= own
            gain = (_plogp(table + after) - _plogp(table)).sum(1) + (_plogp(table.T + before) - _plogp(table.T)).sum(1)
            same = table.diagonal()
            gain += _plogp(same + after + before + own) + _plogp(same) - _plogp(same + after) - _plogp(same + before)
            for sums, more in ((table.sum(1), after.sum() + own), (table.sum(0), before.sum() + own)):
                gain -= _plogp(sums + more) - _plogp(sums)
            b = int(gain.argmax())
            table[b] += after
            table[:, b] += before
            table[b, b] += own
            one[w], of[w] = np.eye(classes)[b], b
            moved |= a != b
        if not moved:
            break
    return of


def _neighbours(shared, seeds: np.ndarray) -> Callable:
    """(token, code, n): how often each word has a neighbour of each class, for neighbours at hand.

    Codes below STATES are classes that follow, the next STATES ones classes that precede.
    The most frequent words are added up over the whole task, so that they take few rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of, counts, complete = shared.value
        often = np.zeros(len(seeds) * 2 * STATES, np.int64)
        for batch in batches:
            for tokens, _ in _tokens(batch.column(0)):
                before = _before(tokens)
                at = _place(held, np.append(before[:1], tokens))
                near = np.where(at >= 0, of[at], CLASSES if complete else -1)
                token, near = np.concatenate([before, tokens]), np.concatenate([near[1:], near[:-1]])
                code = near + np.repeat([0, STATES], len(tokens))
                token, code = token[near >= 0], code[near >= 0]
                seed = _place(seeds, token)
                often += np.bincount(seed[seed >= 0] * 2 * STATES + code[seed >= 0], minlength=len(often))
                token, code = token[seed < 0], code[seed < 0]
                _, first, n = np.unique(mix(token) + code.astype(np.uint64), return_index=True, return_counts=True)
                yield _batch("token code n", token[first].view(np.int64), code[first], n)
                once = (at >= 0) & (counts[at] == 1)
                pair = tokens[once[1:] & once[:-1]]
                yield _batch("token code n", pair.view(np.int64), np.full(len(pair), AFTER_ONCE), np.ones(len(pair), int))
        some = np.flatnonzero(often)
        yield _batch("token code n", seeds[some // (2 * STATES)].view(np.int64), some % (2 * STATES), often[some])

    return count


def _far_neighbours(shared) -> Callable:
    """(token, side, other): each word beside one whose class is not at hand."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value[0]
        for batch in batches:
            for tokens, _ in _tokens(batch.column(0)):
                before = _before(tokens)
                for token, other, side in ((before, tokens, 0), (tokens, before, STATES)):
                    far = _place(held, other) < 0
                    yield _batch("token side other", token[far].view(np.int64), np.full(far.sum(), side), other[far].view(np.int64))

    return find


def _exchange(table: np.ndarray, turn: int) -> Callable:
    """(token, class, n): every word in the class where the table of class bigrams gets likeliest.

    All words are judged by the same table. So that they don't all swap places at once, half of those that have a class keep it.
    """
    sums = table.sum(1), table.sum(0)
    sides = np.concatenate([np.pad(table.T, ((0, 1), (0, 0))), np.pad(table, ((0, 1), (0, 0)))])  # a row per code
    by_one = _plogp(sides + 1) - _plogp(sides)
    by_one[[CLASSES, STATES + CLASSES]] = 0
    sides, by_one = (np.vstack([x, np.zeros((AFTER_ONCE + 1 - len(x), CLASSES))]) for x in (sides, by_one))

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, own, n = (batch.column(i).to_numpy() for i in range(3))
            parts = batch.column(3)
            word = np.repeat(np.arange(len(token)), parts.value_lengths().to_numpy())
            code, times = (x.to_numpy() for x in parts.flatten().flatten())
            gain = np.zeros((len(token), CLASSES))
            for first in range(0, len(token), 2000):
                low, high = np.searchsorted(word, [first, first + 2000])
                w, c, x = word[low:high], code[low:high], times[low:high].astype(float)
                more = by_one[c]
                inside = (c % STATES < CLASSES) & (c < AFTER_ONCE)
                many = (x > 1) & inside
                more[many] = _plogp(sides[c[many]] + x[many, None]) - _plogp(sides[c[many]])
                back = np.flatnonzero((own[w] >= 0) & inside)  # without the word, its own class has less
                full = sides[c[back], own[w[back]]]
                more[back, own[w[back]]] = _plogp(full) - _plogp(np.maximum(full - x[back], 0))
                added = np.concatenate([np.zeros((1, CLASSES)), np.cumsum(more, 0)])
                ends = np.searchsorted(w, np.arange(first, min(first + 2000, len(token)) + 1))
                gain[first:first + 2000] = np.diff(added[ends], axis=0)
            for side, total in enumerate(sums):
                size = np.bincount(word, np.where((code // STATES == side) & (code % STATES < CLASSES), times, 0), len(token))[:, None]
                rest = np.broadcast_to(total, gain.shape) - size * (own[:, None] == np.arange(CLASSES))
                gain -= _plogp(rest + size) - _plogp(rest)
            stay = (own >= 0) & ((token >> (8 + turn // 2)) % 2 == turn % 2)
            yield _batch("token class n", token, np.where(stay, own, gain.argmax(1)), n)

    return exchange


def _at_hand(classes: DataFrame) -> tuple[tuple, DataFrame | None]:
    """The most frequent words with class and count, for all tasks, and a table of the others if there are any."""
    by_count = classes.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().toPandas().sort_values("n", ascending=False)
    fits = by_count["n"][by_count["count"].cumsum() <= AT_HAND]
    least = int(fits.iloc[-1]) if len(fits) else 10_001
    held = classes.where(F.col("n") >= least).toArrow()
    token = held["token"].to_numpy().view(np.uint64)
    order = np.argsort(token)
    figures = (token[order], held["class"].to_numpy()[order], held["n"].to_numpy()[order]) if len(token) else (np.array([0], np.uint64), np.array([CLASSES]), np.array([0]))
    complete = len(fits) == len(by_count)
    return (*figures, complete), None if complete else classes.where(F.col("n") < least)


def _score(shared, shifts: np.ndarray, sizes: np.ndarray, total: int) -> Callable:
    """Per text what is known at hand, and a row for each token that needs a look-up of itself or the one before.

    Keys that need no look-up are random numbers, which spreads their rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of, counts, complete = shared.value
        names = "id prior before token after c n n_known base score"
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for tokens, text in _tokens(batch.column(1)):
                prior = _before(tokens)
                at = _place(held, np.append(END, tokens))
                near = np.where(at >= 0, of[at], CLASSES if complete else -1)
                before, after, at = near[:-1], near[1:], at[1:]
                count = np.where(at >= 0, counts[at], 0)
                done = (before >= 0) & (after >= 0)
                log = np.where(done, shifts[before, after] + np.where(count > 0, np.log10(np.maximum(count, 1) / sizes[after]), 0), 0)
                first, m = int(text[0]), int(text[-1] - text[0]) + 1
                sums = [np.bincount(text - first, w, m) for w in (None, done & (count > 0), np.where(done, np.log10((count + 1) / total), 0), log)]
                spread = mix(tokens + np.arange(len(tokens), dtype=np.uint64)).view(np.int64)
                none = np.full(m, -1)
                yield _batch(names, ids[first:first + m], spread[:m], none, spread[:m], none, none, sums[0].astype(np.int64), sums[1].astype(np.int64), *sums[2:])
                far = np.flatnonzero(~done)
                zero = np.zeros(len(far), np.int64)
                yield _batch(
                    names, ids[text[far]], np.where(before < 0, prior.view(np.int64), spread)[far], before[far],
                    np.where(after < 0, tokens.view(np.int64), spread)[far], after[far], count[far], zero, zero, zero.astype(float), zero.astype(float))

    return score


def _word_classes(learnt: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """(token, class, n) of all words, the class bigrams, and those before and after words that occur once."""
    spark = learnt.sparkSession
    top = learnt.mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(SEEDS)
    seeds = np.union1d(top.select("token").toPandas()["token"].to_numpy(np.int64).view(np.uint64), [END])
    size = len(seeds)
    pairs = learnt.mapInArrow(_count_pairs(seeds), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()  # at most size**2
    counts = np.zeros(size * size)
    counts[pairs["pair"].to_numpy(int)] = pairs["n"].to_numpy(float)
    of = exchange_classes(counts.reshape(size, size), CLASSES, EXCHANGES)
    classes = spark.createDataFrame([(int(t), int(c), 0) for t, c in zip(seeds.view(np.int64), of)], "token long, class long, n long")
    figures, others = (seeds, of, np.zeros(size, int), True), None
    for turn in range(ROUNDS + 1):
        shared = spark.sparkContext.broadcast(figures)
        near = learnt.mapInArrow(_neighbours(shared, seeds), "token long, code long, n long")
        if others is not None:
            far = learnt.mapInArrow(_far_neighbours(shared), "token long, side long, other long")
            far = far.join(others.select(F.col("token").alias("other"), "class", "n"), "other")
            code = F.col("side") + F.col("class")
            codes = F.when((F.col("side") == STATES) & (F.col("n") == 1), F.array(code, F.lit(AFTER_ONCE).cast("long"))).otherwise(F.array(code))
            near = near.unionByName(far.select("token", F.explode(codes).alias("code"), F.lit(1).cast("long").alias("n")))
        own = classes.select("token", (F.col("class") + 2 * STATES).alias("code"), F.lit(0).cast("long").alias("n"))
        side = F.floor(F.col("code") / STATES)
        words_near = (
            near.unionByName(own).repartition("token").groupBy("token", "code").agg(F.sum("n").alias("n")).groupBy("token").agg(
                F.coalesce(F.max(F.when(side == 2, F.col("code") - 2 * STATES)), F.lit(-1)).alias("own"),
                F.coalesce(F.sum(F.when(side == 1, F.col("n"))), F.lit(0)).alias("n"),
                F.collect_list(F.when(side != 2, F.struct("code", "n"))).alias("parts")).where("n > 0"))
        with stored_for_now(words_near) as words_near:  # by far the largest result, and of no use to the next round
            flows = words_near.select("own", (F.col("n") == 1).alias("once"), F.explode("parts").alias("p")).groupBy("own", "once", "p.code").agg(
                F.sum("p.n").alias("n")).toPandas()  # classes by classes, whatever the number of words
            own, code, n = (flows[c].to_numpy(int) for c in ("own", "code", "n"))
            table = np.zeros((CLASSES, CLASSES))
            inside = (own >= 0) & (code < CLASSES)
            np.add.at(table, (own[inside], code[inside]), n[inside])
            if turn == ROUNDS:
                once = np.bincount(code, n * flows["once"].to_numpy(bool), AFTER_ONCE + 1)
                classes = store(words_near.select("token", F.col("own").alias("class"), "n"))
                return classes, table, np.append(once[STATES:STATES + CLASSES], once[AFTER_ONCE]), once[:CLASSES]
            classes = store(words_near.mapInArrow(_exchange(table, turn), "token long, class long, n long"))
        figures, others = _at_hand(classes)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the rows where `training` is true. Tokens are the words and the
    end of the text; n_known of them occur in training. `score` is the text's log10 probability
    under the model, `base_score` that under word frequencies with one added to each. In both,
    all words unknown to training are one event; the model takes its share, after each
    class, from the words that training holds once, and so it does for what follows an unknown word.
    Null texts are empty; rows with a null id are left out.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(f"`{id_col}`").isNotNull())
    learnt = texts.where(F.coalesce(training, F.lit(False))).select(F.col(f"`{text_col}`"))
    texts = texts.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    classes, table, once, after_once = _word_classes(learnt)
    sizes = table.sum(0)
    train_tokens = int(sizes.sum())
    total = train_tokens + classes.count() + 1
    table = np.vstack([table, after_once])
    seen = table.sum(1)
    share = once[:-1].sum() / max(train_tokens, 1)
    new = (once + PRIOR * share + 0.5) / (seen + PRIOR + 1)
    with np.errstate(divide="ignore"):
        shifts = np.log10((table + PRIOR * sizes / max(train_tokens, 1)) / (seen + PRIOR)[:, None]) + np.log10(1 - new)[:, None]
    shifts = np.column_stack([shifts, np.log10(new)])  # the last column is for unknown words
    sizes = np.append(np.maximum(sizes, 1), 1)

    figures, others = _at_hand(classes)
    rows = texts.mapInArrow(
        _score(spark.sparkContext.broadcast(figures), shifts, sizes, total),
        "id long, prior long, before long, token long, after long, c long, n long, n_known long, base double, score double")
    if others is None:
        return rows.groupBy("id").agg(
            F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"), F.sum("score").alias("score"))
    steps = F.broadcast(spark.createDataFrame(
        [(a, b, float(shifts[a, b] - np.log10(sizes[b]))) for a in range(STATES) for b in range(STATES) if np.isfinite(shifts[a, b])],
        "before long, after long, step double"))
    far, unknown = F.col("n") == 0, F.lit(CLASSES)
    looked_up = (
        rows.join(others.select(F.col("token").alias("prior"), F.col("class").alias("prior_class")), "prior", "left")
        .join(others.select("token", F.col("class").alias("own_class"), F.col("n").alias("own_n")), "token", "left")
        .withColumns({
            "before": F.when(F.col("before") >= 0, F.col("before")).otherwise(F.coalesce("prior_class", unknown)),
            "c": F.when(F.col("after") >= 0, F.col("c")).otherwise(F.coalesce("own_n", F.lit(0))),
            "after": F.when(F.col("after") >= 0, F.col("after")).otherwise(F.coalesce("own_class", unknown))})
        .join(steps, ["before", "after"], "left"))
    return looked_up.groupBy("id").agg(
        F.sum("n").alias("n_tokens"), F.sum(F.when(far, (F.col("c") > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum(F.when(far, F.log10((F.col("c") + 1) / F.lit(float(total)))).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(far, F.col("step") + F.log10(F.greatest("c", F.lit(1)))).otherwise(F.col("score"))).alias("score"))
