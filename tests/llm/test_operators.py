"""The text operators on small made-up rows, compared with plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keymend.llm import block_labels, class_model, fingerprints, pieces, toxicity
from keymend.llm.class_model import score_texts
from keymend.llm.components import components
from keymend.llm.mixing import mix, mixed_texts
from keymend.llm.near_duplicates import drop_near_duplicates, near_duplicates
from keymend.llm.neighbours import nearest_neighbours
from keymend.llm.repeats import count_repeats, remove_repeats
from keymend.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, source string, `src.file` string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, odd and empty rows."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgéß", k=draw.randint(2, 8))) for _ in range(300)]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 200))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=120))
    for k in range(8):  # near copies of one text, then texts around one passage
        near = made[0].split()
        near[draw.randrange(len(near))] = "changed"
        made += [" ".join(near), f"{made[k + 1][:90]} {passage}\n{made[k + 9][:70]}"]
    made += [made[3], made[3].upper(), "", None, "one", "One", " \t\n", "two words", "x" * 5000, "ab" * 900, "漢字 " * 400]
    return [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, none, width, percent):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, width, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = drop_near_duplicates(docs, width, percent)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert near_duplicates(none, width, percent).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {199: 199, 200: 199}


def test_components_of_stars_take_few_jobs(spark):
    """Every job and its tasks stay in the driver's memory for a while."""
    edges = spark.createDataFrame([(k * 100, k * 100 + i) for k in range(5) for i in range(1, 50)], "a long, b long")
    spark.sparkContext.setJobGroup("stars", "components of stars")
    try:
        assert components(edges).count() == 250
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stars")) <= 16


def test_repeats_match_counting_every_string(docs, rows, none):
    length = 400
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[p:p + length] for b in raw.values() for p in range(len(b) - length + 1))
    expected = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected[i] = (len(b), len(b) - len(kept), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest())
    assert any(e[1] for e in expected.values())
    assert {r[0]: tuple(r)[1:] for r in count_repeats(docs, length).collect()} == expected
    cut = remove_repeats(docs, length)
    assert cut.columns == docs.columns
    assert {r["doc_id"] for r in cut.collect()} == set(expected)
    assert count_repeats(none, length).count() == 0


def test_passages_of_over_50_words_are_cut_from_the_corpus(spark):
    """Made-up texts: two share 51 short words, two others only 50."""
    draw = random.Random(6)

    def some(n):
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))

    long, short = some(51), some(50)
    assert len(long) < 400
    around = [(some(70), some(90)) for _ in range(4)]
    texts = [f"{a} {p} {b}" for (a, b), p in zip(around, (long, long.replace(" ", "\n"), short, short))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    kept = [f"{a}  {b}" for a, b in around[:2]] + texts[2:]
    assert found == {i: (t, len(t)) for i, t in enumerate(kept)}


def test_mix_meets_targets(docs, rows, none):
    found = mixed_texts(docs).collect()
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len(words(text))
    weight = dict(zip(["s0", "s1", "s2", None], [3, 1, 2, 3]))
    target, free, left = {}, set(size), 1.5 * sum(size.values())
    while free:  # fill by weight, and take out those that are full
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 2 * size[s]}
        target |= {s: 2 * size[s] if s in full else level * weight[s] for s in full or free}
        left -= sum(2 * size[s] for s in full)
        free = free - full if full else set()
    taken = Counter()
    for r in found:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mixed_texts(docs).collect()))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")))).first()[0] == sum(taken.values())
    assert mix(none).count() == 0


def test_url_rules_match_trying_every_rule(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), ("a.example.org/", "allow")]
    urls = [None, "", "no scheme", "http://", "HTTP://Example.ORG/es/x?y", "https://a.b.example.org/en/12#t", "http://org", "http://org/", "http://myexample.org/es/",
            "x://shop.com/de/1", "x://com/fr/", "http://a.example.org/es/1", "http://a.example.org/es/1", "http://example.org?/es/", "http://é.com/de/ü"]

    def expected(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(r), r.index("/"), r, v) for r, v in rules
                if f".{host}".endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {r["page_id"]: tuple(r)[2:] for r in found} == {i: expected(u) for i, u in enumerate(urls)}


def test_fingerprints_follow_the_paragraphs(docs, rows, none):
    import pyarrow as pa

    def of(text):
        return fingerprints.text_vectors(pa.array([text]))[0]

    assert (of("a b c\nd e\nf") == of("f\na b c\nd e")).all() and (of("a b") != of("a c")).any()
    assert (fingerprints.add(of("a b c\nd"), of("d"), -1) == of("a b c")).all()
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    texts = {i: t or "" for i, t, *_ in rows}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        t, cut = texts[i], len(texts[i]) // 3
        changed = t[:len(t) - cut] + texts[following][:cut]
        assert found[i]["n_chars"] == len(t) and found[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert found[i]["edited_fingerprint"] == of(changed).tobytes().hex()
    assert np.mean([r["near_edited"] > r["near_next"] for r in found.values() if r["n_chars"] > 200]) > 0.9
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_neighbours_find_most_true_ones(spark):
    x = np.random.default_rng(1).normal(size=(1500, 20))
    x[7] = x[8]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 20), (2002, [float("nan")] * 20), (2003, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 7 or vec_id > 1999")).collect()
    assert len(found) == 300
    hits = 0
    for r in found:
        far = np.sqrt(((x - x[r["query_id"]]) ** 2).sum(1))
        assert r["score"] == pytest.approx(far[r["vec_id"]]) and r["vec_id"] != r["query_id"]
        far[r["query_id"]] = np.inf
        hits += r["vec_id"] in np.argsort(far)[:10]
    assert hits >= 270
    few = table.where("vec_id < 4 or vec_id > 1999")
    assert nearest_neighbours(few, few).count() == 12
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_pieces_decode_to_the_text(docs, rows, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r["doc_id"]: r["piece_ids"] for r in pieces.encode(docs, model, frequent=50).collect()}
    vocabulary = pieces.Vocabulary.load(model)
    for i, text, *_ in rows:
        assert vocabulary.decode(found[i]) == (text or "")
    decoded = pieces.decode(pieces.encode(docs, model, frequent=50), model)
    assert decoded.columns == [*docs.columns, "piece_ids", "decoded"]
    assert {r["doc_id"]: r["decoded"] for r in decoded.collect()} == {i: text or "" for i, text, *_ in rows}
    at_once = pieces.encode(docs, model, frequent=50, decoded_col="decoded")
    assert at_once.columns == decoded.columns and at_once.exceptAll(decoded).isEmpty()
    odd = docs.sparkSession.createDataFrame([(1, None), (2, [])], "id long, piece_ids array<int>")
    assert {r["id"]: r["decoded"] for r in pieces.decode(odd, model).collect()} == {1: None, 2: ""}
    spark = docs.sparkSession
    some = sorted({w for _, t, *_ in rows for w in re.findall(" ?[^ \n]{1,64}|[ \n]", f" {t or ''}")})[:400] + [" ▁漢a", "\n", " "]
    table = pieces.encode_words(spark.createDataFrame([(w,) for w in set(some)], "word string"), vocabulary)
    assert {r["word"]: r["ids"] for r in table.collect()} == {w: vocabulary.encode_word(w) for w in some}
    some += ["漢字かな交じり文" * 40, "ab" * 32, "ab" * 33, "", "\x00", "a\x00", " end.\nNext", "🙂\n"]  # made up: without spaces, or with bytes
    ids, counts = vocabulary.encode_many(some)
    assert np.split(ids, np.cumsum(counts)[:-1])[-1].tolist() == vocabulary.encode_word(some[-1])
    assert ids.tolist() == [i for w in some for i in vocabulary.encode_word(w)] and counts.tolist() == [len(vocabulary.encode_word(w)) for w in some]
    assert pieces.encode(none, model).count() == 0


def test_class_model_beats_word_frequencies(spark, none):
    draw = random.Random(2)
    kinds = [[f"{a}{k}" for k in range(60)] for a in "xyz"]  # words follow words of their own kind
    texts = [(i, " ".join(draw.choices(kinds[i % 3], k=80)) if i else None) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = score_texts(table, F.col("doc_id") % 5 > 0).collect()
    tokens = Counter(w for i, t in texts if i % 5 for w in [*words(t), None])
    assert {r["train_tokens"] for r in found} == {sum(tokens.values())}
    for r in found:
        w = [*words(texts[r["id"]][1]), None]
        assert r["n_tokens"] == len(w) and r["n_known"] == sum(t in tokens for t in w)
        assert r["base_score"] == pytest.approx(sum(np.log10((tokens[t] + 1) / (sum(tokens.values()) + len(tokens) + 1)) for t in w))
    held_out = [r for r in found if r["id"] % 5 == 0 and r["id"]]
    assert sum(r["score"] for r in held_out) > 0.85 * sum(r["base_score"] for r in held_out)
    assert score_texts(none, F.lit(True)).count() == 0


def test_class_model_learns_from_rare_words(spark, monkeypatch):
    """Made-up words: each rare one is followed by frequent ones of its own kind."""
    draw = random.Random(3)
    frequent, rare = ([[f"{a}{k}" for k in range(n)] for a in kinds] for n, kinds in ((40, "xy"), (3000, "vw")))

    def text(other):
        kinds = draw.choices((0, 1), k=100)
        return " ".join(" ".join([draw.choice(rare[k]), *draw.choices(frequent[k ^ other], k=3)]) for k in kinds)

    texts = [(i, text(int(i >= 320))) for i in range(340)]  # the last ones mix the kinds up
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["id"]: tuple(r) for r in score_texts(table, F.col("doc_id") < 300).collect()}
    usual, mixed_up = (np.mean([found[i][-1] for i in ids]) for ids in (range(300, 320), range(320, 340)))
    assert usual > mixed_up + 15
    monkeypatch.setattr(class_model, "AT_HAND", 500)  # the others are looked up
    again = {r["id"]: tuple(r) for r in score_texts(table, F.col("doc_id") < 300).collect()}
    assert all(again[i] == pytest.approx(found[i]) for i in found)


def test_class_model_keeps_little_on_disk(spark, tmp_path):
    """Made-up words. What a round of clustering counts is gone when the next one begins."""
    draw = random.Random(5)
    texts = [(i, " ".join(f"w{int(draw.paretovariate(0.3)) % 30000}" for _ in range(300))) for i in range(400)]
    usual = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(True)).collect()
    finally:
        spark.sparkContext.setCheckpointDir(os.path.dirname(usual))
    kept = sum(p.stat().st_size for p in tmp_path.rglob("*") if p.is_file())
    assert kept < 2 * sum(len(t) for _, t in texts)


def test_toxicity_learns_marked_texts(spark):
    """The insults are made-up words; every second text holds some."""
    draw = random.Random(9)
    syllables = ["ta", "ron", "mi", "lek", "so", "ver", "du", "pan", "is", "ge"]

    def text(toxic):
        said = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(120)]
        for _ in range(4 if toxic else 0):
            said[draw.randrange(120)] = draw.choice(["grubblefitz", "wuzzhocker", "quxbozzle"])
        return " ".join(said)

    labels = [i % 2 for i in range(700)]
    texts = [text(y) for y in labels]
    model = toxicity.train(texts[:500], np.array(labels[:500]) == 1)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts[500:])] + [(900, None), (901, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == labels[500 + i] for i in range(200)]) > 0.9
    assert all(0 <= s <= 1 for s in found.values())


def test_articles_without_their_surroundings(spark):
    page = """<html><head><title>t</title><script>if (a<b) x("</p>")</script></head><body><nav><ul><li><a href=/a>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>long sentence</b>
    of   the text, with several words.<p>Second one &eacute; is here too, and it goes on.</article>
    <div id="comments"><p>Great text, thanks!</p></div><footer>&copy; all rights reserved</footer>"""
    expected = "A & B\n\nFirst long sentence of the text, with several words.\n\nSecond one é is here too, and it goes on."
    pages = spark.createDataFrame(
        [(1, page), (2, None), (3, ""), (4, "<p"), (5, page[:-40]), (6, page.replace("</head>", "")), (7, page.replace("</head><body>", ""))],
        "page_id long, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in block_labels.extract_articles(pages).collect()}
    assert found[1] == found[5] == found[6] == found[7] == (expected, len(expected))
    assert found[2] == found[3] == ("", 0)
