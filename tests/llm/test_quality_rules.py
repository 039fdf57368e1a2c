"""Quality rules against plain counts, and hosts judged by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from keymend.llm.quality_rules import MEASURES, host_rates, judge_measured, measure_texts

SCHEMA = "doc_id long, text string, host string, KEPT string, `src.file` string"


def plain(text):
    """The measures of one text, counted word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(words, words[1:], words[2:]))
    often = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    joined = "".join(words)
    return [len(words), len(joined), len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("[A-Z]", text)), len(re.findall("[A-Za-z]", text)),
            len(lines), len(lines) - len(set(lines)), len(repeated)]


def test_measures_match_plain_counts(spark):
    draw = random.Random(8)
    parts = ["a", "b", "A", "é", "漢", " ", " ", "\n", "\n", "\t", "#", " ", "\x0b", "<b>", "$", "\r", "🙂"]
    texts = [None, "", " \n ", "a", "a a a a", "x y z x y z", "x\nx\n x\nx", "W" * 70000, "a b c " * 5000]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 80))) for _ in range(300)]
    rows = [(i, t, None, "old", "kept") for i, t in enumerate(texts)]
    got = measure_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: [r[m] for m in MEASURES] for r in got} == {i: plain(t) for i, t in enumerate(texts)}


@pytest.fixture()
def measured(spark):
    """Made-up hosts: one that mostly fails, one small one with a single bad text, many good ones."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(good if i % 10 else "short", f"host{i % 20}") for i in range(2000)]
    rows += [("short", "spam")] * 90 + [(good, "spam")] * 10 + [("short", "tiny"), (good, None), ("short", None), ("short", "spam"), (None, "spam")]
    table = spark.createDataFrame([(i, t, h, "old", "kept") for i, (t, h) in enumerate(rows)], SCHEMA)
    return measure_texts(table)


def test_only_hosts_with_enough_bad_texts_are_blocked(measured):
    rates = {r["host"]: r for r in host_rates(measured, "host").where("rule = 'any'").collect()}
    assert (rates["spam"]["n_docs"], rates["spam"]["n_failed"]) == (102, 92)
    assert 0.5 < rates["spam"]["rate"] < 92 / 102
    assert rates["tiny"]["n_failed"] == 1 and rates["tiny"]["rate"] < 1
    judged = judge_measured(measured, "host").collect()
    assert judged[0]["src.file"] == "kept" and {r["host"] for r in judged if r["host_blocked"]} >= {"spam"}
    assert all(r["kept"] == (r["n_words"] >= 50 and not r["host_blocked"]) for r in judged)
    assert not any(r["kept"] for r in judged if r["host"] == "spam")
    assert [r["kept"] for r in judged if r["host"] is None] in ([True, False], [False, True])


def test_tables_without_rows_or_with_one_host(spark, measured):
    assert judge_measured(measured.where("false"), "host").count() == 0
    one = judge_measured(measured.where("host = 'host1'"), "host")
    assert one.where("kept").count() == one.where("n_words >= 50").count() > 0
