"""Inputs at the edges of the text operators, all made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from keymend.llm.fingerprints import edited, likeness, text_vectors
from keymend.llm.html_blocks import text_blocks
from keymend.llm.mixing import mix, mixed_texts

DOCS = "doc_id long, text string, source string"


def test_sources_without_words_are_mixed(spark):
    docs = spark.createDataFrame([(1, "a b c", "a"), (2, None, "b"), (3, " ", "b"), (4, "d e", None), (5, "", "a")], DOCS)
    got = {r["id"]: r for r in mixed_texts(docs).collect()}
    assert len(got) == 5 and got[2]["target"] == got[2]["taken"] == got[3]["taken"] == 0
    assert {r["doc_id"] for r in mix(docs).collect()} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("seed", range(4))
def test_one_long_text_does_not_spoil_the_mix(spark, seed):
    rows = [(i, "w " * 100, "a") for i in range(1000)] + [(1000, "w " * 100_000, "a")]
    taken = mixed_texts(spark.createDataFrame(rows, DOCS), seed=seed).groupBy("target").sum("taken").first()
    assert taken[0] == 300_000
    assert abs(taken[1] - taken[0]) <= 100


def test_fingerprints_of_long_repetitions_stay_alike():
    for n in (30_000, 98_304, 400_000):
        text = "word " * n
        own, new = text_vectors(pa.array([text, edited(text, text)]))
        assert likeness(own, new) > 0.99


def test_a_line_end_more_is_another_text():
    vectors = text_vectors(pa.array(["a", "a\n", "a\n\n", "\n", "", None]))
    assert len(np.unique(vectors, axis=0)) == 5  # empty and null texts are alike
    assert (text_vectors(pa.array(["b\na\n"])) == text_vectors(pa.array(["a\nb\n"]))).all()


@pytest.mark.parametrize("before", ['<svg class="icon"/>', "<!-->", "<!--->", "<!-- x --!>", '<svg><path d="1"/></svg>', "<!-- a > b -->"])
def test_text_after_empty_marks_is_kept(before):
    assert [b.text for b in text_blocks(f"<body>{before}<p>The article.</p></body>")] == ["The article."]
