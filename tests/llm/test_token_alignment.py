"""Token alignment against whole texts encoded and compared one by one."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keymend.llm.token_alignment import _byte_letters, align, group_ends, score_links

FILES = [Path(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, N_A string, `src.file` string"

#: Made up for the test: white space of all kinds, names of special tokens, long repetitions, other scripts.
ODD = [
    None, "", " ", "  ", "\n", "one", " one", "one ", "one  two   three ", "a\nb\n\n c", "tab\tand \t space", "no  break  here",
    "x　 y 　z", "à b   c", "▁", "a ▁b", "<s> </s> <unk> <0x41>", "<|endoftext|> end", "a" * 3000, "ab" * 700 + " c", "漢字かな交じり文 と空白",
    "🙂🙂 é é", "12345 6,789.00", "it's we'll 'tis", "one", "  line  ", "null \x00 byte", "\x1c odd \x1f space", "a \u0085 b"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    parts = ["the", "ing", "tion", " ", " ", " ", "\n", "é", "ß", "漢", ",", ".", "'s", "  ", "\t", "A", "9", "42", " ", "🙂", "qu"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(250)]
    return [(i, t, "kept out", "kept") for i, t in enumerate(texts)]


def plain(texts):
    """Ids of both tokenizers' groups per text."""
    a_model, b_model = Tokenizer.from_file(str(FILES[0])), sentencepiece.SentencePieceProcessor(model_file=str(FILES[1]))
    a_model.encode_special_tokens = True
    letters = _byte_letters()
    for text in texts:
        if not text:
            yield []
            continue
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            yield []
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, last = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups.append(([i for i, e in zip(a, a_ends) if last < e <= cut], [i for i, e in zip(b, b_ends) if last < e <= cut]))
            last = cut
        yield groups


def test_alignment_matches_whole_texts(spark, rows, scratch):
    groups = list(plain([r[1] for r in rows]))
    pairs = [Counter(p for a, b in g for p in product(a, b)) for g in groups]
    n_docs = Counter(p for c in pairs for p in c)
    most = Counter()
    for (a, _), n in n_docs.items():
        most[a] = max(most[a], n)
    aligned = align(spark.createDataFrame(rows, SCHEMA).repartition(3), *[f.read_bytes() for f in FILES])
    aligned.write.parquet(f"{scratch}/aligned")
    aligned = spark.read.parquet(f"{scratch}/aligned")
    assert sum(map(bool, groups)) > 240
    for held in (10**6, 100, 0):  # all counts held by tasks, some of them, none
        got = {r["doc_id"]: r for r in score_links(aligned, held).collect()}
        assert len(got) == len(rows)
        for (i, text, *_), g, p in zip(rows, groups, pairs):
            want = (
                sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), p.total(),
                sum(k for (a, b), k in p.items() if n_docs[a, b] == most[a]), sum(k * n_docs[x] for x, k in p.items()),
                ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g), "kept")
            row = got[i]
            assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["n_best"], row["count_sum"], row["groups"], row["src.file"]) == want, text


def test_pointers_lead_to_the_last_token_of_long_groups():
    a, b = np.arange(2, 2001, 2), np.append(np.arange(1, 2000, 2), 2000)  # every token overlaps two others
    assert set(group_ends(a, b)) == {len(a) + len(b) - 1}


def test_an_empty_table_has_no_links(spark):
    aligned = align(spark.createDataFrame([], SCHEMA), *[f.read_bytes() for f in FILES])
    assert score_links(aligned).columns == ["doc_id", "text", "src.file", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert score_links(aligned.where(F.lit(True))).count() == 0
