"""Tell the article's blocks from a page's other blocks with a small recurrent network.

The network reads all blocks of a page in both directions, so a block is judged by what
stands before and after it as well as by its own tags and words. It is trained, in seconds,
on pages composed from common layouts, in which each block's role is known.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keymend.llm.batches import map_batches
from keymend.llm.html_blocks import Block, text_blocks
from keymend.llm.textbytes import text_buffer, words

TAGS, WORDS, OTHER = 256, 64, 5
SIZE = 2 * TAGS + WORDS + OTHER
HIDDEN = 16


@lru_cache(10_000)
def _path_cells(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """Fields set by the names on a tag path: all names, then those of the innermost tags."""
    cells = [zlib.crc32(name.encode()) % TAGS for level in path for name in level]
    return np.unique(cells + [TAGS + zlib.crc32(name.encode()) % TAGS for level in path[-2:] for name in level]).astype(int)


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: names on its tag path, names on the innermost tags, words, and shape."""
    x = np.zeros((len(blocks), SIZE), np.float32)
    data, bounds = text_buffer(pa.array([b.text for b in blocks], pa.large_string()))
    hashes, starts, _ = words(data, bounds)
    owner = np.searchsorted(bounds, starts, "right") - 1
    counts = np.bincount(owner, minlength=len(blocks))
    cells = np.bincount(owner * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64), minlength=len(blocks) * WORDS)
    x[:, 2 * TAGS:2 * TAGS + WORDS] = cells.reshape(-1, WORDS) / np.maximum(counts, 1)[:, None]
    for row, (text, path, linked), n in zip(x, blocks, counts):
        row[_path_cells(path)] = 1
        row[-OTHER:] = linked, np.log1p(len(text)) / 5, np.log1p(n) / 3, text[-1] in ".!?…»\"”", "©" in text
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _reverse(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turn each sequence around in place; padding stays at the end. x is (step, sequence, ...)."""
    steps = np.arange(len(x))[:, None]
    return x[np.where(steps < lengths, lengths - 1 - steps, steps), np.arange(len(lengths))]


def _forward(x: np.ndarray, w: dict[str, np.ndarray], side: str, keep: bool) -> tuple[np.ndarray, list]:
    """Long short-term memory over (step, sequence, field); returns all states."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    inputs = x @ w["x" + side] + w["b" + side]
    states, tape = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = inputs[t] + h @ w["h" + side]
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        before, h_before, c = c, h, f * c + i * g
        h = o * np.tanh(c)
        states[t] = h
        if keep:
            tape.append((i, f, o, g, c, before, h_before))
    return states, tape


def _backward(x: np.ndarray, w: dict, side: str, tape: list, d_states: np.ndarray, grads: dict) -> None:
    d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
    d_z = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    grads["h" + side] = np.zeros_like(w["h" + side])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, before, h_before = tape[t]
        d_h = d_h + d_states[t]
        squashed = np.tanh(c)
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_z[t] = np.concatenate([
            d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
        grads["h" + side] += h_before.T @ d_z[t]
        d_h, d_c = d_z[t] @ w["h" + side].T, d_c * f
    grads["x" + side] = np.tensordot(x, d_z, ([0, 1], [0, 1]))
    grads["b" + side] = d_z.sum((0, 1))


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
    for k, p in enumerate(pages):
        x[:len(p), k] = p
    return x, lengths


def _logits(x: np.ndarray, lengths: np.ndarray, w: dict) -> np.ndarray:
    ahead, _ = _forward(x, w, "f", False)
    back, _ = _forward(_reverse(x, lengths), w, "b", False)
    return np.concatenate([ahead, _reverse(back, lengths)], 2) @ w["out"] + w["bias"]


def article_blocks(pages: list[list[Block]], weights: dict[str, np.ndarray], most_cells: int = 4000) -> list[list[str]]:
    """Per page the texts of the blocks that belong to the article, in page order.

    Pages of like length are read together, `most_cells` blocks at a time or one page.
    """
    found: list[list[str]] = [[] for _ in pages]
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    while order:
        longest = len(pages[order[-1]])
        group = order[-max(1, most_cells // longest):]
        del order[-len(group):]
        x, lengths = _pad([block_vectors(pages[k]) for k in group])
        good = _logits(x, lengths, weights) > 0
        for column, k in enumerate(group):
            found[k] = [b.text for b, g in zip(pages[k], good[:, column]) if g]
    return found


_ARTICLE = ["article", "main", "div class=content", "div class='post-content'", "div id=main-content", "div class=entry-content",
            "div class='article-body'", "div class=story", "section class=text", "div role=main", "div", "td", "section", "div class=page"]
_OTHER = {
    "nav": ["nav", "div class=menu", "ul class=navigation", "div id=navbar", "div class=breadcrumbs", "ul class='nav-links'", "div role=navigation"],
    "header": ["header", "div id=header", "div class='site-header'", "div class=masthead", "div class=topbar", "div role=banner"],
    "side": ["aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=related", "section class=recommended", "div class='more-stories'"],
    "ad": ["div class=ad", "div class=advert", "div class=ads", "div class=advertisement", "div class=sponsored", "aside class=promo", "div id='ad-top'", "div class=banner"],
    "notice": ["div class=cookie", "div class='cookie-notice'", "div id=consent", "div class=alert", "div class=notice", "div class=popup", "div class='gdpr-banner'", "div role=alert"],
    "form": ["form", "form class=search", "div class=newsletter", "div class=subscribe", "form id=login", "div class='signup-form'"],
    "share": ["div class=share", "ul class='social-links'", "div class=tags"],
    "comment": ["div class=comments", "section id=comments", "div id=disqus", "ol class='comment-list'", "div class=comment", "section class=responses", "div class=discussion"],
    "footer": ["footer", "div id=footer", "div class='site-footer'", "div class=copyright", "div role=contentinfo", "div class=legal"],
}
_SAID = {
    "nav": "home about contact news sports world menu", "header": "welcome to our site daily news login", "side": "related most read popular more stories",
    "ad": "advertisement sponsored buy now sale offer", "notice": "we use cookies accept privacy settings agree", "form": "subscribe email search name send sign up",
    "share": "share tweet facebook tags print", "comment": "reply says comment posted great thanks likes", "footer": "© copyright all rights reserved terms privacy imprint",
}


class _Layouts:
    """Composes pages and knows each block's role."""

    def __init__(self, seed: int) -> None:
        self.rng = np.random.default_rng(seed)

    def some(self, of: list) -> object:
        return of[self.rng.integers(len(of))]

    def words(self, low: int, high: int, known: str = "") -> str:
        n = int(self.rng.integers(low, high))
        letters = self.rng.integers(97, 123, (n, 9)).astype(np.uint8)
        said = [bytes(w[:k]).decode() for w, k in zip(letters, self.rng.integers(2, 10, n))]
        if known and self.rng.random() < 0.6:
            said[:n] = [self.some(known.split()) if self.rng.random() < 0.6 else w for w in said]
        return " ".join(said)

    def wrap(self, opening: str, inside: str) -> str:
        return f"<{opening}>{inside}</{opening.split()[0]}>"

    def other(self, kind: str) -> str:
        shape, known = self.rng.random(), _SAID[kind]
        if kind in ("nav", "share") or shape < 0.3:
            items = "".join(f"<li><a href=#>{self.words(1, 4, known)}</a></li>" for _ in range(self.rng.integers(2, 9)))
            inside = f"<ul>{items}</ul>"
        elif shape < 0.7:
            inside = "".join(f"<p>{self.words(3, 30, known)}.</p>" for _ in range(self.rng.integers(1, 5)))
        else:
            inside = self.words(3, 25, known) + self.some([".", ""])
        if kind in ("header", "side", "comment", "form") and self.rng.random() < 0.4:
            inside = f"<h{self.rng.integers(1, 4)}>{self.words(1, 6, known)}</h3>" + inside
        return self.wrap(self.some(_OTHER[kind]), inside)

    def article(self) -> str:
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if self.rng.random() < 0.85 else []
        if parts and self.rng.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self.rng.integers(1, 12)):
            kind, text = self.rng.random(), self.words(1, 4) if self.rng.random() < 0.3 else self.words(5, 90)
            if kind < 0.75:
                parts.append(f"<p>{text}.</p>")
            elif kind < 0.8:
                parts.append(f"<p>{text}. <a href=#>{self.words(1, 5)}</a>.</p>")
            elif kind < 0.87:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.92:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 15)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote>{text}.</blockquote>")
            else:
                parts.append(f"<table><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>")
        return "".join(parts)

    def page(self) -> tuple[list[Block], np.ndarray]:
        inner = [self.article()]
        roles = [1]
        for kind, chance in (("ad", 0.2), ("share", 0.2), ("side", 0.1), ("form", 0.1), ("comment", 0.15)):
            if self.rng.random() < chance:  # inside the article's own tag
                inner.append(self.other(kind))
                roles.append(0)
                if kind == "ad" and self.rng.random() < 0.7:
                    inner.append("".join(f"<p>{self.words(5, 60)}.</p>" for _ in range(3)))
                    roles.append(1)
        before = [self.other(k) for k, p in (("notice", 0.3), ("header", 0.5), ("nav", 0.7), ("ad", 0.4), ("form", 0.2), ("side", 0.2)) if self.rng.random() < p]
        after = [self.other(k) for k, p in (("share", 0.2), ("comment", 0.4), ("side", 0.4), ("ad", 0.3), ("form", 0.2), ("footer", 0.8), ("notice", 0.2)) if self.rng.random() < p]
        self.rng.shuffle(before)
        marked = [(0, b) for b in before]
        tag = self.some(_ARTICLE) if self.rng.random() < 0.7 else "article"
        wrapper = self.some(["", "", "div class=wrapper", "div id=page", "main"])
        blocks, labels = [], []
        path = text_blocks(f"<{wrapper}>x")[0].path if wrapper else ()
        own = text_blocks(f"<{tag}>x")[0].path
        for role, part, inside in [*((r, p, False) for r, p in marked), *((r, p, True) for r, p in zip(roles, inner)), *((0, p, False) for p in after)]:
            for b in text_blocks(part):
                blocks.append(b._replace(path=(("html",), ("body",), *path, *(own if inside else ()), *b.path)))
                labels.append(role)
        return blocks, np.array(labels, np.float32)


def train(pages: int = 1500, epochs: int = 4, batch: int = 25, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights of the network, the same for the same arguments."""
    rng, layouts = np.random.default_rng(seed), _Layouts(seed)
    w = {"out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    for side in "fb":
        w |= {"x" + side: rng.normal(0, 0.1, (SIZE, 4 * HIDDEN)), "h" + side: rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), "b" + side: np.zeros(4 * HIDDEN)}
        w["b" + side][HIDDEN:2 * HIDDEN] = 1  # remember at first
    w = {k: v.astype(np.float32) for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    made = [(block_vectors(b), y) for b, y in (layouts.page() for _ in range(pages))]
    made.sort(key=lambda p: len(p[1]))
    groups = [made[a:a + batch] for a in range(0, pages, batch)]
    step = 0
    for epoch in range(epochs):
        for k in rng.permutation(len(groups)):
            x, lengths = _pad([p for p, _ in groups[k]])
            y = _pad([labels[:, None] for _, labels in groups[k]])[0][:, :, 0]
            real = np.arange(len(x))[:, None] < lengths
            x = x * (rng.random((1, *x.shape[1:]), np.float32) > 0.15)  # no single name or word decides
            turned = _reverse(x, lengths)
            (ahead, tape_f), (back, tape_b) = _forward(x, w, "f", True), _forward(turned, w, "b", True)
            states = np.concatenate([ahead, _reverse(back, lengths)], 2)
            off = (_sigmoid(states @ w["out"] + w["bias"]) - y) * real / real.sum()
            grads = {"out": np.tensordot(off, states, ([0, 1], [0, 1])), "bias": np.array([off.sum()])}
            d_states = off[:, :, None] * w["out"]
            _backward(x, w, "f", tape_f, d_states[:, :, :HIDDEN], grads)
            _backward(turned, w, "b", tape_b, _reverse(d_states[:, :, HIDDEN:], lengths), grads)
            step += 1
            rate = 0.01 * (1 - step / (epochs * len(groups) + 1))
            for name, g in grads.items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g**2
                w[name] = (w[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def extract_articles(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add text, the page's article, and its length n_chars in code points.

    The article's blocks are joined by empty lines. A null or empty page, or one without an
    article, has an empty text. Pages are judged one by one, so nothing is shuffled.
    """
    weights = pages.sparkSession.sparkContext.broadcast(train())
    at, names = pages.columns.index(html_col), [*pages.columns, "text", "n_chars"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                blocks = [text_blocks(page) for page in part.column(at).to_pylist()]
                texts = ["\n\n".join(x) for x in article_blocks(blocks, weights.value)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=names)

    return map_batches(pages, extract, StructType([*pages.schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())]))
