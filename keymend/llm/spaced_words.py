"""Cut texts where no tokenizer joins them: before a single space within a line."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Last bytes, and bytes before them, of characters beyond ASCII that may be white space.
_WIDE_LAST, _WIDE_BEFORE = np.zeros(256, bool), np.zeros(256, bool)
for _c in map(chr, range(128, 65536)):
    if _c.isspace():
        _WIDE_LAST[_c.encode()[-1]] = _WIDE_BEFORE[_c.encode()[-2]] = True


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words of the texts as numbers of different words, those words, and where each text begins.

    A word begins with a space that lies between two characters other than white space, or with the
    text. An empty text has no words.
    """
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar("", pa.large_string()), spaced)
    _, offsets, data = spaced.buffers()
    ends = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    raw = np.frombuffer(data, np.uint8)[:ends[-1]] if ends[-1] else np.zeros(0, np.uint8)
    at = np.flatnonzero(raw == 32)
    at = at[(at > 1) & (at < len(raw) - 1)]
    wide = _WIDE_LAST[raw[at - 1]] & _WIDE_BEFORE[raw[at - 2]]
    starts = np.union1d(at[~_SPACE[raw[at - 1]] & ~wide & ~_SPACE[raw[at + 1]]], ends)
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data]).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, ends)
