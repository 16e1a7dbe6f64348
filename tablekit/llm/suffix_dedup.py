"""Removal of long byte strings that occur more than once, by suffix ranks.

Suffixes are ordered a block at a time. Within a block, the suffixes at a
difference cover (positions that are 0, 1 or 3 modulo 7) are ranked first, by
doubling the length that their ranks stand for. For any two suffixes some
shift below seven takes both to the cover, so a long tie between them is
resolved by comparing a few bytes and two ranks, whatever the window's length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tablekit.llm.repeats import with_repeats

PERIOD, COVER = 7, (0, 1, 3)


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ranks of the pairs (a, b) of ranks."""
    return np.unique(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64), return_inverse=True)[1].astype(np.uint32)


def repeated_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether the ``length`` bytes there also stand at another of ``starts``.

    ``length`` is at least 16. Memory grows with the text, not with the length.
    """
    padded = np.r_[text, np.zeros(length + 16, np.uint8)]
    seven = np.zeros(len(text) + length + 8, np.uint64)
    for k in range(PERIOD):
        seven = seven << np.uint64(8) | padded[k : k + len(seven)]
    # Sampled suffixes of one residue lie side by side, so a shift by seven is a step of one.
    rows = -(-(len(text) + length) // PERIOD) + 1
    at = np.arange(rows) * PERIOD
    bytes_at = np.stack([np.where(at + r < len(seven), seven[np.minimum(at + r, len(seven) - 1)], 0) for r in COVER])
    rank = np.unique(bytes_at, return_inverse=True)[1].reshape(bytes_at.shape).astype(np.uint32)
    # The ranks end up standing for as many whole sevens as fit between a shift below seven and the window's end.
    want, have = (length - PERIOD + 1) // PERIOD, 1
    while have < want:
        step = min(have, want - have)
        later = np.concatenate([rank[:, step:], np.zeros((len(COVER), step), np.uint32)], axis=1)
        rank, have = _pairs(rank, later).reshape(rank.shape), have + step
    # What a rank leaves out lies in the first seven bytes or the last fourteen.
    ends = [np.unique(seven[starts + at], return_inverse=True)[1] for at in (0, length - 2 * PERIOD, length - PERIOD)]
    edge = _pairs(_pairs(ends[0], ends[1]), ends[2])
    found = np.zeros(len(starts), bool)
    row_of = np.full(PERIOD, -1)
    row_of[list(COVER)] = range(len(COVER))
    for shift in range(PERIOD):
        to = starts + shift
        held = np.flatnonzero(row_of[to % PERIOD] >= 0)
        key = edge[held].astype(np.uint64) << np.uint64(32) | rank[row_of[to[held] % PERIOD], to[held] // PERIOD]
        _, place, times = np.unique(key, return_inverse=True, return_counts=True)
        found[held] |= times[place] > 1
    return found


class ByteReading:
    """Texts as bytes."""

    def __init__(self, window: int, anchor: int = 32):
        if window < 16:
            raise ValueError("strings of at least 16 bytes are compared")
        self.window, self.anchor = window, min(anchor, window)

    def elements(self, text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8)

    def content(self, elements: np.ndarray, first: int, windows: int) -> bytes:
        return elements[first : first + windows + self.window - 1].tobytes()

    def repeated(self, contents: list[bytes]) -> list[np.ndarray]:
        sizes = np.array([len(c) for c in contents], np.int64)
        counts = sizes - self.window + 1
        begin = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
        found = repeated_strings(np.frombuffer(b"".join(contents), np.uint8), begin + np.arange(counts.sum()), self.window)
        return np.split(found, np.cumsum(counts)[:-1])


def _without_bytes(text: bytes, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    ends = [0, *spans.ravel().tolist(), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
    return len(text), len(text) - len(kept), len(spans), kept


def _without_characters(text: bytes, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    """Like ``_without_bytes``; a character that a cut would split goes with it."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    wide = []
    for start, end in spans.tolist():
        while inside(start):
            start -= 1
        while inside(end):
            end += 1
        if wide and start <= wide[-1][1]:
            start = wide.pop()[0]
        wide.append((start, end))
    return _without_bytes(text, np.array(wide, np.int64).reshape(-1, 2))


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", result: str = "strings", whole_characters: bool = False) -> DataFrame:
    """``docs`` with a struct column ``result`` of (n, n_removed, n_spans, kept).

    Every byte inside a string of ``length`` bytes that also starts anywhere
    else in the corpus is removed; ``kept`` holds the other bytes, and ``n``
    counts all bytes. A cut may split a character; with ``whole_characters``
    such a character is removed whole, so ``kept`` is text. Null and empty texts have
    none. Rows with the same id and text are copies of each other. An input
    column named ``result`` is replaced.
    """
    return with_repeats(docs, ByteReading(length), _without_characters if whole_characters else _without_bytes, result, id_col, text_col)
