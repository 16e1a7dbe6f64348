"""Removal of long word passages that occur more than once, by seed and extend.

Documents meet on winnowed anchors, short word runs chosen by their hash so
that every long enough match holds one. A match is extended both ways from its
anchor over all windows that hold it, and what reaches the threshold is removed.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tablekit.llm.repeats import rolling, with_repeats


class WordReading:
    """Texts as words between ASCII white space."""

    def __init__(self, window: int, anchor: int = 6):
        self.window, self.anchor = window, min(anchor, window)

    def elements(self, text: bytes) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    def content(self, elements: np.ndarray, first: int, windows: int) -> bytes:
        """A hash for each extension of the anchor to a window."""
        return rolling(elements[first : first + windows + self.window - 1], self.window).tobytes()

    def repeated(self, contents: list[bytes]) -> list[np.ndarray]:
        """Which windows occur more than once."""
        _, place, times = np.unique(np.frombuffer(b"".join(contents), np.uint64), return_inverse=True, return_counts=True)
        return np.split(times[place] > 1, np.cumsum([len(c) // 8 for c in contents])[:-1])


def _without_words(text: bytes, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    words = text.split()
    total = len(words)
    for start, end in spans[::-1].tolist():
        del words[start:end]
    return total, total - len(words), len(spans), b" ".join(words)


def remove_repeated_passages(docs: DataFrame, words: int = 35, id_col: str = "doc_id", text_col: str = "text", result: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``result`` of (n, n_removed, n_spans, kept).

    Every word inside a run of ``words`` words that also starts anywhere else
    in the corpus is removed; ``kept`` holds the other words joined by single
    spaces, as bytes, ``n`` counts all words. Null and empty texts have none.
    Rows with the same id and text are copies of each other. An input column
    named ``result`` is replaced.
    """
    return with_repeats(docs, WordReading(words), _without_words, result, id_col, text_col)
