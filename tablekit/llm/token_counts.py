"""Token counts of documents under a unigram model of a vocabulary.

A text's pre-tokens are cut into the pieces with the highest summed
log-probability. The distinct pre-tokens form a trie: walked in sorted order,
each keeps the forward scores of the prefix it shares with the one before, so
every trie node is scored once. The count at the end of a pre-token is stored
and looked up wherever the pre-token stands.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import id_and_bytes, slices
from tablekit.llm.bpe import pre_token_splitter, read_definition, vocabulary_pieces

STORED_COUNTS = 500_000


def rank_scores(pieces: Iterable[tuple[bytes, int]]) -> dict[bytes, float]:
    """Log-probabilities of pieces that fall off with their rank in the vocabulary (Zipf's law)."""
    ranks = dict(pieces)
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


class UnigramCounter:
    """Counts the pieces in the best segmentation of each pre-token."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores, self.longest = scores, max(map(len, scores))
        self.split, self.counts = pre_token_splitter(), {}

    def add(self, words: Iterable[str]) -> None:
        """Store the counts of distinct pre-tokens, scoring each shared prefix once."""
        get, longest = self.scores.get, self.longest
        best, pieces, before = [0.0], [0], b""
        for word, data in sorted(((w, w.encode("utf-8")) for w in words), key=lambda x: x[1]):
            shared = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                top, count = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = get(data[start:end])
                    if score is not None and ((score := score + best[start]) > top or score == top and pieces[start] + 1 < count):
                        top, count = score, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            self.counts[word], before = pieces[-1], data

    def count(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """For each text, how many pre-tokens and how many pieces it has."""
        split = [self.split(t) for t in texts]
        if len(self.counts) > STORED_COUNTS:
            self.counts.clear()
        self.add({w for words in split for w in words}.difference(self.counts))
        return [len(words) for words in split], [sum(map(self.counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _counter(definition: str) -> UnigramCounter:
    return UnigramCounter(rank_scores(vocabulary_pieces(definition)))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, n_pre_tokens, n_tokens)`` per row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file that the driver can
    open; its pieces are scored by rank. Between segmentations of equal score
    the one with fewer pieces counts. Null and empty texts have no tokens;
    repeated rows and null ids each keep their own row.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for part, texts in slices(batches):
            words, tokens = counter.count([t.decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_pre_tokens", "n_tokens"])

    rows = id_and_bytes(docs, id_col, text_col)
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_pre_tokens long, n_tokens long")
    return found.select(F.col("id").alias(id_col), "n_pre_tokens", "n_tokens")
