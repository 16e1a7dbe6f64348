"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a pre-token exactly one token can end its encoding. An
automaton over the vocabulary finds the tokens that end at each position, and
a token is the last one of the prefix if it can stand after the last token of
the prefix before it. Following these last tokens back from the end gives the
ids that applying all merges in order would give, in time linear in the text
even for very long pre-tokens.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import id_and_bytes, slices

#: The split pattern of byte-level BPE vocabularies, stated with Unicode's white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Letters and numbers newer than Unicode 16; the vocabularies' own splitter takes them for symbols.
NEW_LETTERS = (
    r"\U00000558\U0000058b-\U0000058c\U0000088f\U00000c5c\U00000cdc\U0000208f\U0000209d-\U0000209f\U0000a7ce-\U0000a7cf"
    r"\U0000a7d2\U0000a7d4\U0000a7dd\U0000a7e2\U0000a7f1\U0000ab6c-\U0000ab6d\U000107bb-\U000107bf\U00010940-\U00010959"
    r"\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
CACHED_WORDS = 100_000
CACHED_PAIRS = 200_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def pre_token_splitter() -> Callable[[str], list[str]]:
    """A function that cuts a text into the pre-tokens of byte-level BPE."""
    usual = regex.compile(PRE_TOKEN)
    pattern = PRE_TOKEN
    for kind in "LN":
        pattern = pattern.replace(f"?\\p{{{kind}}}+", f"?[\\p{{{kind}}}--[{NEW_LETTERS}]]+")
    careful = regex.compile(pattern.replace(r"[^\p{White_Space}\p{L}\p{N}]", rf"[[^\p{{White_Space}}\p{{L}}\p{{N}}]||[{NEW_LETTERS}]]"), regex.V1)
    new = regex.compile(f"[{NEW_LETTERS}]")
    return lambda text: (usual if text.isascii() or not new.search(text) else careful).findall(text)


class _Cache(dict):
    """A dictionary that computes missing values and keeps those used since it was last full."""

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key, self)
        if value is self:
            value = self.make(key)
        self[key] = value
        return value


class BytePairEncoder:
    """Encodes texts to token ids with one vocabulary file's content."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take white space or word edges are not supported")
        vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.split = pre_token_splitter()

        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_at: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merge_rank.setdefault(pair, rank)
            if whole not in self.made_at:
                self.made_at[whole], self.halves[whole] = rank, pair
        self.endings = ahocorasick.Automaton()
        for piece, i in vocabulary_pieces(definition):
            if i in self.made_at or len(piece) == 1:
                self.endings.add_word(piece.decode("latin-1"), (i, len(piece)))
        self.endings.make_automaton()
        self.fits = _Cache(self._fits, CACHED_PAIRS)
        self.words = _Cache(self._encode_word, CACHED_WORDS)
        self.chunks = _Cache(self._encode_chunk, CACHED_WORDS)

    def _fits(self, pair: int) -> bool:
        """Whether two tokens (the upper and lower 32 bits) stay apart when their joined bytes are encoded.

        The merges are undone from the latest to the first along the border.
        The tokens stay apart unless two neighbours on the border have a merge
        that comes before the merge that took one of them up.
        """
        left, right = pair >> 32, pair & 0xFFFFFFFF
        left_taken = right_taken = len(self.merge_rank) + 1
        while True:
            rank = self.merge_rank.get((left, right))
            # Equal merges apply from the left, so the border wins a tie with the right side only.
            if rank is not None and rank < left_taken and rank <= right_taken:
                return False
            left_made, right_made = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_taken, left = left_made, self.halves[left][1]
            else:
                right_taken, right = right_made, self.halves[right][0]

    def _encode_word(self, word: str) -> bytes:
        """The ids of one pre-token, as 32-bit integers."""
        data = word if word.isascii() else word.encode("utf-8").decode("latin-1")
        last, sizes, fits = [-1] * len(data), [0] * len(data), self.fits
        for end, (token, size) in self.endings.iter(data):
            if size > end or last[end] < 0 <= last[end - size] and fits[last[end - size] << 32 | token]:
                last[end], sizes[end] = token, size
        ids, at = [], len(data) - 1
        while at >= 0:
            ids.append(last[at])
            at -= sizes[at]
        return array("i", ids[::-1]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes | None:
        """The ids of a space and what stands up to the next space; None if pre-tokens can cross that space."""
        if chunk.isascii() and chunk.isalpha():
            return self._encode_word(" " + chunk)
        if not chunk or chunk[0].isspace():
            return None
        return b"".join(map(self.words.__getitem__, self.split(" " + chunk)))

    def _encode_plain(self, text: str) -> bytes:
        """The ids of a text without added tokens. A pre-token always begins at a space before a visible character."""
        first, *rest = text.split(" ")
        found = list(map(self.chunks.__getitem__, rest))
        if None in found:
            return b"".join(map(self.words.__getitem__, self.split(text)))
        return b"".join(map(self.words.__getitem__, self.split(first))) + b"".join(found)

    def encode(self, text: str) -> bytes:
        """The token ids of a whole text as 32-bit integers; added tokens in it count as themselves."""
        if self.at_added is None or not any(map(text.__contains__, self.added)):
            return self._encode_plain(text)
        parts = self.at_added.split(text)
        return b"".join(array("i", [self.added[part]]).tobytes() if k % 2 else self._encode_plain(part) for k, part in enumerate(parts))


def vocabulary_pieces(definition: str) -> list[tuple[bytes, int]]:
    """The byte strings of a byte-level vocabulary with their ids, without added tokens."""
    spec = json.loads(definition)
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    added = {t["content"] for t in spec["added_tokens"]}
    return [(bytes(byte_of[c] for c in t), i) for t, i in spec["model"]["vocab"].items() if t not in added]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


@lru_cache(maxsize=1)
def _bytes_of(definition: str) -> dict[int, bytes]:
    added = {t["id"]: t["content"].encode() for t in json.loads(definition)["added_tokens"]}
    return {i: piece for piece, i in vocabulary_pieces(definition)} | added


def decode_ids(ids: Iterable[int], definition: str) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(_bytes_of(definition).__getitem__, ids)).decode("utf-8", "replace")


def read_definition(path: str) -> str:
    """The content of a vocabulary file that the calling process can open."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: one row ``(id_col, ids array<int>)`` per row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file that the driver can
    open; its content is sent to the executors. A null or empty text has no
    ids. Repeated rows and null ids each keep their own row. ``decoded`` adds a
    column of that name, the text that the ids decode to; this needs one Python
    process per task where ``decode`` on the result would take a second.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary))
    columns = ["id", "ids", *["decoded"] * decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for part, texts in slices(batches):
            found = [encoder.encode(t.decode("utf-8", "replace")) for t in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            made = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))]
            if decoded:
                made.append(pa.array([decode_ids(np.frombuffer(ids, np.int32).tolist(), content.value) for ids in found], pa.string()))
            yield pa.RecordBatch.from_arrays([part.column("id"), *made], columns)

    rows = id_and_bytes(docs, id_col, text_col)
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded)
    return found.select(F.col("id").alias(id_col), *columns[1:])


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text of the token ids in ``ids_col``.

    Null ids give an empty text; ids unknown to the vocabulary are an error.
    """
    content = encoded.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        return pd.Series([decode_ids([] if x is None else x.tolist(), content.value) for x in ids], dtype=object)

    return encoded.withColumn(text_col, text_of(ids_col))
