"""Toxicity scores from a factorization machine over hashed terms.

Terms are whole words and their beginnings, which inflected forms share, hashed
to a fixed number of slots; scripts written without spaces give character
n-grams instead. Each slot has a weight and a small vector; the product of two
terms' vectors scores their joint presence, which single weights cannot
express. The machine is fitted to a bounded sample of labelled texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.batches import id_and_bytes, slices
from tablekit.llm.sampling import labelled_sample

SLOT_BITS = 20
#: Characters of a word's beginnings that are terms besides the whole word.
BEGINNINGS = (4, 6)
#: Characters of the n-grams of scripts without spaces.
NGRAMS = (1, 2, 3)
#: Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, Tai and Balinese, kana and Han.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007), (0x3040, 0x312F), (0x31A0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),
)
#: Letters, marks and digits in lower case; every other character as 0. None is assigned from 0x40000 on but selectors and private ones.
LETTERS = np.array([ord(chr(c).lower()[0]) if unicodedata.category(chr(c))[0] in "LMN" else 0 for c in range(0x40000)], np.uint32)
#: 0 for characters outside words, 2 for scripts without spaces, 1 for all others.
KINDS = (LETTERS != 0).astype(np.int8)
for _first, _last in UNSPACED:
    KINDS[_first : _last + 1] *= 2
#: Standard deviations by which a term must be commoner in texts labelled 1 than chance allows to start with a weight.
EVIDENCE = 5
#: Texts of the usual mix of labels that are added to a term's own when its first weight is set.
PRIOR_TEXTS = 3
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)


def term_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct term slots of each text, joined, and how many each text has.

    A word is a run of letters, marks and digits. It is a term, and so are its first four and
    six characters. Where a script has no spaces, every one to three characters in a row are.
    """
    read = [t.decode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(t) + 1 for t in read])
    data = np.minimum(np.frombuffer("\0".join([*read, ""]).encode("utf-32-le"), np.uint32), len(LETTERS) - 1)
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    begins, stops = edges[:-1], edges[1:]
    spaced = kinds[begins] == 1
    words, word_stops = begins[spaced], stops[spaced]
    single = np.flatnonzero(kinds == 2)
    run_stops = stops[np.searchsorted(begins, single, side="right") - 1]
    spans = [(words, word_stops), *((words, np.minimum(words + n, word_stops)) for n in BEGINNINGS)]
    for n in NGRAMS:
        whole = single + n <= run_stops
        spans.append((single[whole], single[whole] + n))

    # Sums of characters times powers of an odd number; a span's difference, divided by the power at its start, is its hash wherever it stands.
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), STEP, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(LETTERS[data] * powers[:-1])]
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(data), STEP_BACK, np.uint64)])
    found = []
    for first, last in spans:
        term = (sums[last] - sums[first]) * back[first]
        slot = (term ^ term >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOT_BITS)
        found.append(np.searchsorted(ends, first, side="right") << SLOT_BITS | slot.astype(np.int64))
    keys = np.unique(np.concatenate(found))
    return (keys & (1 << SLOT_BITS) - 1).astype(np.int32), np.bincount(keys >> SLOT_BITS, minlength=len(texts))


class FactorizationMachine:
    """A second-order factorization machine for texts as sets of slots."""

    def __init__(self, factors: int = 4, seed: int = 3):
        self.bias = 0.0
        #: Column 0 holds the weights, the others the vectors.
        self.table = np.random.default_rng(seed).normal(0, 0.01, (1 << SLOT_BITS, 1 + factors)).astype(np.float32)
        self.table[:, 0] = 0

    def _sums(self, slots: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.table[slots]
        owner = np.repeat(np.arange(len(counts)), counts)
        sums = np.stack([np.bincount(owner, rows[:, k], len(counts)) for k in range(rows.shape[1])], axis=1)
        squares = np.bincount(owner, np.einsum("ij,ij->i", rows[:, 1:], rows[:, 1:]), len(counts))
        margin = self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
        return margin, sums, rows

    def probability(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of each text's label being 1."""
        return 1 / (1 + np.exp(-np.clip(self._sums(slots, counts)[0], -30, 30)))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.1, decay: float = 1e-3) -> None:
        """Fit to texts, each an array of slots, by AdaGrad on the log loss.

        Slots in few texts take smaller steps, or the machine would learn texts by their rare words.
        Those that stand almost only in texts labelled 1 start with the weight of this evidence,
        so insults in a handful of texts count from the outset.
        """
        rng, seen = np.random.default_rng(5), np.full(self.table.shape, 1e-2, np.float32)
        uses = np.bincount(np.concatenate(texts), minlength=len(self.table))
        pace = (rate * uses / (uses + 0.01 * len(texts)))[:, None]
        share = np.clip(labels.mean(), 0.001, 0.999)
        self.bias = float(np.log(share / (1 - share)))
        toxic = np.bincount(np.concatenate([*(t for t, label in zip(texts, labels) if label), np.empty(0, np.int32)]), minlength=len(self.table))
        marked = toxic - uses * share > EVIDENCE * np.sqrt(uses * share * (1 - share))
        odds = (toxic + PRIOR_TEXTS * share) / (uses - toxic + PRIOR_TEXTS * (1 - share))
        self.table[marked, 0] = np.log(odds[marked]) - self.bias
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                some = order[start : start + batch]
                slots, counts = np.concatenate([texts[k] for k in some]), np.array([len(texts[k]) for k in some])
                margin, sums, rows = self._sums(slots, counts)
                wrong = np.repeat(1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some], counts)
                each = np.empty_like(rows)
                each[:, 0] = wrong
                each[:, 1:] = wrong[:, None] * (np.repeat(sums[:, 1:], counts, axis=0) - rows[:, 1:])
                used, place = np.unique(slots, return_inverse=True)
                slope = np.stack([np.bincount(place, each[:, k]) for k in range(each.shape[1])], axis=1) / len(some) + decay * self.table[used]
                seen[used] += slope**2
                self.table[used] -= (pace[used] * slope / np.sqrt(seen[used])).astype(np.float32)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 6000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """A machine fitted to about ``per_label`` texts labelled 1 and as many labelled 0.

    The sample is taken from ``labels`` before any text is read, so only its ids, a bounded
    number, are sent to the tasks that read ``docs``. It holds the labels in other shares than
    they have, which the machine's bias makes up for. Null labels are not used, a null text
    counts as empty, and rows that repeat an id and label count once. Without labels nothing is
    known to be toxic, and every text scores next to 0.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).distinct()
    sample = id_and_bytes(docs, id_col, text_col).join(F.broadcast(labelled_sample(known, "label", per_label)), "id").select("id", "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            slots, counts = term_slots(texts)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(slots))], ["id", "label", "slots"])

    found = sample.mapInArrow(run, f"id {sample.schema['id'].dataType.simpleString()}, label int, slots array<int>").toArrow().sort_by("id")
    machine = FactorizationMachine()
    if not len(found):
        machine.table[:], machine.bias = 0, -30.0
        return machine
    sampled = found["label"].to_numpy().astype(np.float64)
    machine.train([x.values.to_numpy() for x in found["slots"]], sampled)
    everywhere = known.agg(F.count_if(F.col("label") == 1).alias("one"), F.count_if(F.col("label") == 0).alias("zero")).first()
    if 0 < sampled.sum() < len(sampled):
        machine.bias += float(np.log(everywhere.one / everywhere.zero) - np.log(sampled.sum() / (len(sampled) - sampled.sum())))
    return machine


def toxicity_of(spark: SparkSession, machine: FactorizationMachine, text: Column) -> Column:
    """The probability that a text is toxic; a null text counts as empty."""
    model = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
        return pd.Series(np.concatenate([model.value.probability(*term_slots(some)) for _, some in slices([batch])] or [np.empty(0)]))

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, score)`` per row of ``docs``, repeated rows included; null and empty texts score alike."""
    return docs.select(id_col, toxicity_of(docs.sparkSession, machine, docs[text_col]).alias("score"))
