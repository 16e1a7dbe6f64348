"""A hidden Markov language model that scores whole documents.

Latent states are trained by Baum-Welch: tasks count expected transitions and
emissions, and Spark sums them. Words that make up a fixed share of the corpus
have emissions of their own; no more words than the inverse of that share can
do so, which bounds the model. All other words are emitted by way of classes
of word endings, each with its share of the class from exact counts that are
joined to the documents. The forward recursion, scaled at each word, gives the
likelihood of the whole sequence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import id_and_bytes, slices
from tablekit.llm.tables import stored

#: A word is frequent if it is at least this share of all tokens, so at most 500,000 are.
FREQUENT_SHARE = 1 / 500_000
ENDINGS = 64
STATES = 8
PIECE = 128
COUNTED_AT_ONCE = 200_000
TOKENS_AT_ONCE = 3_000_000
#: The end of a document, a token that no word equals.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z as a-z, then the end."""
    return [*text.lower().split(), END]


def ending(word: bytes) -> int:
    """The class of a word that is not frequent, by its last two bytes."""
    return zlib.crc32(word[-2:]) % ENDINGS


class _Symbols(dict):
    """The number of each frequent word; other words get that of their ending."""

    def __missing__(self, word: bytes) -> int:
        return ending(word)


@dataclass
class MarkovModel:
    """Emissions, transitions and the corpus counts that a score needs."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    words: dict[bytes, int]
    counts: np.ndarray
    class_total: np.ndarray
    n_tokens: int
    n_distinct: int


def _by_time(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences laid out position by position, longest first: symbols, where each position starts, and the order."""
    sizes = np.array([len(s) for s in sequences])
    order = np.argsort(-sizes, kind="stable")
    alive = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
    starts = np.r_[0, np.cumsum(alive)]
    laid = np.empty(starts[-1], np.int32)
    for rank, k in enumerate(order):
        laid[starts[: sizes[k]] + rank] = sequences[k]
    return laid, starts, order


def _forward(start: np.ndarray, move: np.ndarray, emit: np.ndarray, laid: np.ndarray, starts: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Natural log-likelihood of each sequence, in the order of the layout. ``start`` may differ by sequence."""
    total = np.zeros(starts[1])
    state = np.broadcast_to(start, (starts[1], len(move)))
    for t in range(len(starts) - 1):
        seen = emit[laid[starts[t] : starts[t + 1]]]
        n = len(seen)
        state = (state[:n] @ move if t else state) * seen
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log(scale)
        if keep is not None:
            keep.append((state, seen, scale))
    return total


def expected_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray, sequences: list[np.ndarray], begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, transitions and emissions of sequences (the Baum-Welch counts), and their log-likelihood.

    ``begins`` tells which sequences begin a document (default: all). The others
    enter in the states that documents are in on average, and count no start.
    """
    laid, starts, order = _by_time(sequences)
    begins = np.ones(len(sequences), bool) if begins is None else begins[order]
    usual = np.linalg.matrix_power(move, 64)[0]
    tape: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    total = _forward(np.where(begins[:, None], start, usual), move, emit, laid, starts, tape).sum()
    moves, back = np.zeros(move.shape), np.ones((0, len(start)), move.dtype)
    present = np.empty((len(laid), len(start)), move.dtype)
    for t in range(len(tape) - 1, -1, -1):
        state, seen, scale = tape[t]
        back = np.concatenate([back, np.ones((len(state) - len(back), len(start)), move.dtype)])
        present[starts[t] : starts[t + 1]] = state * back
        if t:
            ahead = seen * back / scale[:, None]
            moves += tape[t - 1][0][: len(state)].T @ ahead
            back = ahead @ move.T
    emissions = np.stack([np.bincount(laid, present[:, k], len(emit)) for k in range(len(start))], axis=1)
    return present[: starts[1]][begins].sum(axis=0, dtype=np.float64), move * moves, emissions, float(total)


def _shares(counts: np.ndarray, least: np.ndarray | float) -> np.ndarray:
    counts = counts + least
    return counts / counts.sum(axis=-1, keepdims=True)


def _update(start: np.ndarray, moves: np.ndarray, emissions: np.ndarray, overall: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parameters from expected counts; a state takes up the overall emissions in proportion to how many different words it has shown (Witten-Bell)."""
    kinds = 1 + np.minimum(emissions, 1).sum(axis=0)
    return _shares(start, 0.1), _shares(moves, 0.1), _shares(emissions.T, kinds[:, None] * overall).T.copy()


def count_words(docs: DataFrame) -> DataFrame:
    """``(word binary, n long)`` for every token of ``docs`` (columns ``id`` and ``text``), ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for _, texts in slices(batches):
            for text in texts:
                found.update(tokens(text))
                if len(found) > COUNTED_AT_ONCE:
                    yield table(found)
                    found.clear()
        yield table(found)

    def table(found: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Symbol sequences cut into pieces of at most ``PIECE`` tokens, and which of these begin a text."""
    cuts = [(symbols[k : k + PIECE], k == 0) for symbols in texts for k in range(0, len(symbols), PIECE)]
    return [piece for piece, _ in cuts], np.array([begins for _, begins in cuts], bool)


def _numbered(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """The symbols of each text, as the bytes of 32-bit numbers in a column ``symbols``."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.__getitem__
        for _, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([np.fromiter(map(number, tokens(t)), np.int32).tobytes() for t in texts], pa.binary())], ["symbols"])

    return docs.mapInArrow(run, "symbols binary")


def train(docs: DataFrame, word_counts: DataFrame, passes: int = 17, least_gain: float = 0.0) -> MarkovModel:
    """Train on every text of ``docs`` (columns ``id`` and ``text``), whose ``count_words`` are ``word_counts``.

    The states begin as random variations of the corpus-wide word counts; each of the ``passes`` counts over all texts.
    They end early once a pass finds the texts likelier by less than ``least_gain`` (natural log per token) than the one before.
    """
    spark = docs.sparkSession
    kind = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(ENDINGS)).cast("int")
    total = word_counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n_tokens, n_distinct = total.n or 0, total.v
    frequent = (F.col("n") >= n_tokens * FREQUENT_SHARE) | (F.col("word") == F.lit(END))
    common = word_counts.where(frequent).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    rare = {r.kind: r for r in word_counts.where(~frequent).groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    in_class = np.array([rare[k].n if k in rare else 0 for k in range(ENDINGS)])
    class_total = in_class + 0.5 * (np.array([rare[k].v if k in rare else 0 for k in range(ENDINGS)]) + 1)
    words = _Symbols({w: ENDINGS + k for k, w in enumerate(common["word"].to_pylist())})
    words.setdefault(END, ENDINGS + len(words))
    counts = np.zeros(ENDINGS + len(words))
    counts[ENDINGS : ENDINGS + len(common)] = common["n"].to_numpy()
    overall = _shares(np.r_[in_class, counts[ENDINGS:]], 0.5)

    rng = np.random.default_rng(17)
    start, move = np.full(STATES, 1 / STATES), _shares(np.eye(STATES) * 20, 1.0)
    emit = _shares((overall[:, None] * rng.gamma(2.0, 0.5, (len(overall), STATES))).T, 1e-12).T.copy()
    numbered = stored(_numbered(docs, words), "symbols")
    likelihood = -np.inf
    for _ in range(passes):
        sent = spark.sparkContext.broadcast(tuple(x.astype(np.float32) for x in (start, move, emit)))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            start, move, emit = sent.value
            sums = None
            for _, texts in slices(batches, "symbols"):
                new = expected_counts(start, move, emit, *_pieces([np.frombuffer(t, np.int32) for t in texts]))
                sums = new if sums is None else tuple(a + b for a, b in zip(sums, new))
            if sums is not None:
                rows = np.concatenate([sums[0][None], sums[1], sums[2], np.full((1, STATES), sums[3])])
                used = np.flatnonzero(rows.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x) for x in rows[used].T)], ["row", *(f"s{k}" for k in range(STATES))])

        schema = "row long, " + ", ".join(f"s{k} double" for k in range(STATES))
        found = numbered.mapInArrow(run, schema).groupBy("row").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES))).toArrow()
        sent.destroy()
        rows = np.zeros((2 + STATES + len(emit), STATES))
        if len(found):
            rows[found["row"].to_numpy()] = np.stack([found[f"s{k}"].to_numpy() for k in range(STATES)], axis=1)
        start, move, emit = _update(rows[0], rows[1 : 1 + STATES], rows[1 + STATES : -1], overall)
        before, likelihood = likelihood, rows[-1, 0]
        if likelihood - before < least_gain * n_tokens:
            break
    return MarkovModel(start, move, emit, words, counts, class_total, n_tokens, n_distinct)


def _log_counts(docs: DataFrame, word_counts: DataFrame, model, id_type: str) -> DataFrame:
    """For each text with words that are not frequent: the summed log10(count + 0.5) of these and how many have a count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model.value.words
        for part, texts in slices(batches):
            found = [Counter(w for w in text.lower().split() if w not in words) for text in texts]
            each = np.repeat(np.arange(len(texts)), [len(f) for f in found])
            sums = np.array([zlib.crc32(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(each)), pa.array(sums[each]),
                pa.array([w for f in found for w in f], pa.binary()), pa.array([n for f in found for n in f.values()], pa.int32()),
            ], ["id", "sum", "word", "times"])

    uses = docs.mapInArrow(run, f"id {id_type}, sum long, word binary, times int").select("id", "sum", F.xxhash64("word").alias("word"), "times")
    known = word_counts.select(F.xxhash64("word").alias("word"), "n")
    each = uses.join(known, "word", "left").select(
        "id", "sum",
        (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_count"),
        F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"),
    )
    return each.groupBy("id", "sum").agg(F.sum("log_count").alias("log_count"), F.sum("known").alias("known"))


def score(docs: DataFrame, model: MarkovModel, word_counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the model's log10 probability of the whole text with its end;
    ``base_score`` that of independent words with their smoothed corpus shares.
    A null text counts as empty. Rows that repeat an id and text get the same scores.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        emit = m.emit.astype(np.float32)
        log_count = np.log10(m.counts + 0.5)
        log_count[:ENDINGS] = 0
        log_class = np.r_[np.log10(m.class_total), np.zeros(len(emit) - ENDINGS)]
        log_all = np.log10(m.n_tokens + 0.5 * (m.n_distinct + 1))
        ids: list = []
        sums: list[int] = []
        held: list[np.ndarray] = []

        def scored() -> pa.RecordBatch:
            laid, starts, order = _by_time(held)
            likelihood = np.empty(len(held))
            likelihood[order] = _forward(m.start, m.move, emit, laid, starts) / np.log(10)
            base = [log_count[s].sum() - len(s) * log_all for s in held]
            by_class = [log_class[s].sum() for s in held]
            known = [int((m.counts[s] > 0).sum()) for s in held]
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays(ids), pa.array(sums, pa.int64()), pa.array([len(s) for s in held], pa.int64()), pa.array(known, pa.int64()),
                pa.array(base, pa.float64()), pa.array(likelihood - np.array(by_class)),
            ], ["id", "sum", "n_tokens", "known_here", "base_here", "score_here"])

        for part, texts in slices(batches):
            ids.append(part.column("id"))
            sums += map(zlib.crc32, texts)
            for text in texts:
                words = tokens(text)
                held.append(np.fromiter(map(m.words.__getitem__, words), np.int32, len(words)))
            if sum(map(len, held)) > TOKENS_AT_ONCE:
                yield scored()
                ids, sums, held = [], [], []
        if held:
            yield scored()

    here = rows.mapInArrow(run, f"id {id_type}, sum long, n_tokens long, known_here long, base_here double, score_here double")
    here = here.groupBy("id", "sum").agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n_tokens", "known_here", "base_here", "score_here")))
    there = _log_counts(rows, word_counts, sent, id_type).select(F.col("id").alias("id2"), F.col("sum").alias("sum2"), "log_count", "known")
    both = here.join(there, here.id.eqNullSafe(there.id2) & (here["sum"] == there.sum2), "left")
    rest: Column = F.coalesce(F.col("log_count") / F.col("copies"), F.lit(0.0))
    return both.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known_here") + F.coalesce(F.col("known") / F.col("copies"), F.lit(0)).cast("long")).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_here") + rest).alias("base_score"),
        (F.col("score_here") + rest).alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
