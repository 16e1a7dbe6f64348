"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards in segments of a fixed number
of bytes and gives every position a probability for each language; a document
gets the mean over all its positions. It is trained by backpropagation
through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import id_and_bytes, slices
from tablekit.llm.sampling import labelled_sample

SEGMENT = 64
SEGMENTS_AT_ONCE = 4096
HIDDEN = 8
LETTER = regex.compile(r"\p{L}")


def _squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    np.multiply(x, 0.5, out=x)
    return np.add(x, 0.5, out=x)


class ByteLanguageNetwork:
    """Gated recurrent units in both directions under one softmax layer; arrays are (features, segments)."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"out": draw(len(languages), 2 * hidden, scale=0.3), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(3 * hidden, 257, scale=0.3), f"{way}_gates": draw(2 * hidden, hidden, scale=0.3), f"{way}_new": draw(hidden, hidden, scale=0.3)}

    def _run(self, way: str, data: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """States after each row of ``data`` (positions, segments); byte 256 is padding."""
        n, inputs, gates, new = self.hidden, *(self.weights[f"{way}_{k}"] for k in ("in", "gates", "new"))
        state = np.zeros((n, data.shape[1]), np.float32)
        for row in data:
            x = inputs[:, row]
            opened = _squash(x[: 2 * n] + gates @ state)
            update, reset = opened[:n], opened[n:]
            fresh = np.tanh(x[2 * n :] + new @ (reset * state))
            if keep is not None:
                keep.append((row, state, update, reset, fresh))
            state = state + update * (fresh - state)
            yield state

    def probabilities(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """For each position, from last to first, the (languages, segments) probabilities."""
        ahead = list(self._run("ahead", data))
        for at, back in enumerate(self._run("back", data[::-1])):
            logits = self.weights["out"][:, : self.hidden] @ ahead[-1 - at] + self.weights["out"][:, self.hidden :] @ back + self.weights["bias"]
            found = np.exp(logits - logits.max(axis=0))
            yield found / found.sum(axis=0)

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions that are not padding."""
        w, n, steps = self.weights, self.hidden, len(data)
        tapes: dict[str, list] = {"ahead": [], "back": []}
        ahead = list(self._run("ahead", data, tapes["ahead"]))
        back = list(self._run("back", data[::-1], tapes["back"]))[::-1]
        states = np.stack([np.concatenate(x) for x in zip(ahead, back)])
        logits = np.einsum("lh,thb->tlb", w["out"], states, optimize=True) + w["bias"]
        wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[:, labels, np.arange(len(labels))] -= 1
        wrong *= (data != 256)[:, None, :] / max(1, (data != 256).sum())
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"], grads["bias"] = np.einsum("tlb,thb->lh", wrong, states, optimize=True), wrong.sum(axis=(0, 2))[:, None]
        on_states = np.einsum("lh,tlb->thb", w["out"], wrong, optimize=True)
        for way, part in (("ahead", on_states[:, :n]), ("back", on_states[::-1, n:])):
            rows, state, update, reset, fresh = (np.stack(x) for x in zip(*tapes[way]))
            to_fresh, to_update, to_reset, stays = update * (1 - fresh**2), (fresh - state) * update * (1 - update), state * reset * (1 - reset), 1 - update
            back_new, back_gates = w[f"{way}_new"].T.copy(), w[f"{way}_gates"].T.copy()
            flow, on_inputs = np.zeros_like(state[0]), np.empty((steps, 3 * n, data.shape[1]), np.float32)
            for t in range(steps - 1, -1, -1):
                on_update, on_reset, on_fresh = on_inputs[t].reshape(3, n, -1)
                flow += part[t]
                np.multiply(flow, to_fresh[t], out=on_fresh)
                on_reset_state = back_new @ on_fresh
                np.multiply(flow, to_update[t], out=on_update)
                np.multiply(on_reset_state, to_reset[t], out=on_reset)
                flow = flow * stays[t] + on_reset_state * reset[t] + back_gates @ on_inputs[t, : 2 * n]
            grads[f"{way}_new"] = np.tensordot(on_inputs[:, 2 * n :], reset * state, ((0, 2), (0, 2)))
            grads[f"{way}_gates"] = np.tensordot(on_inputs[:, : 2 * n], state, ((0, 2), (0, 2)))
            for k in range(3 * n):
                grads[f"{way}_in"][k] = np.bincount(rows.ravel(), on_inputs[:, k].ravel(), 257)
        return grads

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02) -> None:
        """Fit to labelled texts by Adam, with a falling step size. Each step reads one segment, from anywhere in it, of every text it draws."""
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(texts), batch)
            starts = [int(place * max(1, len(texts[k]) - SEGMENT + 1)) for k, place in zip(some, rng.random(batch))]
            data = segments([texts[k][start : start + SEGMENT] for k, start in zip(some, starts)])[0]
            for k, g in self.gradients(data, labels[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                size = rate * (1 - 0.9 * step / steps)
                self.weights[k] -= (size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into columns of ``SEGMENT`` bytes, the last of each padded with 256, and each column's text."""
    counts = np.array([-(-len(t) // SEGMENT) for t in texts], np.int64)
    flat = np.full(counts.sum() * SEGMENT, 256, np.int16)
    at = 0
    for text, n in zip(texts, counts):
        flat[at : at + len(text)] = np.frombuffer(text, np.uint8)
        at += n * SEGMENT
    return flat.reshape(-1, SEGMENT).T, np.repeat(np.arange(len(texts)), counts)


def pooled(network: ByteLanguageNetwork, texts: list[bytes]) -> np.ndarray:
    """The mean probability of each language over all positions of each text: (texts, languages)."""
    data, owner = segments(texts)
    total = np.zeros((len(texts), len(network.languages)))
    for start in range(0, data.shape[1], SEGMENTS_AT_ONCE):
        part = np.ascontiguousarray(data[:, start : start + SEGMENTS_AT_ONCE])
        real, sums = part[::-1] != 256, 0
        for at, found in enumerate(network.probabilities(part)):
            sums = sums + found * real[at]
        for k, x in enumerate(sums):
            total[:, k] += np.bincount(owner[start : start + SEGMENTS_AT_ONCE], x, len(texts))
    return total / np.maximum(1, np.array([[len(t)] for t in texts]))


def train_languages(labelled: DataFrame, per_language: int = 1500, steps: int = 500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteLanguageNetwork:
    """A network trained on the whole texts of up to about ``per_language`` rows of each language.

    Rows with a null or empty text or a null language are not used. Without any
    labelled text the network knows no language.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].cast("binary").alias("text"), labelled[lang_col].cast("string").alias("lang")).where("length(text) > 0")
    sample = sorted((r.lang, bytes(r.text)) for r in labelled_sample(rows, "lang", per_language).select("lang", "text").collect())
    languages = sorted({lang for lang, _ in sample})
    network = ByteLanguageNetwork(languages)
    if sample:
        network.train([text for _, text in sample], np.array([languages.index(lang) for lang, _ in sample]), steps)
    return network


def identify_languages(docs: DataFrame, network: ByteLanguageNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, lang_pred, score)`` per row of ``docs``, from every byte of each text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the network knows no language.
    """
    if not network.languages:
        return docs.select(id_col, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = pooled(model.value, texts)
            lettered = np.array([LETTER.search(t.decode("utf-8", "replace")) is not None for t in texts])
            names = np.where(lettered, np.array(model.value.languages, object)[found.argmax(axis=1)], "und")
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(np.where(lettered, found.max(axis=1), 0.0))], ["id", "lang_pred", "score"])

    rows = id_and_bytes(docs, id_col, text_col)
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return found.select(F.col("id").alias(id_col), "lang_pred", "score")
