"""Trained models: exact likelihoods, gradients and held-out accuracy."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from tablekit.llm import hidden_markov, jobs, language_id, toxicity


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    start, move, emit = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3).T
    sequences = [rng.integers(0, 5, n) for n in (1, 4, 6, 3)]
    laid, starts, order = hidden_markov._by_time(sequences)
    found = np.empty(4)
    found[order] = hidden_markov._forward(start, move, emit, laid, starts)
    for s, f in zip(sequences, found):
        paths = itertools.product(range(3), repeat=len(s))
        total = sum(start[p[0]] * math.prod(move[a, b] for a, b in itertools.pairwise(p)) * math.prod(emit[x, k] for x, k in zip(s, p)) for p in paths)
        assert math.isclose(math.log(total), f)
    starts_seen, moves, emissions, likelihood = hidden_markov.expected_counts(start, move, emit, sequences)
    assert np.allclose([starts_seen.sum(), moves.sum(), emissions.sum()], [4, 10, 14])


def test_language_model_on_held_out_documents(spark, small_dir):
    rows = jobs.document_likelihoods(spark, small_dir).toPandas()
    held_out = rows[rows.held_out]
    assert len(held_out) and held_out.score.sum() > held_out.base_score.sum()
    words = [w for r in jobs.load_table(spark, small_dir, "documents").where((F.crc32(F.col("doc_id").cast("string")) % 5) != 1).collect() for w in [*(r.text or "").encode().lower().split(), b""]]
    counts = {w: words.count(w) for w in set(words)}
    for r in jobs.load_table(spark, small_dir, "documents").collect():
        known = sum(w in counts for w in [*(r.text or "").encode().lower().split(), b""])
        assert rows[rows.doc_id == r.doc_id].n_known.iloc[0] == known
    one = jobs.load_table(spark, small_dir, "documents").first()
    score = sum(math.log10((counts.get(w, 0) + 0.5) / (len(words) + 0.5 * (len(counts) + 1))) for w in [*one.text.encode().lower().split(), b""])
    assert math.isclose(rows[rows.doc_id == one.doc_id].base_score.iloc[0], score, rel_tol=1e-9)


def test_every_training_pass_counts_all_texts(spark):
    """Made-up texts, more than a thousand; the same passes over all of them at once must give the same model."""
    texts = [f"{'a b' if k % 3 else 'c d'} {'e' * (k % 7 + 1)} " * (k % 5) for k in range(3000)]
    docs = spark.createDataFrame([(k, t.encode()) for k, t in enumerate(texts)], "id long, text binary")
    counts = hidden_markov.count_words(docs)
    begun, model = (hidden_markov.train(docs, counts, passes=n) for n in (0, 3))
    sequences = [np.array([begun.words[w] for w in hidden_markov.tokens(t.encode())], np.int32) for t in texts]
    overall = (begun.counts + 0.5) / (begun.counts + 0.5).sum()
    start, move, emit = begun.start, begun.move, begun.emit
    for _ in range(3):
        start, move, emit = hidden_markov._update(*hidden_markov.expected_counts(start, move, emit, sequences)[:3], overall)
    assert np.allclose(model.move, move, atol=1e-4) and np.allclose(model.emit, emit, atol=1e-4)


def test_language_network_gradients_and_accuracy(spark, small_dir):
    network = language_id.ByteLanguageNetwork(["a", "b"], hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    data, labels = language_id.segments([b"some text", b"xyz", b"more"])[0][:12], np.array([0, 1, 1])

    def loss() -> float:
        found = np.stack(list(network.probabilities(data)))[::-1]
        return -np.log(found[:, labels, range(3)])[data != 256].mean()

    grads = network.gradients(data, labels)
    for name, at in (("out", (0, 1)), ("ahead_in", (2, ord("e"))), ("ahead_gates", (4, 1)), ("back_new", (0, 2)), ("back_gates", (1, 1))):
        network.weights[name][at] += 1e-4
        above = loss()
        network.weights[name][at] -= 2e-4
        assert math.isclose((above - loss()) / 2e-4, grads[name][at], rel_tol=0.02, abs_tol=1e-5)
        network.weights[name][at] += 1e-4
    found = jobs.document_languages(spark, small_dir).join(jobs.load_table(spark, small_dir, "documents"), "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.85
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify_languages(odd, network).collect()} == {"und"}


def test_interactions_that_weights_alone_miss():
    """Made-up terms: a text is labelled 1 only if two terms stand together."""
    texts = [b"aaaa", b"bbbb", b"aaaa bbbb", b"cccc"] * 100
    slots, counts = toxicity.term_slots(texts)
    machine = toxicity.FactorizationMachine()
    labels = np.array([0, 0, 1, 0] * 100, float)
    machine.train(np.split(slots, np.cumsum(counts)[:-1]), labels, epochs=60)
    assert ((machine.probability(slots, counts) > 0.5) == labels).all()


def test_terms_cover_whole_words_of_every_script():
    """Made-up insults: each must give its own terms wherever it stands."""

    def terms(text: str) -> set[int]:
        return set(toxicity.term_slots([b"before", text.encode(), b""])[0][toxicity.term_slots([b"before"])[1][0] :].tolist())

    for text, insult in (("you fool\u2014idiot", "IDIOT"), ("\u201cmoron\u201d", "moron"), ("Ты ДУРАК\u2026", "дурак"), ("你真是个白痴吗", "白痴"), ("你是idiot吗", "idiot"), ("คุณมันโง่มาก", "โง่")):
        assert terms(insult) and terms(insult) <= terms(text), text
    assert terms("incompetent") != terms("incomplete")
    assert toxicity.term_slots([b"", b"\xff \xe4", b"a"])[1].tolist() == [0, 0, 1]


def test_score_is_the_plain_sum_over_all_pairs():
    machine = toxicity.FactorizationMachine(seed=1)
    machine.table[:] = np.random.default_rng(2).normal(0, 0.3, machine.table.shape)
    machine.bias = 0.2
    texts = [b"one two three four", b"", b"five", b"one one two"]
    slots, counts = toxicity.term_slots(texts)
    for some, found in zip(np.split(slots, np.cumsum(counts)[:-1]), machine.probability(slots, counts)):
        pairs = sum(machine.table[a, 1:] @ machine.table[b, 1:] for a, b in itertools.combinations(some, 2))
        assert math.isclose(found, 1 / (1 + math.exp(-(0.2 + machine.table[some, 0].sum() + pairs))), rel_tol=1e-5)


def test_rare_insults_are_found_in_held_out_documents(spark):
    """Made-up documents: one in ten holds one of fifteen made-up insults."""
    rng = np.random.default_rng(4)
    words = [f"word{k}" for k in range(3000)]
    toxic = rng.random(3000) < 0.1
    texts = [" ".join([*rng.choice(words, 60), f"zz{rng.integers(15)}insult" if bad else "end"]) for bad in toxic]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic)], "doc_id long, toxic int")
    machine = toxicity.train_toxicity(docs.where("doc_id < 2400"), labels.where("doc_id < 2400"), per_label=1000)
    held_out = toxicity.score_toxicity(docs.where("doc_id >= 2400"), machine).toPandas().set_index("doc_id").score.sort_index() >= 0.5
    assert held_out[toxic[2400:]].mean() >= 0.9 and held_out[~toxic[2400:]].mean() < 0.01


def test_document_language_is_the_mean_over_all_positions():
    network = language_id.ByteLanguageNetwork(["a", "b", "c"])
    texts = [b"x" * 200 + b"yz", b"", b"short"]
    for text, found in zip(texts, language_id.pooled(network, texts)):
        total = np.zeros(3)
        for start in range(0, len(text), language_id.SEGMENT):
            part = text[start : start + language_id.SEGMENT]
            found_at = list(network.probabilities(language_id.segments([part])[0]))[::-1]
            total += sum(p[:, 0] for p in found_at[: len(part)])
        assert np.allclose(found, total / max(1, len(text)), atol=1e-5)


def test_no_languages_without_labels(spark):
    schema = "doc_id long, text string, lang string"
    assert language_id.identify_languages(spark.createDataFrame([], schema), language_id.train_languages(spark.createDataFrame([], schema))).count() == 0
    docs = spark.createDataFrame([(1, "letters", None)], schema)
    assert [(r.lang_pred, r.score) for r in language_id.identify_languages(docs, language_id.train_languages(docs)).collect()] == [("und", 0.0)]


def test_toxicity_scores(spark, small_dir):
    found = jobs.document_toxicity(spark, small_dir).join(jobs.load_table(spark, small_dir, "labels"), "doc_id").toPandas()
    assert found.score.between(0, 1).all() and (found.predicted == found.toxic).mean() > 0.9
    odd = spark.createDataFrame([(1, None, 5), (1, "", 6)], "doc_id long, text string, score int")
    assert toxicity.score_toxicity(odd, toxicity.FactorizationMachine()).count() == 2
