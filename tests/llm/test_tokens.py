"""Token ids and counts against the tokenizers library and plain search."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tablekit.llm import bpe
from tablekit.llm.token_counts import UnigramCounter, count_tokens, rank_scores

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", " ", "  ", "th", "e", " the", "é", "\n", " \n", "'s", "1", "=", "<|endoftext|>", "日本", "x" * 9, "​", "\x1c", "\t", "ing", "A", "\U00018d90", "֋", "😀"]


@pytest.fixture(scope="module")
def encoder():
    return bpe.BytePairEncoder(bpe.read_definition(PATH))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=5)), max_size=12).map("".join))
def test_same_ids_as_library(encoder, library, text):
    ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert bpe.decode_ids(ids, bpe.read_definition(PATH)) == text


def test_round_trip_of_odd_rows(spark, library):
    texts = [None, "", "same", "same", "q" * 30_000, " ".join(map(str, range(20_000)))]
    docs = spark.createDataFrame([(k if k != 2 else None, t, [1]) for k, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert [r.ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.decoded for r in bpe.encode(docs, PATH, decoded=True).collect()] == [t or "" for t in texts]
    assert bpe.encode(docs.limit(0), PATH).count() == 0


def test_counts_are_those_of_the_best_segmentation(spark):
    rng = random.Random(3)
    scores = rank_scores(bpe.vocabulary_pieces(bpe.read_definition(PATH)))
    letters = bpe.byte_letters()
    shown = lambda data: "".join(letters[b] for b in data)
    library = Tokenizer(models.Unigram([(shown(p), s) for p, s in scores.items()], None, False))
    counter = UnigramCounter(scores)
    words = {"".join(rng.choice("abcdeftinghé ") for _ in range(rng.randrange(1, 15))) for _ in range(800)}
    counter.add(words)
    assert counter.counts == {w: len(library.encode(shown(w.encode())).ids) for w in words}
    docs = spark.createDataFrame([(1, "the thing"), (1, None), (None, "")], "doc_id long, text string")
    assert [r.n_pre_tokens for r in count_tokens(docs, PATH).collect()] == [2, 0, 0]
