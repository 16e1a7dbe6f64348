"""The stages of the corpus pipeline on small made-up documents."""

import pytest

from tablekit.llm import corpus

DOCS = "doc_id long, text string, n_chars long, strings string, `a.b` int"


@pytest.fixture()
def folder(spark, scratch):
    """A data folder without labels and with one benchmark item."""
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, "words")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_nothing_is_toxic_without_labels(spark, folder):
    docs = spark.createDataFrame([(k, t, 0, "", 1) for k, t in enumerate(["plain words", None, "", "more of them", "plain words"])], DOCS)
    assert sorted(r.doc_id for r in corpus.drop_toxic(spark, docs, folder).collect()) == list(range(5))


def test_passages_of_fifty_words_go_and_characters_stay(spark, folder):
    shared = " ".join(f"wörd{k}" for k in range(50))
    texts = ["ä first�  text\n" + shared + "é end", "another " + shared + "è tail", "own �\n text  stays", None, ""]
    docs = spark.createDataFrame([(k, t, len(t or ""), "mine", k) for k, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in corpus.cut_repeated_strings(spark, docs, folder).collect()}
    assert found[0].text == "ä first�  text\n end" and found[1].text == "another  tail"
    assert [found[k].text for k in (2, 3, 4)] == texts[2:]
    assert all(r.strings == "mine" and r["a.b"] == k and r.n_chars == len(r.text or "") for k, r in found.items())


@pytest.mark.parametrize("stage", [corpus.drop_toxic, corpus.drop_near_duplicates, corpus.cut_repeated_strings, corpus.drop_contaminated])
def test_stages_keep_columns_and_take_empty_tables(spark, folder, stage):
    docs = spark.createDataFrame([], DOCS)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and found.count() == 0


def test_benchmark_documents_go(spark, folder):
    docs = spark.createDataFrame([(1, "x one two three four five six seven eight nine ten y", 1, "", 1), (2, "clean", 1, "", 1), (3, None, 0, None, None)], DOCS)
    assert sorted(r.doc_id for r in corpus.drop_contaminated(spark, docs, folder).collect()) == [2, 3]
