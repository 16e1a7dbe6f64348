"""A training corpus from raw documents: filter, deduplicate, decontaminate, tokenize.

Each stage works on everything the stage before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.llm import corpus
from tablekit.llm.tables import stored
from tablekit.sources.tables import load_table

STAGES = [
    ("toxicity", corpus.drop_toxic),
    ("near_duplicates", corpus.drop_near_duplicates),
    ("repeated_strings", corpus.cut_repeated_strings),
    ("decontamination", corpus.drop_contaminated),
    ("tokens", corpus.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as a table that the next one reads."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
