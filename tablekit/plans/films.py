"""Jobs over film cast and crew lists exported as Python literals
(``film_credits``: cast, crew, id).

The lists are Python ``repr`` text: single-quoted strings, ``None``, and
double quotes around values holding an apostrophe. They are repaired into
JSON with column expressions (no per-row Python), parsed with a declared
schema, and exploded. Lists that still fail to parse are reported, not
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.json import python_literal_to_json
from tablekit.sources.tables import load_table

CAST_SCHEMA = (
    "array<struct<cast_id: string, character: string, credit_id: string, gender: int, id: bigint, "
    "name: string, order: int, profile_path: string>>"
)
CREW_SCHEMA = (
    "array<struct<credit_id: string, department: string, gender: int, id: bigint, job: string, name: string, "
    "profile_path: string>>"
)


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "film_credits")


def parse_literal_list(c, schema: str):
    """Repair a Python-literal list and parse it; null when it still fails."""
    return F.from_json(python_literal_to_json(c), schema, {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})


def film_cast_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cast member of each film (films listed twice yield their members twice)."""
    f = film_credits(spark, data_dir).filter(F.col("id").isNotNull())
    parsed = f.select(F.col("id").alias("film_id"), parse_literal_list(F.col("cast"), CAST_SCHEMA).alias("c"))
    members = parsed.select("film_id", F.explode("c").alias("m"))
    return members.select(
        "film_id", F.col("m.order").alias("order"), F.col("m.cast_id").alias("cast_id"),
        F.col("m.id").alias("person_id"), F.col("m.name").alias("name"), F.col("m.character").alias("character"),
    )


def film_credits_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows whose cast list is null or does not parse even after repair."""
    f = film_credits(spark, data_dir)
    parsed = parse_literal_list(F.col("cast"), CAST_SCHEMA)
    return f.filter(parsed.isNull()).select("id", "cast")


def film_crew_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crew member with department, job, person id and name."""
    f = film_credits(spark, data_dir).filter(F.col("id").isNotNull())
    parsed = f.select(F.col("id").alias("film_id"), parse_literal_list(F.col("crew"), CREW_SCHEMA).alias("c"))
    members = parsed.select("film_id", F.explode("c").alias("m"))
    return members.select(
        "film_id", F.col("m.department").alias("department"), F.col("m.job").alias("job"),
        F.col("m.id").alias("person_id"), F.col("m.name").alias("name"),
    )


def film_performer_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per performer, the sorted distinct films they appear in and how many."""
    cast = film_cast_explode(spark, data_dir)
    films = cast.groupBy("person_id").agg(F.sort_array(F.collect_set("film_id")).alias("films"))
    return films.select("person_id", "films", F.size("films").alias("n_films"))
