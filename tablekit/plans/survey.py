"""Jobs over a workplace mental-health survey (``survey_answers``).

Free-text answers are normalised with built-in expressions (a literal map for
gender spellings, a small broadcast dictionary for regions), never with
per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.times import format_date, utc_date
from tablekit.operators.aggregates import conditional_agg, unpivot
from tablekit.operators.cleaning import canonicalize
from tablekit.operators.joins import broadcast_lookup
from tablekit.operators.quality import validate_schema
from tablekit.sources.tables import load_table

# Spellings of gender answers, lower-cased, that map to each label; any other
# answer maps to "Transgender".
GENDER_SYNONYMS = {
    "Male": ["male", "m", "male-ish", "maile", "mal", "male (cis)", "make", "male ", "man", "msle",
             "mail", "malr", "cis man", "cis male"],
    "Female": ["cis female", "f", "female", "woman", "femake", "female ", "cis-female/femme",
               "female (cis)", "femail"],
}
GENDER_OTHER = "Transgender"

# Country-to-region dictionary, one "country=region" entry per line in file
# order; a later line for the same country wins.
COUNTRY_REGION_LINES = [
    "United States=NA",
    "Canada=NA",
    "United Kingdom=EU",
    "Germany=EU",
    "Netherlands=EU",
    "Ireland=EU",
    "India=AS",
    "Canada=AMER",
]

SURVEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

SURVEY_ANSWER_COUNTS_BY_COUNTRY_SQL = """
SELECT Country, remote_work, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(treatment = 'Yes') AS BIGINT) AS n_yes_treatment,
       CAST(count_if(family_history = 'Yes') AS BIGINT) AS n_family_history
FROM survey_answers GROUP BY Country, remote_work HAVING count(*) >= 10
"""

SURVEY_COUNTRY_LOOKUP_SQL = """
SELECT s.Timestamp, s.Country, d.region FROM survey_answers s LEFT JOIN (
  SELECT * FROM (VALUES ('United States', 'NA'), ('United Kingdom', 'EU'), ('Germany', 'EU'),
                        ('Netherlands', 'EU'), ('Ireland', 'EU'), ('India', 'AS'), ('Canada', 'AMER'))
  AS t(country, region)
) d ON s.Country = d.country
"""

SURVEY_GENDER_TREATMENT_SQL = """
WITH g AS (
  SELECT CASE
    WHEN lower(Gender) IN ('male', 'm', 'male-ish', 'maile', 'mal', 'male (cis)', 'make', 'male ', 'man',
                           'msle', 'mail', 'malr', 'cis man', 'cis male') THEN 'Male'
    WHEN lower(Gender) IN ('cis female', 'f', 'female', 'woman', 'femake', 'female ', 'cis-female/femme',
                           'female (cis)', 'femail') THEN 'Female'
    ELSE 'Transgender' END AS gender, treatment
  FROM survey_answers
)
SELECT gender, CAST(count_if(treatment = 'Yes') AS BIGINT) AS all_yes,
       CAST(count_if(treatment = 'No') AS BIGINT) AS all_nos
FROM g WHERE gender <> 'Transgender' GROUP BY gender
"""

SURVEY_PARSE_TIMES_SQL = """
WITH t AS (SELECT Timestamp, timezone('UTC', try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S')) AS ts
           FROM survey_answers)
SELECT Timestamp, ts, CAST(ts AS DATE) AS day, CAST(epoch(ts) AS BIGINT) AS epoch_s,
       strftime(CAST(ts AS DATE), '%d/%m/%Y') AS label,
       CAST(CAST(ts AS DATE) + INTERVAL 30 DAY AS DATE) AS due,
       CASE WHEN ts IS NULL THEN NULL ELSE 30 END AS days_to_due
FROM t
"""

SURVEY_SCHEMA_CHECK_SQL = """
SELECT 'Timestamp' AS column_name, 'string' AS actual_type, 'timestamp' AS expected_type, false AS type_ok,
       CAST(count_if(Timestamp IS NOT NULL AND try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS n_unconvertible
FROM survey_answers
UNION ALL
SELECT 'Age', 'bigint', 'int', false, CAST(count_if(Age IS NOT NULL AND TRY_CAST(Age AS INTEGER) IS NULL) AS BIGINT)
FROM survey_answers
UNION ALL
SELECT c, 'string', 'string', true, CAST(0 AS BIGINT)
FROM (VALUES ('Gender'), ('Country'), ('state'), ('self_employed'), ('family_history'), ('treatment'),
             ('work_interfere'), ('no_employees'), ('remote_work')) AS v(c)
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survey_answers")


def survey_answer_counts_by_country(spark: SparkSession, data_dir: str, min_answers: int = 10) -> DataFrame:
    """Answers per (country, remote work) with at least ``min_answers``, with
    treatment and family-history yes counts."""
    s = survey_answers(spark, data_dir)
    out = conditional_agg(
        s,
        ["Country", "remote_work"],
        {
            "n": F.lit(True),
            "n_yes_treatment": F.col("treatment") == "Yes",
            "n_family_history": F.col("family_history") == "Yes",
        },
        having=F.col("n") >= min_answers,
    )
    return out.select("Country", "remote_work", *[F.col(c).cast("bigint") for c in ["n", "n_yes_treatment", "n_family_history"]])


def country_region_dictionary(spark: SparkSession) -> DataFrame:
    """The country dictionary as ``(line_no, country, region)`` rows."""
    rows = [(i, *line.split("=", 1)) for i, line in enumerate(COUNTRY_REGION_LINES, start=1)]
    return spark.createDataFrame(rows, "line_no int, country string, region string")


def survey_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer with its country's region (last dictionary line wins; null on a miss)."""
    s = survey_answers(spark, data_dir).select("Timestamp", "Country")
    return broadcast_lookup(
        s, country_region_dictionary(spark), key="country", value="region", order="line_no", df_key="Country"
    ).select("Timestamp", "Country", "region")


def survey_gender_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment yes/no counts per canonical gender, catch-all group dropped."""
    s = survey_answers(spark, data_dir).select(
        canonicalize(F.col("Gender"), GENDER_SYNONYMS, GENDER_OTHER).alias("gender"), "treatment"
    )
    return (
        s.filter(F.col("gender") != GENDER_OTHER)
        .groupBy("gender")
        .agg(
            F.count_if(F.col("treatment") == "Yes").cast("bigint").alias("all_yes"),
            F.count_if(F.col("treatment") == "No").cast("bigint").alias("all_nos"),
        )
    )


def survey_parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse answer times as UTC and derive date, epoch seconds, a dd/MM/yyyy
    label and a 30-day due date. Independent of the session time zone."""
    s = survey_answers(spark, data_dir).select("Timestamp")
    ts = F.try_to_timestamp(F.concat(F.col("Timestamp"), F.lit(" +0000")), F.lit(SURVEY_TIME_FORMAT + " Z"))
    day = utc_date(ts)
    return s.select(
        "Timestamp",
        ts.alias("ts"),
        day.alias("day"),
        F.unix_seconds(ts).alias("epoch_s"),
        format_date(day, "dd/MM/yyyy").alias("label"),
        F.date_add(day, 30).alias("due"),
        F.datediff(F.date_add(day, 30), day).alias("days_to_due"),
    )


def survey_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus expected column types and the values that would not convert."""
    return validate_schema(
        survey_answers(spark, data_dir),
        {"Timestamp": ("timestamp", SURVEY_TIME_FORMAT), "Age": "int"},
    )


DRIVER_QUESTIONS = ["Gender", "Country", "state", "self_employed", "family_history", "work_interfere", "no_employees", "remote_work"]

_GENDER_CASE = "CASE " + " ".join(
    f"WHEN lower(Gender) IN ({', '.join(repr(v) for v in variants)}) THEN '{label}'" for label, variants in GENDER_SYNONYMS.items()
) + f" WHEN Gender IS NOT NULL THEN '{GENDER_OTHER}' END"

SURVEY_TREATMENT_DRIVERS_SQL = f"""
WITH a AS (
  SELECT * FROM ({" UNION ALL ".join(f"SELECT '{q}' AS question, {_GENDER_CASE if q == 'Gender' else q} AS answer, treatment = 'Yes' AS yes FROM survey_answers WHERE treatment IN ('Yes', 'No')" for q in DRIVER_QUESTIONS)})
  WHERE answer IS NOT NULL
), g AS (SELECT question, answer, count(*) AS n, count_if(yes) AS y FROM a GROUP BY 1, 2),
q AS (SELECT question, sum(n) AS total, sum(y) AS ty, count(*) AS answers FROM g GROUP BY 1),
x AS (
  SELECT question, sum(power(y - n * ty / total, 2) / (n * ty / total) + power(n - y - n * (total - ty) / total, 2) / (n * (total - ty) / total)) AS x
  FROM g JOIN q USING (question) WHERE answers > 1 AND ty > 0 AND ty < total GROUP BY 1
)
SELECT question, answer, n AS n_answers, CAST(y AS BIGINT) AS n_treated, y / n AS treated_share, round(sqrt(x / total), 6) AS association
FROM g JOIN q USING (question) LEFT JOIN x USING (question)
"""


def survey_treatment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment rate per answer of each question, and how strongly the question goes with treatment (Cramer's V)."""
    answers = survey_answers(spark, data_dir).where(F.col("treatment").isin("Yes", "No"))
    gender = F.when(F.col("Gender").isNotNull(), canonicalize(F.col("Gender"), GENDER_SYNONYMS, GENDER_OTHER))
    long = unpivot(answers.withColumn("Gender", gender), "treatment", DRIVER_QUESTIONS, "question", "answer")
    counts = long.groupBy("question", "answer").agg(F.count("*").alias("n_answers"), F.count_if(F.col("treatment") == "Yes").alias("n_treated"))
    all_answers = Window.partitionBy("question")
    n, yes = F.sum("n_answers").over(all_answers), F.sum("n_treated").over(all_answers)
    counts = counts.select("*", n.alias("n"), yes.alias("yes"), F.count("*").over(all_answers).alias("answers"))
    off = lambda seen, all_seen: F.try_divide(F.pow(seen - F.col("n_answers") * all_seen / F.col("n"), F.lit(2)), F.col("n_answers") * all_seen / F.col("n"))
    part = off(F.col("n_treated"), F.col("yes")) + off(F.col("n_answers") - F.col("n_treated"), F.col("n") - F.col("yes"))
    related = (F.col("answers") > 1) & (F.col("yes") > 0) & (F.col("yes") < F.col("n"))
    v = F.when(related, F.round(F.sqrt(F.sum("part").over(all_answers) / F.col("n")), 6))
    return counts.withColumn("part", part).select("question", "answer", "n_answers", "n_treated", (F.col("n_treated") / F.col("n_answers")).alias("treated_share"), v.alias("association"))
