"""Jobs that run callers' Python over whole tables: model scoring once per
task, and scalar, vectorised and SQL-registered functions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.udfs import score_partitions as score_by_partition
from tablekit.operators.udfs import scalar_udf, sql_udf, vectorized_udf
from tablekit.sources.tables import load_table

# Largest model (labels x dimensions) shipped to every task.
MAX_MODEL_VALUES = 10_000_000


def fit_centroids(embeddings: DataFrame, vec: str = "embedding", label: str = "label") -> dict[int, np.ndarray]:
    """A nearest-centroid model: the mean vector of each label, computed by
    Spark (one aggregation over ``(label, position)``; only the small model
    reaches the driver, checked against ``MAX_MODEL_VALUES``)."""
    parts = embeddings.select(label, F.posexplode(vec).alias("pos", "v"))
    means = parts.groupBy(label, "pos").agg(F.avg("v").alias("m"))
    values = means.where(F.col(label).isNotNull()).limit(MAX_MODEL_VALUES + 1).toPandas()
    if len(values) > MAX_MODEL_VALUES:
        raise ValueError(f"a model of over {MAX_MODEL_VALUES} values is too large to ship to every task")
    return {k: v.sort_values("pos")["m"].to_numpy() for k, v in values.groupby(label)}


def nearest_centroid(model: tuple[np.ndarray, np.ndarray], batch: pd.DataFrame) -> pd.DataFrame:
    """Predict the label of the closest centroid (Euclidean) for each vector."""
    labels, centers = model
    x = np.stack(batch["embedding"].to_numpy()).astype("float64")
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    best = d.argmin(axis=1)
    return pd.DataFrame({
        "vec_id": batch["vec_id"], "label": batch["label"],
        "prediction": labels[best].astype("int32"), "distance": np.sqrt(d[np.arange(len(best)), best]),
    })


def score_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a nearest-centroid model on the embeddings, then score every row:
    the model is broadcast once and loaded once per task, and each Arrow
    batch gets its predictions in one vectorised step."""
    emb = load_table(spark, data_dir, "embeddings")
    centroids = fit_centroids(emb)
    keys = sorted(centroids)
    rows = emb.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull())
    if not keys:
        return rows.select("vec_id", "label", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("distance"))
    shared = spark.sparkContext.broadcast((np.array(keys), np.stack([centroids[k] for k in keys])))

    def load():
        return shared.value

    return score_by_partition(
        rows, load, nearest_centroid, "vec_id bigint, label int, prediction int, distance double",
    )


# ---------------------------------------------------------------------------
# Callers' functions on the rating and survey tables
# ---------------------------------------------------------------------------


def rating_feeling(rating: float | None) -> str | None:
    """A per-value function: how a rating reads."""
    if rating is None:
        return None
    return "liked" if rating >= 4 else ("mixed" if rating >= 2.5 else "disliked")


def whole_stars(ratings: pd.Series) -> pd.Series:
    """A vectorised function: ratings rounded half up to whole stars."""
    return np.floor(ratings + 0.5).astype("int32")


def age_band(age: int | None) -> str:
    """A function registered for SQL: survey ages in bands, impossible ages apart."""
    if age is None or age < 16 or age > 100:
        return "invalid"
    return f"{(age // 10) * 10}s"


def rating_udf_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a scalar, a vectorised and a SQL-registered Python function to the
    whole rating and survey tables; returns how many rows got each result:
    ``(table, function, value, n)``."""
    ratings = load_table(spark, data_dir, "movie_ratings").select("rating")
    ratings = scalar_udf(ratings, "rating", rating_feeling, "string", "feeling")
    ratings = vectorized_udf(ratings, "rating", whole_stars, "int", "stars")
    sql_udf(spark, "age_band", age_band, "string")
    survey = load_table(spark, data_dir, "survey_answers").selectExpr("age_band(Age) AS band")
    parts = [
        ratings.groupBy(F.lit("movie_ratings").alias("table"), F.lit("rating_feeling").alias("function"),
                        F.col("feeling").alias("value")).count(),
        ratings.groupBy(F.lit("movie_ratings").alias("table"), F.lit("whole_stars").alias("function"),
                        F.col("stars").cast("string").alias("value")).count(),
        survey.groupBy(F.lit("survey_answers").alias("table"), F.lit("age_band").alias("function"),
                       F.col("band").alias("value")).count(),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("count", "n")
