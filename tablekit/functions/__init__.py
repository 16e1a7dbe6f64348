"""Column expressions shared by operators, batch jobs and streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep, **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs``, each evaluated exactly once per row.

    The expressions are produced by a one-row generator. Catalyst may push a
    later filter below a projection and evaluate an expensive expression
    (a regex, a JSON parse) once in the filter and again for every column
    that reads it; a generator is a barrier filters are not pushed through,
    so parsing happens once however many columns and filters use it.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    staged = df.select(*keep, F.explode(F.array(packed)).alias("_once"))
    return staged.select(*keep, *[F.col(f"_once.{n}").alias(n) for n in exprs])
