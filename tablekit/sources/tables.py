"""Loading the project's raw tables.

Each dataset arrives as one Parquet file named after the table inside a data
folder. Reading through ``spark.read.parquet`` keeps predicate pushdown and
column pruning: jobs select only the columns they use and Spark narrows the
scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
