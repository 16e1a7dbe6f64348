"""Ready-made jobs over the project's datasets.

Each job is a function ``(spark, data_dir) -> DataFrame``; ``data_dir`` is the
folder holding the dataset's Parquet tables. The DuckDB SQL constants beside
some jobs state the same result independently and are used by the tests.
"""
