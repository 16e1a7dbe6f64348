"""tablekit: composable PySpark DataFrame and Structured Streaming jobs.

Every public function takes and returns Spark DataFrames (or writes them),
so operators chain with ``df.transform`` and run unchanged on a laptop or a
cluster. Planning and execution are left to Spark: operators are built from
``pyspark.sql.functions`` expressions, joins, aggregations and windows, and
Python runs inside tasks only where a caller supplies their own function.

Subpackages:

* ``sources``    - file, catalog and database readers and writers
* ``functions``  - column expressions (log parsing, JSON repair, tokenizing, money)
* ``operators``  - DataFrame -> DataFrame operators (joins, windows, nested data,
  cleaning, quality checks, graphs, hierarchies, table upkeep, UDF surface)
* ``streaming``  - Structured Streaming sources, sinks and jobs
* ``plans``      - ready-made jobs over the project's datasets, each a function
  of ``(spark, data_dir)`` returning a DataFrame
"""

__version__ = "0.1.0"
