"""Ready-to-run queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query reads ``<data_dir>/<table>.parquet``, applies the parameters in ``settings`` and
delegates to the package of the same name. Queries that write data use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. The ``.sql`` files next to the
queries are reference implementations in DuckDB SQL, and the tests check that the results match.
"""
