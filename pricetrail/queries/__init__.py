"""Entry points for all jobs and reports, each of the form ``query(spark, data_dir) -> DataFrame``.

The data directory holds the tables defined in ``sources.tables`` as ``<name>.parquet`` and is never
modified. Queries that write output do so under ``spark.checkpoint.dir`` and return the data read
back from there.

A query may have a matching ``*_SQL`` constant with a reference implementation in plain DuckDB SQL,
not optimized for scale. The tests check that both produce the same result.
"""
