"""Entry points for every job and report, each a function of `(spark, data_dir)`.

The data directory is read-only. Queries write their output to a new directory under `spark.checkpoint.dir`.
Each module has a companion `*_sql` module with equivalent DuckDB SQL, used as the reference in tests.
"""
