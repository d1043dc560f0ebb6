"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write results also take ``output``. Rerunning with the same directory resumes or
overwrites the previous run; by default a new directory under ``spark.checkpoint.dir`` is used.
Each module registers its jobs in ``JOBS``, which exposes them to the CLI.
The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent check.
"""
