"""Job definitions that connect input tables to operators and outputs.

A job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write also take ``out_dir``.
Jobs that use the stored model also take ``model_dir`` to load a model saved by a training job.

Where a job's result can be expressed in plain SQL, an adjacent ``<JOB>_SQL`` constant holds the
equivalent DuckDB query, and the tests compare the two results.
"""
