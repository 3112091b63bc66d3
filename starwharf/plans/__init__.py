"""Ready-to-run jobs and reports over a directory of tables (see `starwharf.sources.dataset`).

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write output also
take a dedicated `out_dir`, which defaults to a scratch directory. Input data is never modified.

The `<JOB>_SQL` constant next to a job is the equivalent DuckDB query, written for clarity rather than
scale. The tests validate each job against this reference query.
"""
