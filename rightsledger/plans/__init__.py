"""Batch jobs and reports.

Each is a function of a session and a data source that returns a DataFrame. Jobs also write, under
``output_dir``; running one again with the same ``output_dir`` resumes or repeats it safely.

Where SQL can state a result, the module holds it as ``<NAME>_SQL`` in DuckDB's dialect. The tests
compare the two.
"""
