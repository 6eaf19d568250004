"""Batch jobs. Each takes a SparkSession and the folder of input tables and returns a DataFrame.

Jobs that write take an optional ``out_dir``; without it they write to a new folder in the
cluster's shared folder. The ``sql`` folder contains equivalent DuckDB queries, used by the tests.
"""

from datetime import datetime

# Default audit timestamp for written rows. It is fixed so that reruns produce the same table;
# the CLI passes the current time.
AUDIT_TIME = datetime(2024, 3, 16)
