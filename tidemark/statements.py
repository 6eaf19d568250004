"""The results of the jobs, stated a second time in DuckDB SQL.

A job's statement lies in the ``sql`` folder beside its code, under the job's name. The statements
share no logic with the jobs and pay no heed to scale, so the tests use them as a second opinion.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

# These jobs cut payloads out of pages. The two engines agree on their JSON value, not on spelling.
RESERIALIZED_PAYLOAD_JOBS = frozenset(
    {
        "concat_pages",
        "full_backfill",
        "incremental_sync",
        "scan_record_pages",
        "scan_user_pages",
        "stream_page_ingest",
        "sync_users",
    }
)


def read_job_sql(job: Callable) -> str | None:
    """The statement beside the job's code, as it is written; None if there is none."""
    statement = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return statement.read_text("utf-8") if statement.is_file() else None


def build_job_sql(job: Callable) -> str | None:
    """One query over the CRM tables that gives the job's result; None if there is none."""
    statement = read_job_sql(job)
    return statement and with_shared_ctes(statement)


def with_shared_ctes(query: str) -> str:
    """A query that may use the shared definitions of records, pages and runs."""
    definitions = (files("tidemark.sources") / "definitions.sql").read_text("utf-8")
    return f"{definitions}\nSELECT * FROM (\n{query}\n)"
