"""Run one corpus job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tidemark.jobs import discover_jobs
from tidemark.llm import queries
from tidemark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its result, or write it to a new Parquet folder."""
    jobs = discover_jobs(queries)
    summaries = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "python -m tidemark.llm",
        description="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(jobs), metavar="job")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", help="new folder for the result")
    arguments = parser.parse_args(argv)

    result_df = jobs[arguments.job](build_session(), arguments.data)
    if arguments.out:
        result_df.write.parquet(arguments.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
