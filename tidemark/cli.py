"""The command line: run a sync, a stream or any single job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.entities import ALL_ENTITIES, OWNED_ENTITIES, SYNC_STATE, USERS
from tidemark.folders import Folder
from tidemark.jobs import get_all_jobs
from tidemark.operators.checkpoints import ERROR, LOOKBACK_MINUTES
from tidemark.operators.staging import collect_control_rows
from tidemark.session import build_session
from tidemark.sinks.jdbc import Database
from tidemark.sinks.tables import MAX_OVERLAY_FRACTION, publish
from tidemark.sinks.target import Target
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.deliveries import FeedSource, PageSource, Source
from tidemark.sources.inputs import Inputs
from tidemark.sources.page_files import read_raw_pages
from tidemark.streaming.changes import HourlyChangeCounts, OwnerAlerts, VersionLog
from tidemark.streaming.pages import PageIngest
from tidemark.streaming.tables import OwnerMappingSync, TableSync
from tidemark.sync import SyncJob

_STREAM_FACTORIES = {
    "tables": lambda folder, inputs: TableSync(
        folder, inputs.present(entity.table for entity in OWNED_ENTITIES)
    ),
    "pages": lambda folder, inputs: PageIngest(folder),
    "owner-mapping": lambda folder, inputs: OwnerMappingSync(folder),
    "versions": lambda folder, inputs: VersionLog(folder),
    "hourly": lambda folder, inputs: HourlyChangeCounts(folder),
    "alerts": lambda folder, inputs: OwnerAlerts(folder, inputs.table(USERS.table)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        handle=_list_command
    )

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(handle=handler)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        return subparser

    run = add_command("run", _run_command, "run one job")
    run.add_argument("job", choices=sorted(get_all_jobs()), metavar="JOB")
    run.add_argument(
        "--out", help="folder for the job's tables and for the table 'result'"
    )

    sync = add_command(
        "sync", _sync_command, "sync contacts, deals and users, and print the report"
    )
    target_group = sync.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--warehouse", help="folder of the Parquet tables to keep current"
    )
    target_group.add_argument("--jdbc-url", help="database to keep current")
    sync.add_argument(
        "--jdbc-properties", type=Path, help="JSON file of connection options"
    )
    sync.add_argument("--namespace", default="crm")
    sync.add_argument(
        "--source", choices=["pages", "page-files", "feeds"], default="pages"
    )
    sync.add_argument(
        "--run-id", type=int, help="do this run, not the requests in sync_runs"
    )
    sync.add_argument(
        "--force-full", action="store_true", help="let that run ignore the marks"
    )
    sync.add_argument("--lookback-minutes", type=int, default=LOOKBACK_MINUTES)
    sync.add_argument(
        "--module", nargs=2, action="append", default=[], metavar=("ENTITY", "NAME")
    )
    sync.add_argument(
        "--overlay-share",
        type=float,
        default=MAX_OVERLAY_FRACTION,
        help="rewrite a large table only when this share of it has changed",
    )
    sync.add_argument(
        "--buckets", type=int, help="bucket the tables by key, to spare shuffles"
    )
    sync.add_argument(
        "--no-create", action="store_true", help="expect the tables to exist"
    )

    stream = add_command(
        "stream", _stream, "run a streaming job over the files in an inbox"
    )
    stream.add_argument("job", choices=list(_STREAM_FACTORIES))
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files appear"
    )
    stream.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    return parser


def _list_command(arguments: argparse.Namespace) -> int:
    for name, job in sorted(get_all_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_command(arguments: argparse.Namespace) -> int:
    spark = build_session()
    job = get_all_jobs()[arguments.job]
    options = {"out_dir": arguments.out, "audit_time": datetime.now(UTC)}
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result_df: DataFrame = job(spark, arguments.data, **kwargs)
    if arguments.out:
        result_df = publish(result_df, Folder(spark, arguments.out) / "result")
    result_df.show()
    return 0


def _create_source(inputs: Inputs, source_type: str) -> Source:
    if source_type == "feeds":
        return FeedSource(inputs.feed_payloads(ALL_ENTITIES))
    if source_type == "page-files":
        return PageSource(
            read_raw_pages(Folder(inputs.spark, inputs.data_dir) / "page_files")
        )
    return PageSource(inputs.replies())


def _target(
    spark: SparkSession, inputs: Inputs, arguments: argparse.Namespace
) -> Target:
    if arguments.jdbc_url:
        properties_file = arguments.jdbc_properties
        properties = (
            json.loads(properties_file.read_text("utf-8")) if properties_file else None
        )
        return Database(spark, arguments.jdbc_url, properties, arguments.namespace)
    seeds = inputs.present([*(entity.table for entity in ALL_ENTITIES), SYNC_STATE])
    folder = Folder(spark, arguments.warehouse)
    return Warehouse(
        folder, arguments.namespace, seeds, arguments.overlay_share, arguments.buckets
    )


def _sync_command(arguments: argparse.Namespace) -> int:
    if arguments.force_full and arguments.run_id is None:
        raise SystemExit("--force-full needs --run-id")
    spark = build_session()
    inputs = Inputs(spark, arguments.data)
    job = SyncJob(
        _create_source(inputs, arguments.source),
        _target(spark, inputs, arguments),
        lookback_minutes=arguments.lookback_minutes,
        modules=dict(arguments.module),
        create_tables=not arguments.no_create,
    )
    if arguments.run_id is None:
        report_df = job.run(job.pending(inputs.table("sync_runs")))
    elif arguments.force_full:
        report_df = job.ad_hoc(arguments.run_id, force_param="true")
    else:
        report_df = job.scheduled(arguments.run_id)

    report_rows = collect_control_rows(report_df.orderBy("run_id", "entity_name"))
    for row in report_rows:
        print(json.dumps(row.asDict(), default=datetime.isoformat))
    return int(any(row.status == ERROR for row in report_rows))


def _stream(arguments: argparse.Namespace) -> int:
    spark = build_session()
    job = _STREAM_FACTORIES[arguments.job](
        Folder(spark, arguments.out), Inputs(spark, arguments.data)
    )
    job.start(
        job.read_inbox(Folder(spark, arguments.inbox)), arguments.every
    ).awaitTermination()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any entity fails to sync."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.handle(arguments)
