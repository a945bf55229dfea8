"""Run the jobs from the command line. Locations are paths or URIs on any file system that Spark can access."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from commentmill.commands import lake, model, queries, streams, warehouse
from commentmill.jobs.ingest import append_folder, ingest_folder
from commentmill.jobs.lake import (
    column_report,
    copy_lake,
    diff_versions,
    discover_tables,
    inspect_lake,
)
from commentmill.jobs.training import run_history
from commentmill.jobs.validation import validate_folder
from commentmill.runtime import storage
from commentmill.runtime.session import build_session, object_store_settings

MAX_PRINTED_ROWS = 200

COMMANDS: dict[str, Callable] = {
    "ingest": ingest_folder,
    "append-csv": append_folder,
    "discover": discover_tables,
    "inspect": inspect_lake,
    "history": lake.history,
    "snapshot": lake.snapshot,
    "diff": diff_versions,
    "columns": column_report,
    "stale-files": lake.stale_files,
    "copy-lake": copy_lake,
    "sql": lake.sql,
    "load-staging": warehouse.load_staging,
    "publish": warehouse.publish,
    "fetch": warehouse.fetch,
    "validate-staging": warehouse.validate_staging,
    "validate-files": validate_folder,
    "unexpected-values": warehouse.unexpected_values,
    "build": warehouse.build,
    "export": warehouse.export,
    "csv-to-training-sets": warehouse.csv_to_training_sets,
    "batches": model.batches,
    "train": model.train,
    "resume": model.resume,
    "retrain": model.retrain,
    "runs": run_history,
    "baseline": model.baseline,
    "features": model.features,
    "score": model.score,
    "stream-changes": streams.stream_changes,
    "stream-replica": streams.stream_replica,
    "stream-production": streams.stream_production,
    "stream-scores": streams.stream_scores,
    "follow-lake": streams.follow_lake,
    "stream-alerts": streams.stream_alerts,
    "queries": queries.list_queries,
    "query": queries.run_query,
}

# These jobs continue after bad input. A matching report row sets exit status 1 so a scheduler detects the failure.
FAILURE_CONDITIONS = {
    "ingest": "status = 'failed'",
    "append-csv": "status <> 'appended'",
    "validate-staging": "NOT success",
    "validate-files": "NOT success",
    "build": "status <> 'built'",
    "csv-to-training-sets": "status <> 'exported'",
    "stream-alerts": "alert_state = 'out_of_order'",
}


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable] = COMMANDS,
    program: str = "commentmill",
) -> int:
    """Run one command, print its report, and return the exit status."""
    options = vars(_build_parser(commands, program).parse_args(argv))
    name, endpoint, report_folder = map(
        options.pop, ("command", "s3_endpoint", "save_report")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("commentmill").setLevel(logging.INFO)

    settings = object_store_settings(endpoint) if endpoint else {}
    report = commands[name](
        SparkSession.getActiveSession() or build_session(settings=settings), **options
    )
    if isinstance(report, DataFrame):
        if report_folder:
            report = storage.materialize_to_parquet(report, report_folder)
        report.show(MAX_PRINTED_ROWS, truncate=False)
        return int(
            name in FAILURE_CONDITIONS
            and not report.filter(FAILURE_CONDITIONS[name]).isEmpty()
        )
    if report is not None:
        print(json.dumps(report))
    return 0


def _build_parser(
    handlers: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    """Build the parser from command signatures: required parameters are positional, and the rest are options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--s3-endpoint",
        help="the address of the S3-compatible store behind s3a:// locations",
    )
    common_parser.add_argument(
        "--save-report",
        help=f"a new folder for the whole report; {MAX_PRINTED_ROWS} rows are printed",
    )

    parser = argparse.ArgumentParser(program, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in handlers.items():
        description = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            elif arg_type is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=json.loads if arg_type is dict else arg_type,
                    default=parameter.default,
                )
    return parser
