"""Command-line interface with one subcommand per job and a ``query`` subcommand for named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from pathlib import Path
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlake.jobs import (
    card_ingest,
    card_maintenance,
    card_quality,
    credit_ingest,
    credit_reports,
    database,
    encryption,
    exports,
    housekeeping,
    privacy,
)
from lendlake.jobs.run_log import logged_run
from lendlake.models import decline_risk, default_risk, segments
from lendlake.plans.registry import QUERIES
from lendlake.session import build_session
from lendlake.sources.credit_feed import read_lines
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming import card_changes, card_files, credit

# Each job takes a warehouse as its first argument. Its other parameters become the subcommand's options.
JOBS: dict[str, Callable] = {
    "list-card-stage": card_ingest.stage_listing,
    "load-cards": card_ingest.load_stage,
    "cards-to-approvals": card_ingest.files_to_approvals,
    "insert-missing-cards": card_ingest.insert_missing,
    "append-shifted-cards": card_ingest.append_shifted,
    "upsert-cards": card_maintenance.upsert_pending,
    "deduplicate-cards": card_maintenance.deduplicate,
    "apply-retention": card_maintenance.apply_retention,
    "anonymize-cards": card_maintenance.anonymize_cards,
    "nightly-maintenance": card_maintenance.nightly_maintenance,
    "record-metrics": card_quality.record_metrics,
    "record-snapshots": card_quality.record_hourly_snapshots,
    "quarantine-cards": card_quality.split_off_defects,
    "insert-credit": credit_ingest.insert_feed,
    "batch-load-credit": credit_ingest.batch_load,
    "stage-credit": credit_ingest.stage_feed,
    "load-credit-stage": credit_ingest.load_stage,
    "upsert-credit": credit_ingest.upsert_feed,
    "portfolio-monitor": credit_reports.publish_portfolio_monitor,
    "repayment-kpis": credit_reports.publish_repayment_kpis,
    "population-shift": credit_reports.publish_population_shift,
    "stream-raw-cards": card_files.load_raw,
    "stream-card-flow": card_files.load_and_refine,
    "stream-card-chain": card_files.chained_ingest,
    "stream-card-fan-out": card_files.fan_out,
    "stream-append": card_changes.append_changes,
    "stream-refine": card_changes.refine,
    "stream-first-deliveries": card_changes.drop_redeliveries,
    "stream-approvals": card_changes.track_hourly_approvals,
    "stream-defects": card_changes.track_hourly_defects,
    "stream-credit": credit.auto_ingest,
    "stream-customers": credit.track_customers,
    "bind-policy": privacy.bind_policy,
    "read": privacy.read_as,
    "copy": privacy.copy_as,
    "encrypt-cards": encryption.encrypt_cards,
    "rotate-card-key": encryption.rotate_key,
    "read-decrypted-cards": encryption.read_decrypted,
    "publish-extract": privacy.publish_extract,
    "answer-access-requests": privacy.answer_access_requests,
    "carry-out-erasures": privacy.carry_out_erasures,
    "train-default-risk": default_risk.train,
    "train-decline-risk": decline_risk.train,
    "find-segments": segments.publish_segments,
    "export-cards": exports.export_cards,
    "export-credit": exports.export_credit,
    "sql": database.run_sql,
    "create-database": database.create_tables,
    "adopt": housekeeping.adopt,
    "compact": housekeeping.compact,
    "superseded-files": housekeeping.superseded_files,
}

_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}

# Parameters passed as paths and loaded once a session exists, mapped to (help text, loader).
_INPUT_LOADERS = {
    "lines": (
        "the feed folder",
        lambda spark, path: read_lines(spark, [path], with_ids=True),
    ),
    "requests": (
        "the requests, as Parquet",
        lambda spark, path: spark.read.parquet(path),
    ),
    **dict.fromkeys(
        ("key", "old_key", "new_key"),
        (
            "a local file with the 32-byte key in hexadecimal",
            lambda spark, path: bytes.fromhex(Path(path).read_text()),
        ),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="lendlake", description="Card and credit data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a dataset folder, which is left unchanged."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet, instead of printing its first rows",
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(job_parser, parameter)
        job_parser.add_argument(
            "--log-as",
            metavar="TASK",
            help="record this run in task_runs under a task name",
        )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    param_type = next(
        hint
        for hint in get_args(parameter.annotation) or [parameter.annotation]
        if hint is not NoneType
    )
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if param_type is bool
        else {"type": _PARSERS.get(param_type, str)}
    )
    if parameter.name in _INPUT_LOADERS:
        kwargs["help"] = _INPUT_LOADERS[parameter.name][0]
    elif not required and parameter.default is not None:
        kwargs["help"] = f"default: {parameter.default}"
    parser.add_argument(flag, required=required, default=argparse.SUPPRESS, **kwargs)
    if parameter.name == "every":
        once_kwargs = {
            "action": "store_const",
            "const": None,
            "dest": "every",
            "default": argparse.SUPPRESS,
        }
        parser.add_argument("--once", help="take what is there and end", **once_kwargs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print its result. A long-running streaming query blocks until it is stopped."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return
    spark = spark or build_session()
    if command == "query":
        result = QUERIES[options["name"]](spark, options["data_dir"])
    else:
        result = _run_job(
            JOBS[command], Warehouse(spark, options.pop("warehouse")), **options
        )

    if options.get("output"):
        result.write.parquet(options["output"])
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")


def _run_job(job: Callable, warehouse: Warehouse, log_as: str | None, **options):
    with logged_run(warehouse, log_as) if log_as else nullcontext():
        inputs = {
            name: loader(warehouse.spark, options[name])
            for name, (_, loader) in _INPUT_LOADERS.items()
            if name in options
        }
        result = job(warehouse, **options | inputs)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        return result
