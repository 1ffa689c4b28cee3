"""Command-line interface for running the standard commands on one ledger source, or any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import discover_jobs
from spendlens.operators.anomalies import DEFAULT_THRESHOLD
from spendlens.operators.cleaning import parse_dates_with_formats
from spendlens.plans.analysis import COMMANDS, Options, execute
from spendlens.plans.inputs import load_raw_ledger
from spendlens.session import build_session
from spendlens.sources.csv_files import read_ledger_csv
from spendlens.sources.storage import resolve_output_folder

# Maps each setting's job parameter name to its CLI flag.
_FLAGS = {
    "threshold": "--threshold",
    "formats": "--date-format",
    "model_dir": "--model",
    "max_depth": "--max-depth",
    "drop_partial": "--keep-last-month",
    "csv_dir": "--csv",
    "rules": "--rules",
}
_OPTIONS = {field.name for field in fields(Options)}
_COMMAND_SETTINGS = {"threshold", "formats", *_OPTIONS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and commands. If none are requested, print the help without reading any data."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.list_jobs:
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if not args.commands and not args.job:
        parser.print_help()
        return 0
    if args.job and args.job not in jobs:
        parser.error(f"there is no job {args.job}; see --list-jobs")
    if not args.data and (args.commands or not args.csv_dir):
        parser.error("--data is required")
    overrides = {
        name: value for name in _FLAGS if (value := getattr(args, name)) is not None
    }
    job_settings = _get_job_settings(jobs[args.job]) if args.job else set()
    if (
        unused := overrides.keys()
        - job_settings
        - (_COMMAND_SETTINGS if args.commands else set())
    ):
        parser.error(
            f"{', '.join(_FLAGS[name] for name in sorted(unused))} would have no effect here"
        )
    options = Options(**{name: overrides[name] for name in overrides.keys() & _OPTIONS})

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    output = resolve_output_folder(spark, args.output, args.job or "commands")
    if args.job:
        job = jobs[args.job]
        kwargs = {**overrides, "output_dir": output.path, "options": options}
        accepted = kwargs.keys() & inspect.signature(job).parameters.keys()
        result = (output / "results").write(
            args.job, job(spark, args.data, **{name: kwargs[name] for name in accepted})
        )
        if args.show:
            _show_table(args.job, result, args.show)
    if args.commands:
        raw_df = _read_ledger(spark, args.data)
        if args.formats:
            raw_df = parse_dates_with_formats(raw_df, args.formats)
        steps = execute(
            args.commands,
            raw_df,
            output,
            options,
            overrides.get("threshold", DEFAULT_THRESHOLD),
        )
        steps.show(truncate=False)
        for step in steps.collect() if args.show else []:
            _show_table(
                step.output_name,
                (output / step.command).read(step.output_name),
                args.show,
            )
    return 0


def _get_job_settings(job: Callable) -> set[str]:
    parameters = set(inspect.signature(job).parameters)
    return parameters | _OPTIONS if "options" in parameters else parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spendlens", description="Spending analytics on Apache Spark."
    )
    parser.add_argument(
        "--show", type=int, metavar="N", help="print the first N rows of each result"
    )
    locations = parser.add_argument_group("locations")
    locations.add_argument(
        "--data", help="folder of input tables; commands also take *.csv exports"
    )
    locations.add_argument(
        "--output", help="folder for results (default: under spark.checkpoint.dir)"
    )

    commands = parser.add_argument_group(
        "commands", "any mix of them, run in the order listed"
    )
    for name, help_text in COMMANDS.items():
        commands.add_argument(
            f"--{name}",
            dest="commands",
            action="append_const",
            const=name,
            help=help_text,
        )

    settings = parser.add_argument_group(
        "settings", "for commands and jobs; one that would be ignored is refused"
    )

    def add_setting(name: str, help_text: str, **kwargs) -> None:
        settings.add_argument(_FLAGS[name], dest=name, help=help_text, **kwargs)

    add_setting(
        "threshold",
        f"the z-score that an anomaly must exceed (default: {DEFAULT_THRESHOLD})",
        type=float,
    )
    add_setting(
        "formats",
        "how dates are written, such as M/d/yyyy; repeatable (default: yyyy-M-d)",
        action="append",
    )
    add_setting("model_dir", "folder of the saved forecaster (default: OUTPUT/model)")
    add_setting(
        "max_depth",
        "depth of the forest's trees (default: 10, or 30 for one ledger)",
        type=int,
    )
    add_setting(
        "drop_partial",
        "count a latest month that looks cut off",
        action="store_const",
        const=False,
    )
    add_setting(
        "csv_dir",
        "folder of CSV files for classify_statement_files or analyze_csv_exports",
    )
    add_setting(
        "rules", "name of the rule table for classify_merchants or apply_rule_change"
    )

    jobs = parser.add_argument_group("jobs")
    jobs.add_argument(
        "--job", help="run one job and store its result in OUTPUT/results/JOB"
    )
    jobs.add_argument("--list-jobs", action="store_true", help="say what each job does")
    return parser


def _show_table(name: str, df: DataFrame, num_rows: int) -> None:
    sort_columns = [
        column
        for column in df.columns
        if column == "ledger_id" or column.endswith("_rank")
    ]
    print(name)
    (df.orderBy(*sort_columns) if sort_columns else df).show(num_rows, truncate=60)


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    is_csv = path.lower().endswith((".csv", ".csv.gz"))
    return read_ledger_csv(spark, path) if is_csv else load_raw_ledger(spark, path)
