"""Command-line interface. Each job is a subcommand that exposes its parameters as options."""

import argparse
import inspect
import logging
from dataclasses import replace
from datetime import datetime, timezone

from doorstep import __version__
from doorstep.jobs import Jobs, all_jobs
from doorstep.session import build_session
from doorstep.settings import Settings


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Job-specific parameters, mapped to their argument type and help text.
_OPTIONS = {
    "output_dir": (
        str,
        "where to write; by default a new folder under spark.checkpoint.dir",
    ),
    "csv_path": (
        str,
        "raw CSV files to use in place of the table raw_files; may be a glob",
    ),
    "id_lists": (
        str,
        "an id file, or a folder of saved lists, in place of id_file_lines",
    ),
    "run_id": (int, "the run whose pages and settings a plain id file is resumed with"),
    "html_dir": (
        str,
        "a folder of saved debug_*.html files, in place of the tables of pages",
    ),
    "archive_dir": (
        str,
        "a folder that pages were packed into before, in place of packing any",
    ),
    "rules_file": (
        str,
        "a rules.json that was learned before, in place of learning any",
    ),
    "fetch_id": (int, "read only the packed pages with this id"),
    "piece_bytes": (int, "how much of a CSV file a task reads at a time"),
    "stop_file": (str, "keep running, and take in new pages, until this file exists"),
    "fetched_before": (
        _parse_timestamp,
        "use only pages fetched before this time (UTC)",
    ),
    "stopped_at": (_parse_timestamp, "the time (UTC) at which the first pass stops"),
    "append_from": (
        str,
        "the month, as yyyy-MM, at which the second instalment begins",
    ),
}


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Runs one job on stored tables."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job, settings=None, xor_key=None)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save", help="a new folder for the result as Parquet; else it is shown"
        )
        parameters = inspect.signature(job).parameters
        for option, (arg_type, help_text) in _OPTIONS.items():
            if option in parameters:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", type=arg_type, help=help_text
                )
        if "settings" in parameters:
            subparser.set_defaults(settings=parameters["settings"].default)
            subparser.add_argument(
                "--settings", type=Settings.from_json, help="a JSON settings file"
            )
            subparser.add_argument(
                "--xor-key", type=int, help="the id key; beats the settings file"
            )
    return parser


def main(argv: list[str] | None = None, jobs: Jobs | None = None) -> None:
    """Parses the arguments, runs the job, and saves or shows its result."""
    args = _build_parser(jobs or all_jobs()).parse_args(argv)
    if args.xor_key is not None:
        args.settings = replace(args.settings, xor_key=args.xor_key)
    options = {name: vars(args).get(name) for name in (*_OPTIONS, "settings")}
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)

    job_kwargs = {name: value for name, value in options.items() if value is not None}
    result = args.job(build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
